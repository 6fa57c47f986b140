"""Test that every job handles empty, single-row, constant and all-null tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tamis.catalog import get_jobs, get_reference_queries
from tamis.plans.customers.extracts import SECRET_ENV_VAR
from tamis.sources.schemas import SCHEMAS
from tests.support import assert_matches_sql, data_folder, collect_rows

# One job per family always runs; the rest are marked as exhaustive.
ALWAYS = (
    "caller_statistic_bootstrap",
    "customer_segmentation",
    "income_distribution_by_group",
    "missing_data_triage",
    "monthly_revenue_trend",
    "station_past_features",
)

NON_NULL_COLUMNS = {
    "ventes": {"produit", "categorie", "recu_le"},
    "regions_ref": {"zone", "superficie_km2"},
    "stocks": {"boutique", "produit"},
    "meteo": {"jour"},
    "menages": {"region", "milieu"},
    "etudiants": {"filiere"},
    "fichiers_enquete": {"nom_fichier", "recu_le", "contenu"},
    "reponses_api": {"recu_le"},
}


def make_degenerate_table(name: str, scenario: str) -> pa.Table:
    table = pq.read_table(data_folder() / f"{name}.parquet")
    if scenario in ("empty", "one row"):
        return table.slice(0, int(scenario == "one row"))
    table = table.slice(0, 12)
    for i, field in list(enumerate(table.schema))[1:]:
        if scenario == "constant":
            table = table.set_column(i, field, table[i].take([0] * 12))
        elif field.name not in NON_NULL_COLUMNS.get(name, ()):
            table = table.set_column(i, field, pa.nulls(12, field.type))
    return table


@pytest.fixture(scope="module", params=["empty", "one row", "constant", "nulls"])
def folder(request, tmp_path_factory):
    path = tmp_path_factory.mktemp("degenerate")
    for name in SCHEMAS:
        pq.write_table(
            make_degenerate_table(name, request.param), path / f"{name}.parquet"
        )
    return str(path)


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(name, marks=() if name in ALWAYS else pytest.mark.exhaustive)
        for name in get_jobs()
    ],
)
def test_job_handles_degenerate_input(spark, folder, name, monkeypatch):
    # The secret is a fake test value.
    monkeypatch.setenv(SECRET_ENV_VAR, "made-up secret")
    result_df = get_jobs()[name](spark, folder)
    if name in get_reference_queries():
        assert_matches_sql(result_df, get_reference_queries()[name], folder)
    else:
        assert all(
            value == value for row in collect_rows(result_df) for value in row
        ), "NaN in the result"
