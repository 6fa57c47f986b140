"""Test the sales jobs' stored outputs and the reports that cannot be expressed in plain SQL."""

import math
import unicodedata
from collections import Counter
from datetime import date
from difflib import SequenceMatcher
from pathlib import Path

import pandas as pd
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from tamis import __version__
from tamis.catalog import get_reference_queries
from tamis.operators.validation import require
from tamis.plans import sales
from tamis.plans.sales.ledger import merge_delivery, open_ledger
from tamis.session import using_settings
from tamis.sources import merged
from tamis.sources.schemas import SCHEMAS, SchemaMismatch
from tamis.sources.tables import MULTI_LINE_SETTING, read_table, create_small_dataframe
from tests import brute
from tests.awkward import APRIL, MARCH, sale
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_rows,
    read_pandas,
    write_tables,
)


def test_clean_table_is_written_in_date_order_with_audit_reports(store, clean_sales):
    files = sorted(Path(store, "till_export_clean").glob("part-*"))
    stored = pd.concat(map(pd.read_parquet, files), ignore_index=True)
    assert stored.date_vente.head(stored.date_vente.count()).is_monotonic_increasing
    assert set(stored.job_version) == {__version__} and stored.run_date.notna().all()
    step_counts = (
        read_pandas(store, "till_export_clean_journal").set_index("step").n_rows
    )
    assert step_counts["rows_kept"] == len(stored) == len(clean_sales)
    assert len(read_pandas(store, "till_export_clean_validation")) == 5


def test_partially_written_clean_table_is_rebuilt_from_csv_export(
    spark, source, tmp_path
):
    raw_dir = tmp_path / "raw"
    partial_dir = tmp_path / "store" / "till_export_clean"
    raw_dir.mkdir()
    partial_dir.mkdir(parents=True)
    (partial_dir / "part-0.parquet").write_text("cut short")
    for name in ("ventes", "regions_ref"):
        pyarrow.csv.write_csv(
            pq.read_table(f"{source}/{name}.parquet"), raw_dir / f"{name}.csv"
        )
    with using_settings(spark, {MULTI_LINE_SETTING: "true"}):
        summary_df = sales.regional_sales_summary(
            spark, str(raw_dir), str(partial_dir.parent)
        )
    assert_matches_sql(
        summary_df, get_reference_queries()["regional_sales_summary"], source
    )


def test_large_csv_export_is_partitioned_and_malformed_lines_are_quarantined(
    spark, tmp_path
):
    raw_dir = write_tables(tmp_path / "raw", regions_ref=[("Valdoré", "Ouest", 1)])
    csv_path = Path(raw_dir, "ventes.csv")
    pyarrow.csv.write_csv(arrow_table("ventes", map(sale, range(2000))), csv_path)
    # Append two deliberately malformed lines: a non-numeric quantity and a truncated record.
    bad_line = "Y1,2025-02-10,Valdoré,B,Savon,Bazar,500,deux,Carte,2025-03-02 08:00:00"
    csv_path.write_text(f"{csv_path.read_text()}{bad_line}\nY2,cut short\n")
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        assert read_table(spark, raw_dir, "ventes").rdd.getNumPartitions() > 4
        assert sales.till_export_clean(spark, raw_dir, str(tmp_path)).count() == 2000
    rejects = read_pandas(tmp_path, "till_export_clean_rejects")
    assert dict(rejects.values) == {
        bad_line: "bad_quantite",
        "Y2,cut short": "field_count",
    }
    assert read_pandas(tmp_path, "till_export_clean_rejects_journal").n.sum() == 2


def test_clean_table_is_rebuilt_only_when_export_changes(spark, tmp_path):
    def run_report_and_list_files():
        (shop,) = sales.shop_league_table(spark, raw_dir, str(tmp_path)).collect()
        return shop.n_transactions, sorted((tmp_path / "till_export_clean").iterdir())

    raw_dir = write_tables(tmp_path / "raw", ventes=[sale(1)], regions_ref=[])
    assert run_report_and_list_files() == run_report_and_list_files()
    write_tables(tmp_path / "raw", ventes=[sale(1), sale(2)])
    assert run_report_and_list_files()[0] == 2


def test_reports_use_stored_clean_table_when_raw_export_is_missing(
    spark, store, clean_sales, tmp_path
):
    page_df = sales.sales_date_numbering(
        spark, str(tmp_path), store, 10, 15, include_end=True
    )
    assert sorted(row.row_no for row in page_df.collect()) == list(range(10, 16))
    assert sales.sales_date_numbering(spark, str(tmp_path), store, 10, 15).count() == 5


def test_validation_accepts_custom_rules(spark, source, clean_sales):
    result = sales.till_validation_rules(
        spark, source, more_clean_rules=[require("shop", "boutique > ''")]
    )
    assert (
        result.where("rule_name = 'shop'").first().n_failed
        == clean_sales.boutique.isna().sum()
    )


def unaccented(name: str) -> str:
    return "".join(
        c
        for c in unicodedata.normalize("NFKD", name)
        if unicodedata.category(c) != "Mn"
    )


def try_repair_mojibake(text: str) -> str | None:
    try:
        return None if text.isascii() else text.encode("latin-1").decode()
    except UnicodeError:
        return None


def test_region_spelling_variants(spark, source):
    canonical = set(read_pandas(source, "regions_ref").region)
    counts = read_pandas(source, "ventes").region.value_counts()
    normalized = {
        raw: " ".join(raw.split()).title().replace("St-Orvel", "Saint-Orvel")
        for raw in counts.index
    }
    n_variants = Counter(normalized.values())
    unaccented_canonical = set(map(unaccented, canonical))
    expected = [
        (
            raw,
            counts[raw],
            name,
            n_variants[name],
            name in canonical,
            unaccented(name),
            unaccented(name) in unaccented_canonical,
            try_repair_mojibake(raw),
        )
        for raw, name in normalized.items()
    ]
    assert_rows(sales.region_spelling_variants(spark, source), expected)


@pytest.mark.parametrize("cutoff", [0.7, 0.3])
def test_fuzzy_matching_agrees_with_exhaustive_search(
    spark, source, store, clean_sales, cutoff
):
    canonical = set(read_pandas(source, "regions_ref").region)
    expected = []
    for region, n in (
        clean_sales.region.value_counts().drop(canonical, errors="ignore").items()
    ):
        score, name = max(
            (SequenceMatcher(None, name, region).ratio(), name) for name in canonical
        )
        expected.append(
            (region, n, name, score) if score >= cutoff else (region, n, None, None)
        )
    assert_rows(sales.region_fuzzy_match(spark, source, store, cutoff), expected)


def test_approx_distinct_counts_are_within_tolerance(spark, source):
    raw = read_pandas(source, "ventes")
    batches = {"all": raw, **dict(list(raw.groupby(raw.recu_le.dt.strftime("%Y-%m"))))}
    rows = sales.approx_distinct_profile(spark, source).collect()
    assert len(rows) == 9 * len(batches)
    for row in rows:
        values = batches[row.delivery][row.column_name]
        assert (row.n_rows, row.n_missing) == (len(values), values.isna().sum())
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.03)


def test_approx_quantiles_are_within_rank_error_bound(
    spark, source, store, clean_sales
):
    amounts = clean_sales.dropna(subset="montant").groupby("categorie").montant
    rows = sales.approx_basket_quantiles(spark, source, store).collect()
    assert len(rows) == 5 * amounts.ngroups
    for category, p, n, amount in rows:
        values = amounts.get_group(category)
        assert n == len(values)
        assert (values < amount).sum() <= (p + 0.001) * n + 1
        assert (values <= amount).sum() >= (p - 0.001) * n - 1


def test_target_encoding_is_out_of_fold(spark, source, store):
    rows = (
        sales.shop_target_encoding(spark, source, store)
        .toPandas()
        .fillna({"boutique": "?"})
    )
    assert rows.groupby("id_transaction").fold.nunique().max() == 1
    assert rows.fold.value_counts(normalize=True).tolist() == pytest.approx(
        [0.2] * 5, abs=0.03
    )
    for (shop, fold), group in rows.groupby(["boutique", "fold"]):
        out_of_fold = rows[rows.fold != fold]
        shop_out_of_fold = out_of_fold[out_of_fold.boutique == shop]
        assert group.shop_target_rate.values == pytest.approx(
            (shop_out_of_fold if len(shop_out_of_fold) else out_of_fold).target.mean()
        )
        assert group.shop_frequency.values == pytest.approx(
            (rows.boutique == shop).mean()
        )


def test_regional_prices(spark, source, store, clean_sales):
    matched = clean_sales[
        clean_sales.region.isin(read_pandas(source, "regions_ref").region)
    ]
    tests = []
    for product, rows in matched.dropna(subset="prix_unitaire").groupby("produit"):
        *_, eta, f, anova_p = brute.anova(rows.prix_unitaire, rows.region)
        kruskal_result = brute.kruskal_wallis(rows.prix_unitaire, rows.region)
        tests.append(
            (
                product,
                len(rows),
                rows.region.nunique(),
                f,
                anova_p,
                eta,
                *kruskal_result,
            )
        )
    adjusted_p_values = [p for *_, p in brute.adjusted([test[-1] for test in tests])]
    expected = [
        (*test, p, p is not None and p < 0.05)
        for test, p in zip(tests, adjusted_p_values)
    ]
    assert_rows(
        sales.regional_price_tests(spark, source, store), expected, tolerance=1e-6
    )


def test_ledger_upsert_ignores_stale_and_replayed_rows(spark, tmp_path, any_size):
    march_batch = [sale(1), sale(2), sale(2, price="600")]
    april_batch = [sale(1, price="1", received=APRIL), sale(3, received=APRIL)]
    ledger = open_ledger(spark, str(tmp_path))
    for name, rows in [
        ("early", march_batch),
        ("late", april_batch),
        ("again", march_batch + april_batch),
    ]:
        merge_delivery(
            ledger, name, create_small_dataframe(spark, rows, SCHEMAS["ventes"])
        )
    assert_rows(ledger.read(), [*april_batch, sale(2, price="600")])
    assert_rows(
        ledger.history(), [(1, "early", 2, 0), (2, "late", 1, 1), (3, "again", 0, 0)]
    )


def test_upsert_distinguishes_batches_with_same_month_and_size(spark, tmp_path):
    def upsert_batch(*rows):
        raw_dir = write_tables(tmp_path / "raw", ventes=rows)
        return sales.till_monthly_upsert(spark, raw_dir, str(tmp_path))

    corrected = sale(1, price="1", received=MARCH.replace(day=20))
    upsert_batch(sale(1), sale(2))
    assert_rows(upsert_batch(corrected, sale(3)), [corrected, sale(2), sale(3)])
    files_before = sorted((tmp_path / "till_ledger").rglob("*"))
    assert_rows(upsert_batch(sale(3), corrected), [corrected, sale(2), sale(3)])
    assert sorted((tmp_path / "till_ledger").rglob("*")) == files_before


def test_ledger_compacts_small_files_and_drops_superseded_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged, "MAX_SMALL_FILES", 2)
    ledger = open_ledger(spark, str(tmp_path))
    corrected = sale(1, price="1", received=APRIL)
    n_files = []
    for batch_id, row in enumerate([sale(1), sale(2), corrected, sale(3), sale(4)]):
        merge_delivery(
            ledger,
            str(batch_id),
            create_small_dataframe(spark, [row], SCHEMAS["ventes"]),
        )
        n_files.append(len(ledger.files))
    assert n_files == [1, 2, 2, 3, 1]
    assert pq.read_metadata(tmp_path / ledger.files[0]).num_rows == 4
    assert_rows(ledger.read(), [corrected, sale(2), sale(3), sale(4)])


def test_dashboard_appends_batches_and_restates_earlier_months(spark, tmp_path):
    march_batch = [
        sale(1),
        sale(2, quantity=None),
        sale(9, day=None, region="Nulle", product="Sel"),
    ]
    april_batch = [
        sale(1, received=APRIL),
        sale(2, quantity=6.0, shop="B", received=APRIL),
    ]
    regions = [("Valdoré", "Ouest", 1)]
    output_dir = tmp_path / "out"
    audits = {}
    for batch_month, rows in (
        ("2025-03", march_batch),
        ("2025-04", march_batch + april_batch),
    ):
        raw_dir = write_tables(tmp_path / "raw", ventes=rows, regions_ref=regions)
        files_before = set(output_dir.glob("sales_dashboard/*/part-*"))
        sales.sales_dashboard_refresh(spark, raw_dir, str(output_dir))
        assert files_before < set(output_dir.glob("sales_dashboard/*/part-*"))
        for name in ("journal", "validation"):
            audits[batch_month, name] = read_pandas(
                output_dir, f"till_export_clean_{name}"
            )
    group_key = ("Valdoré", "Bazar", date(2025, 2, 28))
    assert_rows(
        sales.sales_dashboard_refresh(spark, raw_dir, str(output_dir)),
        [
            ("2025-03", *group_key, 2, 1, 0, 2000.0, 1000.0, None),
            ("2025-04", *group_key, 3, 2, 0, 6000.0, 2000.0, 2000.0),
        ],
    )
    for (batch_month, name), expected in audits.items():
        stored = read_pandas(
            output_dir / f"sales_dashboard_{name}", f"delivery={batch_month}"
        )
        assert_rows(stored[expected.columns].values.tolist(), expected.values.tolist())
        assert set(stored.job_version) == {__version__}
    assert read_pandas(output_dir, "shop_league_table").revenue.sum() == 6000 + 1000


def test_no_transaction_leaks_between_train_and_test(
    spark, source, store, clean_sales, any_size
):
    rows = sales.sales_leak_free_split(spark, source, store).toPandas()
    sale_dates = sorted(clean_sales.date_vente.dropna())
    cutoff = sale_dates[math.ceil(0.75 * len(sale_dates)) - 1]
    assert len(rows) == len(clean_sales) and set(rows.cutoff_date) == {cutoff}
    subset_by_flags = {frozenset([False]): "train", frozenset([True]): "test"}
    for _, versions in rows.groupby("id_transaction"):
        after_cutoff_flags = frozenset(versions.date_vente.dropna() > cutoff)
        assert set(versions.time_subset) == {
            subset_by_flags.get(after_cutoff_flags, "excluded")
        }
    random_split = rows[["id_transaction", "random_subset"]].drop_duplicates()
    assert random_split.id_transaction.is_unique
    assert (random_split.random_subset == "test").sum() == math.ceil(
        len(random_split) / 4
    )


def test_ledger_rejects_batch_with_schema_mismatch(spark, tmp_path):
    batch = arrow_table("ventes", [sale(1)]).drop_columns("boutique")
    pq.write_table(batch, tmp_path / "ventes.parquet")
    with pytest.raises(SchemaMismatch, match="boutique"):
        sales.till_monthly_upsert(spark, str(tmp_path))


def test_uncommitted_merge_is_ignored_on_read_and_retried(spark, tmp_path):
    rows = [sale(1), sale(2), sale(1, price="1", received=APRIL)]
    source = write_tables(tmp_path / "raw", ventes=rows)
    output_dir = tmp_path / "out"
    sales.till_monthly_upsert(spark, source, str(output_dir))
    first_commit, last_commit = sorted((output_dir / "till_ledger").iterdir())
    files_before = sorted(first_commit.iterdir())
    (last_commit / "_SUCCESS").unlink()
    assert_rows(open_ledger(spark, str(output_dir / "till_ledger")).read(), rows[:2])
    assert_rows(sales.till_monthly_upsert(spark, source, str(output_dir)), rows[1:])
    assert sorted(first_commit.iterdir()) == files_before
