"""Test column profiling, missing-value triage and association screening against pandas."""

from itertools import combinations
from math import inf, nan

import numpy as np
import pandas as pd
import pytest

from tamis.operators.features.encoding import fit_one_hot_encodings
from tamis.operators.imputation.triage import (
    apply_actions,
    choose_actions,
    compute_missing_stats,
)
from tamis.operators.inference.associations import screen_associations
from tamis.plans import households, profiles
from tamis.sources.tables import create_small_dataframe
from tests import brute
from tests.support import assert_rows, read_pandas


def test_raw_column_profile_matches_pandas(spark, source):
    result = profiles.raw_column_profile(spark, source).toPandas()
    assert (
        result.pct_missing.is_monotonic_decreasing and result.table_name.nunique() == 6
    )
    for table, rows in result.groupby("table_name"):
        raw = read_pandas(source, table)
        assert sorted(rows.column_name) == sorted(raw.columns)
        for row in rows.itertuples():
            values = raw[row.column_name]
            counts = (
                len(values),
                values.isna().sum(),
                values.nunique(),
                values.isna().mean() > 0.5,
            )
            assert (row.n_rows, row.n_missing, row.n_distinct, row.sparse) == counts
            assert row.pct_missing == pytest.approx(
                100 * values.isna().mean(), abs=0.005
            )
            non_null = (
                values.dropna().astype(str)
                if values.dtype == object
                else values.dropna()
            )
            assert pd.Series([row.example]).astype(non_null.dtype).isin(non_null).all()


def test_triage_thresholds_are_inclusive(spark):
    def make_column(n_missing, missing_value=None):
        return [missing_value] * n_missing + [2.0] * (39 - n_missing) + [inf]

    rows = zip(
        make_column(0),
        make_column(1, nan),
        make_column(2),
        make_column(20),
        make_column(21),
        make_column(21),
    )
    df = create_small_dataframe(
        spark, rows, "a double, b double, c double, d double, e double, f double"
    )
    missing_stats = compute_missing_stats(df)
    actions = choose_actions(missing_stats, keep=["f"])
    assert missing_stats["b"] == (40, 1, 2.0)
    assert list(actions.values()) == [
        "keep",
        "drop_rows",
        "flag",
        "flag",
        "drop_column",
        "flag",
    ]
    reduced = apply_actions(df, actions).toPandas()
    assert list(reduced) == [*"abcdf", "c_manquant", "d_manquant", "f_manquant"]
    assert len(reduced) == 39 and reduced.d_manquant.equals(reduced.d.isna())


def test_triage_report_matches_stored_tables(spark, source, tmp_path):
    report_df = profiles.missing_data_triage(spark, source, str(tmp_path))
    raw = read_pandas(source, "clients_mobile")
    reduced = read_pandas(tmp_path, "clients_mobile_reduced")
    complete = raw.dropna(subset=raw.columns[raw.isna().mean() < 0.05])
    assert sorted(reduced.id_client) == sorted(complete.id_client)

    def compute_stats(table, name):
        if name not in table:
            return len(table), None, None
        values = table[name]
        mean = (
            float(values[np.isfinite(values)].mean()) if values.dtype == float else None
        )
        return len(table), values.isna().sum(), mean

    expected = [
        (name, *compute_stats(raw, name), *compute_stats(reduced, name)) for name in raw
    ]
    customer_report_df = report_df.where("table_name = 'clients_mobile'")
    assert_rows(customer_report_df.drop("table_name", "action"), expected)
    assert "segment_reel" not in reduced and report_df.count() == 28


def reference_association(a: pd.Series, b: pd.Series) -> tuple:
    if a.dtype != object and b.dtype != object:
        r, dof = a.corr(b), len(a) - 2
        return "pearson", r, r, brute.t_two_sided(r * np.sqrt(dof / (1 - r * r)), dof)
    if a.dtype == b.dtype:
        contingency = pd.crosstab(a, b).to_numpy()
        dof, chi2, p_value, cramers_v, min_expected = brute.chi_square(contingency)
        if dof == 1 and min_expected < 5:
            return (
                "fisher",
                chi2,
                cramers_v,
                brute.fisher_exact(*contingency.ravel().tolist()),
            )
        return "chi2", chi2, cramers_v, p_value
    values, levels = (a, b) if b.dtype == object else (b, a)
    if levels.nunique() != 2:
        *_, eta, f, p_value = brute.anova(values, levels)
        return "anova", f, eta, p_value
    first, second = (group for _, group in values.groupby(levels))
    t, _, p_value = brute.welch_t_test(first, second)
    pooled_var = sum((len(group) - 1) * group.var() for group in (first, second)) / (
        len(values) - 2
    )
    return "welch", t, (first.mean() - second.mean()) / np.sqrt(pooled_var), p_value


def assert_associations_match(actual_df, table: pd.DataFrame) -> None:
    pairs = [(a, b, table[[a, b]].dropna()) for a, b in combinations(table.columns, 2)]
    tests = [
        (a, b, len(rows), *reference_association(rows[a], rows[b]))
        for a, b, rows in pairs
    ]
    adjusted_p_values = brute.adjusted([test[-1] for test in tests])
    expected = [
        (*test, *adjusted[1:]) for test, adjusted in zip(tests, adjusted_p_values)
    ]
    assert_rows(actual_df, expected, tolerance=1e-6)


def test_association_screen_covers_all_survey_variable_pairs(spark, source):
    clean = (
        households.household_clean(spark, source).toPandas().drop(columns="id_menage")
    )
    monetary_cols = ["revenu_mensuel_fcfa", "depenses_mensuelles_fcfa"]
    clean[monetary_cols] = np.log10(clean[monetary_cols])
    assert_associations_match(
        households.survey_association_screen(spark, source), clean
    )


def test_sparse_contingency_table_uses_fisher_exact_test(spark):
    rows = list(zip("aaaaabbbb", "xxxxyyyyx", [1, 2, 4, 3, 9, 7, 8, 9, 2]))
    df = create_small_dataframe(spark, rows, "`p.q` string, pair string, x int")
    result = screen_associations(df, df.columns)
    assert_associations_match(result, pd.DataFrame(rows, columns=df.columns))


def test_max_levels_is_enforced_per_column(spark):
    df = create_small_dataframe(
        spark, [("a", str(n)) for n in range(4)], "few string, many string"
    )
    assert len(fit_one_hot_encodings(df, df.columns, max_levels=4)[1].levels) == 3
    with pytest.raises(ValueError, match="many has more than 3"):
        fit_one_hot_encodings(df, df.columns, max_levels=3)
