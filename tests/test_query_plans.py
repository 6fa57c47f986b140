"""Test the physical plan properties that determine how jobs scale."""

import re

import pytest

from tamis.operators.duplicates import keep_top_n_per_key
from tamis.plans import households, sales, weather
from tamis.sources.tables import read_table
from tests.support import physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        households.income_outlier_flags,
        households.income_scalers,
        households.living_standard_terciles,
    ],
)
def test_fitted_statistics_are_applied_without_shuffle_or_python_udf(
    spark, source, job, capsys
):
    plan = physical_plan(job(spark, source), capsys)
    assert count_shuffles(plan) == 0 and "Python" not in plan and "Join" not in plan


def test_scan_prunes_unused_columns(spark, source, capsys):
    plan = physical_plan(households.income_scalers(spark, source), capsys)
    assert "ReadSchema: struct<id_menage:string,revenu_mensuel_fcfa:double>" in plan


def test_text_predicate_is_pushed_down_to_scan(spark, source, capsys):
    plan = physical_plan(households.household_text_filter(spark, source), capsys)
    assert "EqualTo(milieu,Rural)" in plan


def test_sales_are_cleaned_in_the_jvm(spark, source, capsys):
    plan = physical_plan(sales.stock_valuation(spark, source), capsys)
    assert "Python" not in plan and "recu_le" not in plan


def test_station_windows_share_one_shuffle(spark, source, capsys):
    assert (
        count_shuffles(
            physical_plan(weather.station_wind_outliers(spark, source), capsys)
        )
        == 2
    )


def test_top_n_applies_partial_window_limit_before_shuffle(spark, source, capsys):
    top_n_df = keep_top_n_per_key(
        read_table(spark, source, "ventes"), ["boutique"], ["recu_le"]
    )
    assert re.search(r"row_number\(\), 1, Partial", physical_plan(top_n_df, capsys))
