"""Tests for cleaning sales data that exceeds the per-task row limit."""

import pandas as pd
import pytest

from tamis.catalog import get_reference_queries
from tamis.plans import sales
from tamis.plans.sales import cleaning
from tests.support import assert_matches_sql


@pytest.fixture
def task_loads(monkeypatch, tiny_tasks) -> list[float]:
    """Record each deduplication's largest partition size as a ratio of the per-task row limit."""
    load_ratios, with_types = [], cleaning.with_types

    def with_types_spy(df):
        partition_ids = df.selectExpr("spark_partition_id() AS task").toPandas().task
        load_ratios.append(partition_ids.value_counts().max() / tiny_tasks)
        return with_types(df)

    monkeypatch.setattr(cleaning, "with_types", with_types_spy)
    return load_ratios


def test_clean_table_is_built_and_sorted_in_bounded_partitions(
    spark, source, tmp_path, task_loads, tiny_tasks
):
    clean_df = sales.till_export_clean(spark, source, str(tmp_path))
    partitions = list(
        map(pd.read_parquet, sorted(tmp_path.glob("till_export_clean/part-*")))
    )
    assert max(task_loads) < 2 and max(map(len, partitions)) < 2 * tiny_tasks
    dates = pd.concat(partitions).date_vente
    assert dates.head(dates.count()).is_monotonic_increasing
    assert_matches_sql(clean_df, get_reference_queries()["till_export_clean"], source)


@pytest.mark.parametrize(
    "name",
    [
        "till_cleaning_journal",
        "approx_basket_quantiles",
        "category_revenue_share",
        "daily_revenue_smoothing",
        "join_safety_report",
        "major_product_sales",
        "monthly_revenue_trend",
        "shop_product_totals",
        "shop_target_encoding",
        "weekly_revenue_record",
        "payment_mix_progress",
        "quarterly_revenue_reshape",
    ],
)
def test_reports_deduplicate_in_bounded_partitions(spark, source, task_loads, name):
    report = getattr(sales, name)(spark, source)
    assert max(task_loads) < 2
    if reference_sql := get_reference_queries().get(name):
        assert_matches_sql(report, reference_sql, source)
