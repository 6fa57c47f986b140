"""Test that the dashboard's history and latest reports share a single cleaning pass."""

from unittest.mock import Mock

from tamis.catalog import get_reference_queries
from tamis.plans.sales import cleaning, dashboard
from tests.support import assert_matches_sql


def test_export_is_cleaned_once_for_all_outputs(spark, source, tmp_path, monkeypatch):
    with_types_spy = Mock(wraps=cleaning.with_types)
    for module in (cleaning, dashboard):
        monkeypatch.setattr(module, "with_types", with_types_spy)
    dashboard.sales_dashboard_refresh(spark, source, str(tmp_path))
    assert with_types_spy.call_count == 1
    output_df = spark.read.parquet(f"{tmp_path}/till_export_clean").select(
        *cleaning.SALES_COLUMNS
    )
    assert_matches_sql(output_df, get_reference_queries()["till_export_clean"], source)
