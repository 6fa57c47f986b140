"""Tests for cleaning more station-day records than the per-task row limit."""

from tamis.catalog import get_reference_queries
from tamis.plans import weather
from tests.support import assert_matches_sql, data_folder


def test_station_partitioning_scales_with_day_count(spark, tmp_path, tiny_tasks):
    source = str(data_folder("sf0.01"))
    clean_df = weather.weather_clean(spark, source, str(tmp_path))
    assert len(clean_df.inputFiles()) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert_matches_sql(clean_df, get_reference_queries()["weather_clean"], source)
