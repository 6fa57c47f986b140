"""Tests for join reports with more keys than the per-task row limit."""

from tamis.operators import joins
from tests.support import assert_rows, max_partition_rows


def test_join_keys_are_counted_in_bounded_partitions(spark, monkeypatch, tiny_tasks):
    partition_sizes, summarise = [], joins.summarise

    def summarise_spy(df, by=(), /, **aggregates):
        if not by:
            partition_sizes.append(max_partition_rows(df))
        return summarise(df, by, **aggregates)

    monkeypatch.setattr(joins, "summarise", summarise_spy)
    left = spark.range(5000).selectExpr(
        "CASE WHEN id < 3000 THEN id WHEN id < 4000 THEN 2999 END"
    )
    right = spark.range(2000, 3500).union(spark.sql("VALUES (2999), (NULL)"))
    report = joins.join_report(left.toDF("key"), right.toDF("key"), ["key"])
    assert max(partition_sizes) < 2 * tiny_tasks
    assert_rows(
        report, [(5000, 1502, 1, 1, "many_to_many", 3000, 501, 3001, 6001, 3502, 6502)]
    )
