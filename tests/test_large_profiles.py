"""Tests for profiling columns whose cardinality exceeds the per-task row limit."""

import re

import pytest

from tamis.operators import profiling
from tests.support import assert_rows, physical_plan


@pytest.fixture
def tables(spark, tiny_tasks):
    key = "if(id < 3000, concat('K', id), NULL) AS `the.key`"
    columns = (
        key,
        "if(id % 4 = 0, 'b', 'a') AS kind",
        "if(id < 10, double('nan'), id) AS x",
    )
    return {
        "t": spark.range(4000).selectExpr(*columns),
        "u": spark.range(4000).selectExpr(key),
    }


def shuffle_partition_counts(df, capsys) -> list[int]:
    return list(
        map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", physical_plan(df, capsys)))
    )


def test_profile_uses_separate_shuffles_only_for_high_cardinality_columns(
    tables, capsys
):
    profile = profiling.profile_columns(tables)
    partition_counts = shuffle_partition_counts(profile, capsys)
    assert len(partition_counts) == 3 and min(partition_counts) >= 20
    expected = [
        ("t", "the.key", "string", 4000, 1000, 25.0, 3000, "K0", False),
        ("t", "kind", "string", 4000, 0, 0.0, 2, "a", False),
        ("t", "x", "double", 4000, 10, 0.25, 3990, "10.0", False),
        ("u", "the.key", "string", 4000, 1000, 25.0, 3000, "K0", False),
    ]
    assert_rows(profile, expected)


def test_text_summary_uses_separate_shuffles_only_for_high_cardinality_columns(
    tables, capsys
):
    summary = profiling.summarise_text_columns(tables)
    partition_counts = shuffle_partition_counts(summary, capsys)
    assert len(partition_counts) == 2 and min(partition_counts) >= 20
    key_summaries = [(table, "the.key", 3000, 3000, "K0", 1) for table in tables]
    assert_rows(summary, [*key_summaries, ("t", "kind", 4000, 2, "a", 3000)])
