"""Tests for joining a lookup too large to broadcast to a table too large to sort in one task."""

import pytest

from tamis.operators import lookup
from tests.support import assert_rows, max_partition_rows


@pytest.mark.parametrize("key_type", ["bigint", "int", "decimal(12, 0)"])
def test_large_lookup_is_joined_in_bounded_partitions(
    spark, large, tiny_tasks, key_type
):
    df = spark.range(8000).selectExpr("id", "nullif(id % 2000, 0) AS key")
    lookup_df = spark.range(1500).selectExpr(
        f"CAST(nullif(id, 0) AS {key_type}) AS key", "id AS fact"
    )
    joined = lookup.join_lookup(df, lookup_df, ["key"])
    assert max_partition_rows(joined) < 2 * tiny_tasks
    keys = (i % 2000 for i in range(8000))
    expected = [
        (i, key or None, key if key < 1500 else None) for i, key in enumerate(keys)
    ]
    assert_rows(joined, expected)
