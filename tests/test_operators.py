"""Test the general-purpose operators on the small- and large-data code paths, with skewed keys."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    lit,
    spark_partition_id,
)

from tamis.operators import (
    joins,
    lookup,
    ordering,
    profiling,
    quantiles,
    reshape,
    validation,
)
from tamis.operators.batches import tree_reduce_batches
from tamis.operators.graph import connected_components
from tamis.sources.tables import create_small_dataframe
from tests.support import assert_rows, physical_plan


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Return skewed rows: about half share a group, a third share a value, and some have nulls."""
    rng = np.random.default_rng(1)
    values = np.where(rng.random(600) < 1 / 3, 7.0, rng.normal(5, 3, 600).round(1))
    values[::50] = np.nan
    groups = rng.choice(["hot", "hot", "hot", "a", "b", None], 600)
    return pd.DataFrame({"id": range(600), "g": groups, "x": values})


@pytest.fixture
def frame(spark, skewed):
    rows = skewed.astype(object).where(skewed.notna(), None).itertuples(index=False)
    return create_small_dataframe(
        spark, rows, "id int, g string, x double"
    ).repartition(5)


def test_running_totals_match_pandas_cumsum(frame, skewed, any_size):
    totals_df = ordering.running_totals(
        frame, [desc_nulls_last("x"), "id"], {"x": "x"}, ["g"]
    )
    ordered = skewed.sort_values(["x", "id"], ascending=[False, True])
    groups = ordered.x.fillna(0).groupby(ordered.g, dropna=False)
    expected = zip(ordered.id, groups.cumsum(), groups.transform("sum"))
    assert_rows(totals_df.select("id", "x_running", "x_total"), expected)


def test_tied_rows_get_consecutive_row_numbers_across_partitions(spark, large):
    result = ordering.with_row_numbers(
        spark.range(4000).select(lit("same").alias("x")), ["x"]
    )
    rows = result.select("position", spark_partition_id().alias("task")).toPandas()
    assert sorted(rows.position) == list(range(1, 4001))
    assert rows.task.value_counts().max() < 2500


def test_quantiles_interpolate_linearly(frame, skewed, any_size):
    probs = {"low": 0.0, "p1": 0.01, "third": 1 / 3, "half": 0.5, "high": 1.0}
    expected = [
        (None if pd.isna(group) else group, *values.quantile(list(probs.values())))
        for group, values in skewed.groupby("g", dropna=False).x
    ]
    assert_rows(quantiles.quantiles(frame, "x", probs, ["g"]), expected)


def test_group_statistics_are_joined_to_every_row(frame, skewed, any_size):
    result = lookup.with_group_statistics(frame, ["g"], mean=avg("x")).select(
        "id", "mean"
    )
    assert_rows(
        result, zip(skewed.id, skewed.groupby("g", dropna=False).x.transform("mean"))
    )


def test_large_lookup_uses_salted_join_instead_of_broadcast(frame, large, capsys):
    plan = physical_plan(
        lookup.with_group_statistics(frame, ["g"], mean=avg("x")), capsys
    )
    assert (
        "SortMergeJoin" in plan and "_salt" in plan and "BroadcastHashJoin" not in plan
    )


def test_tree_reduce_combines_partial_results(spark, large):
    df = spark.range(1000, numPartitions=7)
    totals = tree_reduce_batches(
        df, lambda batch: [batch.num_rows, sum(batch[0].to_pylist())]
    )
    assert totals == [1000, 499_500]
    assert tree_reduce_batches(df.limit(0), lambda batch: 1) is None


def test_connected_components_of_path_star_and_self_loop(spark, any_size):
    path = [(node + 1, node) for node in range(10, 22)]
    star = [(99, node) for node in range(50, 60)]
    edges_df = create_small_dataframe(
        spark, [*path, *star, *star, (7, 7)], "x int, y int"
    )
    expected = [(node, 10) for node in range(10, 23)]
    expected += [(node, 50) for node in [*range(50, 60), 99]]
    assert_rows(connected_components(edges_df), expected)


def test_checked_join_rejects_unexpected_duplicate_keys(spark):
    left_df = create_small_dataframe(
        spark, [("a", 1), ("a", 2), (None, 3)], "k string, x int"
    )
    right_df = create_small_dataframe(
        spark, [("a", 4), ("b", 5), (None, 6)], "k string, y int"
    )
    with pytest.raises(joins.UnsafeJoinError, match="repeated on the left"):
        joins.checked_join(left_df, right_df, ["k"])
    assert_rows(
        joins.checked_join(left_df, right_df, ["k"], "left", "many_to_one"),
        [("a", 1, 4, "both"), ("a", 2, 4, "both"), (None, 3, None, "left_only")],
    )


def test_pivot_wider_inverts_pivot_longer_and_rejects_duplicates(spark):
    rows = [("a", 1.0, None), ("b", 3.0, 4.0)]
    columns = {"q1": 1, "q2": 2}
    wide_df = create_small_dataframe(spark, rows, "k string, q1 double, q2 double")
    long_df = reshape.pivot_longer(wide_df, ["k"], columns, "quarter", "value")
    assert_rows(reshape.pivot_wider(long_df, ["k"], columns, "quarter", "value"), rows)
    with pytest.raises(SparkRuntimeException, match="repeated cell"):
        reshape.pivot_wider(
            long_df.union(long_df), ["k"], columns, "quarter", "value"
        ).collect()


def test_ranges_are_expanded_across_block_boundaries(spark):
    ranges_df = create_small_dataframe(spark, [(-5, 9000), (3, 3)], "a int, b int")
    expanded_df = reshape.expand_ranges(ranges_df, col("a"), col("b"), "i")
    result = expanded_df.groupBy("a").agg(
        count("*"), count_distinct("i"), F.min("i"), F.max("i")
    )
    assert_rows(result, [(-5, 9006, 9006, -5, 9000), (3, 1, 1, 3, 3)])


def test_failing_or_invalid_rules_do_not_abort_validation(frame):
    rules = [
        validation.unique("unique", "id"),
        validation.require("known", "x = x"),
        validation.forbid("misspelt", "no_such_column > 0"),
        validation.require("text as a number", "g > 0"),
    ]
    expected = [
        ("unique", 600, 0, True),
        ("known", 600, 12, False),
        ("misspelt", 600, None, False),
    ]
    expected += [("text as a number", 600, None, False)]
    assert_rows(validation.check_rules(frame, rules), expected)


def test_profiling_handles_mixed_types_and_empty_tables(spark):
    rows = [(0.0, "", b"\x01"), (-0.0, None, b"\x01"), (float("nan"), None, None)]
    df = create_small_dataframe(
        spark, rows, "x double, t string, b binary"
    ).withColumnRenamed("x", "a.b")
    profile_df = profiling.profile_columns({"t": df, "empty": df.select("t").limit(0)})
    assert [tuple(row) for row in profile_df.collect()] == [
        ("t", "t", "string", 3, 2, 66.67, 1, "", True),
        ("t", "a.b", "double", 3, 1, 33.33, 1, "0.0", False),
        ("t", "b", "binary", 3, 1, 33.33, 1, "01", False),
        ("empty", "t", "string", 0, 0, None, 0, None, False),
    ]
    assert profiling.drop_sparse_columns(df).columns == ["a.b", "b"]
