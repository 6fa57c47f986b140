"""Reproducible samples, hold-out sets and folds, determined by a seed and each row's unique key."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    when,
)

from tamis.functions.draws import DEFAULT_SEED, uniform
from tamis.operators.lookup import join_lookup, summarise
from tamis.operators.ordering import with_row_numbers, running_totals
from tamis.operators.quantiles import count_values
from tamis.sources.checkpoints import materialise, measure

TEST_SHARE = 0.25
FOLDS = 5

_SLICES_PER_PARTITION = 16


def draw_sample(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` rows (or all, if fewer) without replacement, with a 1-based ``draw_no``.

    The rows with the smallest random draws are selected. Only rows below a threshold are sorted;
    it is raised in the rare case that too few pass, so it never affects which rows are sampled.
    """
    draw = uniform(key, (seed, "sample"))
    threshold = (size + 6 * math.sqrt(size) + 10) / max(df.count(), 1)
    while True:
        candidates_df, n_rows = measure(df.filter(draw < threshold), count("*"))
        if n_rows >= size or threshold >= 1:
            break
        threshold *= 2
    sample_df = with_row_numbers(candidates_df, [draw, key]).filter(
        col("position") <= size
    )
    return sample_df.select(col("position").cast("int").alias("draw_no"), *df.columns)


def stratified_split(
    df: DataFrame,
    key: str,
    strata: Sequence[str] = (),
    test_share: float = TEST_SHARE,
    folds: int = FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``is_test`` and, for training rows, a ``fold``, with exact shares in every stratum.

    The test set size is rounded up, and fold sizes within a stratum differ by at most one.
    """
    if not 0 <= test_share <= 1 or folds < 1:
        raise ValueError(
            "the test share must lie in 0..1 and there must be at least one fold"
        )
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    draw = uniform(key, (seed, "split"))
    slice_key = floor(draw * (partitions * _SLICES_PER_PARTITION))
    position = col("position")
    size = col("group_size")
    is_test = position <= ceil(size * lit(Decimal(str(test_share))))
    return with_row_numbers(df, [draw, key], strata, slice_key).select(
        *df.columns,
        is_test.alias("is_test"),
        when(~is_test, (size - position) % folds).cast("int").alias("fold"),
    )


def split_by_key(
    df: DataFrame,
    key: str,
    time_column: str,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``cutoff``, ``time_subset`` and ``random_subset``, each constant within a key.

    The cutoff is the earliest time that covers the training share of rows with a non-null time. In
    the temporal split, a key is 'train' if all its times are at or before the cutoff, 'test' if all
    are after it, and 'excluded' otherwise. In the random split, ``test_share`` of the distinct
    keys, rounded up, are 'test'.
    """
    time_counts_df = running_totals(
        count_values(df, time_column), ["value"], {"n": "n"}
    )
    covers_train_share = col("n_running") >= col("n_total") * lit(
        1 - Decimal(str(test_share))
    )
    cutoff_df = time_counts_df.filter(covers_train_share).select(
        F.min("value").alias("cutoff")
    )
    keys_df = materialise(
        summarise(df, [key], _first=F.min(time_column), _last=F.max(time_column))
    )
    time_subset = when(expr("_last <= cutoff"), "train").when(
        expr("_first > cutoff"), "test"
    )
    assignments_df = join_lookup(
        stratified_split(keys_df, key, (), test_share, seed=seed), cutoff_df, []
    ).select(
        key,
        "cutoff",
        time_subset.otherwise("excluded").alias("time_subset"),
        when(col("is_test"), "test").otherwise("train").alias("random_subset"),
    )
    return join_lookup(df, assignments_df, [key])


def with_train_test_subset(
    df: DataFrame,
    key: str,
    label: str,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``subset``: 'test' or 'train', stratified by label, or 'unlabelled' for null labels."""
    split_df = stratified_split(
        df.filter(isnotnull(label)), key, [label], test_share, seed=seed
    )
    subset = when(col("is_test"), "test").otherwise("train")
    unlabelled_df = df.filter(isnull(label)).withColumn("subset", lit("unlabelled"))
    return split_df.select(*df.columns, subset.alias("subset")).union(unlabelled_df)
