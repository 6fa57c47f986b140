"""Duplicate detection and removal for rows and keys.

Large groups of duplicates are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from tamis.functions.columns import ColumnOrName, total
from tamis.operators.lookup import summarise
from tamis.operators.partitioning import summarise_high_cardinality


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``copies``, treating nulls as equal."""
    return summarise_high_cardinality(df, df.columns, copies=count("*"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping task sizes bounded even when most rows are unique."""
    return summarise_high_cardinality(df, df.columns, _copies=count("*")).drop(
        "_copies"
    )


def count_duplicates_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct rows of same-schema tables, with a count column named for each table."""
    tagged_dfs = (
        df.withColumn("_table", lit(i)) for i, df in enumerate(tables.values())
    )
    union_df = reduce(DataFrame.unionByName, tagged_dfs)
    counts = {name: count_if(col("_table") == i) for i, name in enumerate(tables)}
    return summarise(union_df, union_df.drop("_table").columns, **counts)


def count_non_null_columns(columns: Sequence[str]) -> Column:
    """Count the non-null values across ``columns`` in each row."""
    return total([isnotnull(name).cast("int") for name in columns])


def keep_top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked by ``order_by``.

    Spark applies the rank limit within each input partition first, so a hot key shuffles at most
    ``n`` rows per partition.
    """
    rank = row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") <= n).drop("_rank")


def hash_row(columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 row hash, for use when storing the full row would be wasteful."""
    return unhex(sha2(to_json(struct(*columns)), 256))


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with ``n_rows``, distinct ``n_versions`` and ``differing_columns``."""

    def has_conflict(name: str) -> Column:
        return (F.min(name) < F.max(name)) | count(name).between(1, count("*") - 1)

    conflicting_cols = (
        when(has_conflict(name), name) for name in df.columns if name not in key_cols
    )
    key_stats_df = summarise(
        count_duplicates(df),
        key_cols,
        n_rows=F.sum("copies"),
        n_versions=count("*"),
        differing_columns=concat_ws(",", *conflicting_cols),
    )
    return key_stats_df.filter("n_rows > 1")
