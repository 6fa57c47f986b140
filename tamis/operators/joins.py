"""Join utilities: row origin tracking, cardinality checks, orphan counts and fuzzy matching."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    length,
    lit,
    sequence,
    struct,
    when,
)

from tamis.functions.aggregates import sum_or_zero
from tamis.functions.columns import all_not_null
from tamis.functions.text import match_ratio
from tamis.operators.lookup import broadcast_if_small, summarise
from tamis.operators.partitioning import summarise_high_cardinality
from tamis.sources.checkpoints import measure, checkpoint_summary

ORIGINS = ("both", "left_only", "right_only")
CARDINALITIES = ("one_to_one", "many_to_one", "one_to_many", "many_to_many")

_SIZE_COLUMNS = {
    "inner": "inner_rows",
    "left": "left_join_rows",
    "right": "right_join_rows",
    "full": "full_join_rows",
}


class UnsafeJoinError(ValueError):
    """Raised when a join violates the expected cardinality or row count."""


def join_with_origin(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "full",
    origins: Sequence[str] = ORIGINS,
) -> DataFrame:
    """Equi-join two DataFrames and add an ``origin`` column marking each row's source side(s)."""
    both, left_only, right_only = origins
    joined_df = left.withColumn("_left", lit(True)).join(
        right.withColumn("_right", lit(True)), list(on), how
    )
    origin = when(isnull("_right"), left_only).when(isnull("_left"), right_only)
    return joined_df.withColumn("origin", origin.otherwise(both)).drop(
        "_left", "_right"
    )


def align_tables(tables: Mapping[str, DataFrame], on: Sequence[str]) -> DataFrame:
    """Full outer join tables with unique keys, suffixing non-key columns with the table name."""
    renamed_dfs = (
        df.toDF(*(name if name in on else f"{name}_{suffix}" for name in df.columns))
        for suffix, df in tables.items()
    )
    return reduce(lambda left, right: left.join(right, list(on), "full"), renamed_dfs)


def join_report(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return a one-row report of duplicate join keys, orphan rows and row counts per join type.

    Row counts are derived from key counts, so many-to-many fan-out is measured without running
    the join. Keys containing a null never match. Both inputs should be cheap to rescan.
    """
    is_left = col("_left")
    n_left = col("_n_left")
    n_right = col("_n_right")
    keys_df = left.select(*on, lit(True).alias("_left")).union(
        right.select(*on, lit(False))
    )
    key_counts_df = summarise_high_cardinality(
        keys_df, on, _n_left=count_if(is_left), _n_right=count_if(~is_left)
    )
    is_valid_key = all_not_null(on)
    is_matched = is_valid_key & (n_left > 0) & (n_right > 0)
    totals_df = summarise(
        key_counts_df,
        left_rows=sum_or_zero(n_left),
        right_rows=sum_or_zero(n_right),
        left_repeated_keys=count_if(is_valid_key & (n_left > 1)),
        right_repeated_keys=count_if(is_valid_key & (n_right > 1)),
        left_orphans=sum_or_zero(when(~is_matched, n_left)),
        right_orphans=sum_or_zero(when(~is_matched, n_right)),
        inner_rows=sum_or_zero(when(is_matched, n_left * n_right)),
    )
    return totals_df.selectExpr(
        "left_rows",
        "right_rows",
        "left_repeated_keys",
        "right_repeated_keys",
        """concat(if(left_repeated_keys > 0, 'many', 'one'), '_to_',
                  if(right_repeated_keys > 0, 'many', 'one')) AS relation""",
        "left_orphans",
        "right_orphans",
        "inner_rows",
        "inner_rows + left_orphans AS left_join_rows",
        "inner_rows + right_orphans AS right_join_rows",
        "inner_rows + left_orphans + right_orphans AS full_join_rows",
    )


def checked_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "full",
    cardinality: str = "one_to_one",
    origins: Sequence[str] = ORIGINS,
) -> DataFrame:
    """Join and add ``origin``, raising if a ``one`` side of ``cardinality`` has duplicate keys.

    Also validates the joined row count against the count predicted from the join keys.
    """
    if cardinality not in CARDINALITIES or how not in _SIZE_COLUMNS:
        raise ValueError(
            f"expected one of {CARDINALITIES} and one of {tuple(_SIZE_COLUMNS)}"
        )
    left = checkpoint_summary(left)
    right = checkpoint_summary(right)
    report = join_report(left, right, on).first()
    for side, side_cardinality in zip(("left", "right"), cardinality.split("_to_")):
        n_duplicate_keys = report[f"{side}_repeated_keys"]
        if side_cardinality == "one" and n_duplicate_keys:
            raise UnsafeJoinError(
                f"not {cardinality}: {n_duplicate_keys} keys are repeated on the {side}"
            )
    joined_df, n_rows = measure(
        join_with_origin(left, right, on, how, origins), count("*")
    )
    if n_rows != report[_SIZE_COLUMNS[how]]:
        raise UnsafeJoinError(
            f"expected {report[_SIZE_COLUMNS[how]]} joined rows, found {n_rows}"
        )
    return joined_df


def fuzzy_match_names(
    df: DataFrame, reference_df: DataFrame, column: str, cutoff: float = 0.7
) -> DataFrame:
    """Add each distinct string's closest reference name (``suggestion``) and its ``similarity``.

    Two strings can only reach the cutoff if their lengths are close enough and they share enough
    characters. An equi-join on length and a shared-character filter therefore generate candidate
    pairs with no false negatives, and only those are scored. Ties go to the name that sorts last.
    """
    if not 0 < cutoff <= 1:
        raise ValueError("the cutoff must be above 0 and at most 1")
    input_length = length(column)
    reference_length = length("_listed")
    min_ratio = cutoff / (2 - cutoff)
    candidate_lengths = sequence(
        floor(reference_length * min_ratio), ceil(reference_length / min_ratio)
    )
    lookup_df, _ = broadcast_if_small(
        reference_df.toDF("_listed").withColumn("_length", explode(candidate_lengths))
    )
    unmatched_chars = call_function("translate", col(column), col("_listed"), lit(""))
    total_length = greatest(input_length + reference_length, lit(1))
    max_similarity = 2 * (input_length - length(unmatched_chars)) / total_length
    candidates_df = df.join(
        lookup_df, (input_length == col("_length")) & (max_similarity >= cutoff)
    )
    scored_df = candidates_df.select(
        column,
        col("_listed").alias("suggestion"),
        match_ratio("_listed", column).alias("similarity"),
    )
    best_matches_df = summarise(
        scored_df, [column], best=F.max(struct("similarity", "suggestion"))
    )
    suggestions_df = best_matches_df.select(
        column, "best.suggestion", "best.similarity"
    )
    return df.join(suggestions_df.filter(col("similarity") >= cutoff), column, "left")
