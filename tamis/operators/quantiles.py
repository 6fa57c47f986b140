"""Exact quantiles and ranks from frequency tables.

Spark's ``percentile`` collects all distinct values of a group in one task. A frequency table is
counted map-side and accumulated in slices instead, and a quantile is then an ordinary aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    percentile_approx,
    when,
)

from tamis.functions.columns import ColumnOrName, as_column, stack
from tamis.operators.lookup import join_lookup, summarise
from tamis.operators.ordering import running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def count_values(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the count ``n`` of each distinct non-null ``value`` per group.

    ``weight`` names a column of frequency weights: the number of rows each row represents.
    """
    grouped = df.groupBy(*by, as_column(value).alias("value"))
    n = F.sum(weight) if weight else count("*")
    return grouped.agg(n.alias("n")).filter("value IS NOT NULL")


def frequency_table(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Build a cumulative frequency table for a numeric value.

    ``n_below`` and ``n_running`` are the exclusive and inclusive cumulative counts. Every row also
    has its group's ``n_total`` and ``mean``.
    """
    counts_df = count_values(df, as_column(value).cast("double"), by, weight)
    cumulative_df = running_totals(
        counts_df, ["value"], {"n": "n", "mass": expr("n * value")}, by
    )
    return cumulative_df.select(
        *by,
        "value",
        "n",
        expr("n_running - n AS n_below"),
        "n_running",
        "n_total",
        expr("if(n = n_total, value, mass_total / n_total) AS mean"),
    )


def value_at(position: Column) -> Column:
    """Aggregate a frequency table to the value at a 0-based position in sort order."""
    return F.min(when(col("n_running") > position, col("value")))


def quantile(p: float) -> Column:
    """Aggregate a frequency table to the quantile interpolated at position p * (n - 1)."""
    # Use a fraction so that a probability such as 1/3 gives an exact integer position when it should.
    fraction = Fraction(p).limit_denominator(10**9)
    position = (col("n_total") - 1.0) * fraction.numerator / fraction.denominator
    low = value_at(floor(position))
    high = value_at(ceil(position))
    weight = F.max(position % 1)
    return when(low == high, low).otherwise(low * (1 - weight) + high * weight)


def quantile_aggregates(probabilities: Mapping[str, float]) -> dict[str, Column]:
    """Return one frequency-table quantile aggregate per named probability."""
    return {name: quantile(p) for name, p in probabilities.items()}


def quantiles(
    df: DataFrame,
    value: ColumnOrName,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the quantiles of each group with non-null values, one column per named probability."""
    return summarise(
        frequency_table(df, value, by, weight), by, **quantile_aggregates(probabilities)
    )


def medians(
    df: DataFrame,
    value: ColumnOrName,
    output_column: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the median of each group with non-null values as ``output_column``."""
    return quantiles(df, value, {output_column: 0.5}, by, weight)


def column_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-group medians of several columns in one scan, keeping the column names."""
    values = [(i, col(name).cast("double")) for i, name in enumerate(columns)]
    long_df = df.select(*by, stack(values, "_column", "_value"))
    medians_df = medians(long_df, "_value", "_median", [*by, "_column"])
    column_index = col("_column")
    median = col("_median")
    pivot_aggs = {
        name: F.max(when(column_index == i, median)) for i, name in enumerate(columns)
    }
    return summarise(medians_df, by, **pivot_aggs)


def approximate_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Sequence[float],
    by: Sequence[str],
    rank_error: float,
) -> DataFrame:
    """Return the exact ``n`` and approximate ``value`` per group and probability ``p`` in one scan."""
    sketch = percentile_approx(value, list(probabilities), round(1 / rank_error))
    summary_df = summarise(df.dropna(subset=value), by, n=count("*"), value=sketch)
    return summary_df.select(
        *by, "n", inline(arrays_zip(lit(list(probabilities)).alias("p"), "value"))
    )


def with_ranks(df: DataFrame, ranks: Mapping[str, Column]) -> DataFrame:
    """Add named competition ranks: 1 plus the number of rows with a strictly smaller value.

    Negate a value to rank in descending order. Null values get a null rank. ``df`` must not contain
    duplicate rows, and is scanned twice.
    """
    values = [(name, value.cast("double")) for name, value in ranks.items()]
    long_df = df.select("*", stack(values, "_rank", "_value"))
    ranks_df = frequency_table(long_df, "_value", ["_rank"]).selectExpr(
        "_rank", "value AS _value", "n_below + 1 AS _place"
    )
    rank_name, rank = col("_rank"), col("_place")
    pivot_aggs = {name: F.max(when(rank_name == name, rank)) for name in ranks}
    return summarise(
        join_lookup(long_df, ranks_df, ["_rank", "_value"]), df.columns, **pivot_aggs
    )
