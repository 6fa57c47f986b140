"""Descriptive statistics for a numeric column: central tendency, dispersion and shape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tamis.functions.aggregates import exact_mean, sum_or_zero, variance, has_variation
from tamis.functions.columns import ColumnOrName, as_column
from tamis.operators.lookup import join_lookup, summarise, with_group_statistics
from tamis.operators.quantiles import (
    QUARTILES,
    frequency_table,
    medians,
    quantile_aggregates,
)
from tamis.sources.checkpoints import checkpoint_summary

# The bias-corrected estimates G1 and G2, from the central moments of n values.
_SKEWNESS = """
    CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0D
         ELSE sqrt(n * (n - 1D)) / (n - 2) * try_divide(m3, pow(m2, 1.5)) END"""
_EXCESS_KURTOSIS = """
    CASE WHEN n < 4 THEN NULL WHEN m2 = 0 THEN 0D
         ELSE (n - 1D) / (n - 2) / (n - 3) * ((n + 1) * (m4 / m2 / m2 - 3) + 6) END"""


def compute_moments(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Compute ``n``, ``mean``, ``minimum``, ``maximum`` and ``squares`` per group.

    Groups without non-null values are omitted. ``squares`` is the sum of squared deviations from
    the mean. ``weight_col`` holds optional frequency weights.
    """
    x = col("_x")
    non_null_df = df.withColumn("_x", as_column(value).cast("double")).filter(
        x.isNotNull()
    )
    if weight_col:
        weight = col(weight_col)
        n = sum_or_zero(weight)
        mean = when(has_variation(x), F.sum(weight * x) / n).otherwise(F.min(x))
        non_null_df = with_group_statistics(non_null_df, by, _mean=mean)
        sum_squares = F.sum(weight * (x - col("_mean")) ** 2)
    else:
        n, mean = count("*"), exact_mean(x)
        sum_squares = variance(x, ddof=0) * n
    return summarise(
        non_null_df,
        by,
        n=n,
        mean=mean,
        minimum=F.min(x),
        maximum=F.max(x),
        squares=sum_squares,
    )


def describe_frequencies(freq_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``describe`` statistics from a frequency table."""
    n, deviation = col("n"), expr("value - mean")
    central_moments = {
        f"m{power}": F.sum(n * deviation**power) / F.sum(n) for power in (2, 3, 4)
    }
    stats_df = summarise(
        freq_df,
        by,
        n=sum_or_zero(n),
        mean=F.max("mean"),
        minimum=F.min("value"),
        **quantile_aggregates(QUARTILES),
        maximum=F.max("value"),
        **central_moments,
    )
    derived_stats = {
        "sd": expr("sqrt(try_divide(m2 * n, n - 1))"),
        "skewness": expr(_SKEWNESS),
        "excess_kurtosis": expr(_EXCESS_KURTOSIS),
    }
    return stats_df.withColumns(derived_stats).drop(*central_moments)


def describe(
    df: DataFrame, value: ColumnOrName, by: Sequence[str] = (), mad: bool = False
) -> DataFrame:
    """Compute count, mean, min, max, exact quartiles, ``sd``, skewness and excess kurtosis.

    Skewness and kurtosis are bias-corrected. Set ``mad`` to include the unscaled median absolute
    deviation. The input is scanned once; later passes read its frequency table.
    """
    freq_df = frequency_table(df, value, by)
    stats_df = describe_frequencies(freq_df, by)
    if not mad:
        return stats_df
    stats_df = checkpoint_summary(stats_df)
    with_median_df = join_lookup(freq_df, stats_df.select(*by, "median"), by)
    return join_lookup(
        stats_df,
        medians(with_median_df, expr("abs(value - median)"), "mad", by, "n"),
        by,
    )
