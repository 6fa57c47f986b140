"""Bootstrap confidence intervals for medians, avoiding an O(rows * resamples) cost.

A resample's median depends only on the positions of its middle draws in the sorted data.
These are order statistics of uniform draws, which follow beta distributions. Sampling the
positions directly gives exactly the same distribution as full-size resampling with replacement.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    get,
    last,
    lit,
    pandas_udf,
    posexplode,
    signum,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import ArrayType, LongType

from tamis.functions.columns import ColumnOrName
from tamis.functions.distributions import normal_quantile, normal_tail
from tamis.functions.draws import DEFAULT_SEED, random_bits
from tamis.functions.numeric import clip
from tamis.operators.inference.contrasts import (
    CONTRAST_SIDE,
    Contrast,
    contrast_values,
    pivot_contrast_sides,
)
from tamis.operators.inference.intervals import CONFIDENCE, normal_critical
from tamis.operators.lookup import join_lookup, summarise
from tamis.operators.quantiles import frequency_table, quantile, value_at
from tamis.sources.checkpoints import checkpoint_summary

RESAMPLES = 5000

# A resampled median's position deviates from n / 2 by this multiple of sqrt(n) with
# probability below 1e-21.
_MIDDLE_REACH = 5


@pandas_udf(ArrayType(LongType()))
def _sample_median_positions(
    sizes: pd.Series, seeds: pd.Series, counts: pd.Series
) -> pd.Series:
    """Sample the two middle positions of each resample, flattened into one array per group."""

    def sample_positions(n: int, seed: int, n_resamples: int) -> np.ndarray:
        rng = np.random.default_rng(seed % 2**64)
        rank = (n + 1) // 2
        lower = rng.beta(rank, n - rank + 1, n_resamples)
        upper = (
            lower if n % 2 else lower + (1 - lower) * rng.beta(1, n - rank, n_resamples)
        )
        return np.minimum(np.column_stack([lower, upper]).ravel() * n, n - 1).astype(
            np.int64
        )

    return pd.Series(
        [sample_positions(*group) for group in zip(sizes, seeds, counts)], dtype=object
    )


def bootstrap_medians(
    df: DataFrame, value: ColumnOrName, by: Sequence[str], n_resamples: int, seed: int
) -> DataFrame:
    """Return ``n``, the ``median`` and an array of bootstrap ``medians`` for each group.

    For odd-sized groups, ``below`` and ``above`` are the sorted values adjacent to the median.
    """
    midpoint = expr("n_total DIV 2")
    radius = 1 + _MIDDLE_REACH * sqrt("n_total")
    is_near_median = (col("n_running") >= midpoint - radius) & (
        col("n_below") <= midpoint + radius
    )
    central_values = checkpoint_summary(
        frequency_table(df, value, by).where(is_near_median)
    )
    stats = summarise(
        central_values,
        by,
        n=F.max("n_total"),
        median=quantile(0.5),
        below=value_at(midpoint - 1),
        above=value_at(midpoint + 1),
    ).where("n > 0")
    positions = _sample_median_positions(
        "n", random_bits(struct(*by, "n"), seed), lit(n_resamples)
    )
    draws = stats.select(*by, posexplode(positions).alias("_draw", "_at"))

    # As-of join: sort the draws together with the central values by position, then forward-fill.
    value_offsets = central_values.select(*by, "value", col("n_below").alias("_at"))
    filled_value = last("value", ignorenulls=True).over(
        Window.partitionBy(*by).orderBy("_at", "_draw")
    )
    sampled_values = (
        value_offsets.unionByName(draws, allowMissingColumns=True)
        .select(*by, expr("_draw DIV 2 AS _resample"), filled_value.alias("_hit"))
        .where("_resample IS NOT NULL")
    )
    resample_medians = summarise(
        sampled_values, [*by, "_resample"], _median=avg("_hit")
    )
    medians_array = sort_array(collect_list(struct("_resample", "_median")))["_median"]
    return join_lookup(
        summarise(resample_medians, by, medians=medians_array), stats, by
    )


def _sorted_quantile(array_col: str, p: Column | float) -> Column:
    position = p * (array_size(array_col) - 1)
    low, high = (
        get(array_col, round_fn(position).try_cast("int")) for round_fn in (floor, ceil)
    )
    return low + (high - low) * (position % 1)


def median_difference_interval(
    df: DataFrame,
    value: ColumnOrName,
    contrast: Contrast,
    n_resamples: int = RESAMPLES,
    confidence: float = CONFIDENCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row with the difference in medians (``gap``) and its percentile bootstrap CI."""
    values = contrast_values(df, value, [contrast])
    group_medians = bootstrap_medians(values, "value", CONTRAST_SIDE, n_resamples, seed)
    differences = sort_array(zip_with("medians_a", "medians_b", lambda a, b: a - b))
    return (
        pivot_contrast_sides(group_medians, [contrast])
        .withColumn("gaps", differences)
        .select(
            "n_a",
            "n_b",
            expr("median_a - median_b AS gap"),
            _sorted_quantile("gaps", (1 - confidence) / 2).alias("ci_low"),
            _sorted_quantile("gaps", (1 + confidence) / 2).alias("ci_high"),
        )
    )


def _median_acceleration() -> Column:
    """Compute the median's BCa acceleration from the jackknife skewness.

    A closed form exists because there are at most three distinct leave-one-out medians. For an
    even sample size they are symmetric, so the acceleration is 0.
    """
    n, half = col("n"), expr("n DIV 2")
    shift_up = expr("(above - median) / 2")
    shift_down = expr("(below - median) / 2")
    mean = (half + 1) * (shift_up + shift_down) / n
    sum_squares, sum_cubes = (
        half * ((mean - shift_up) ** power + (mean - shift_down) ** power)
        + (mean - shift_up - shift_down) ** power
        for power in (2, 3)
    )
    return zeroifnull(when(n % 2 == 1, try_divide(sum_cubes, 6 * sum_squares**1.5)))


def median_bca_intervals(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str] = (),
    n_resamples: int = RESAMPLES,
    confidence: float = CONFIDENCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each group's median and its bias-corrected and accelerated (BCa) bootstrap CI."""
    median = col("median")
    bias = col("bias")
    acceleration = col("acceleration")
    n_below = aggregate(
        "medians", lit(0.0), lambda acc, x: acc + (1 + signum(median - x)) / 2
    )
    corrections = {
        "medians": sort_array("medians"),
        "bias": normal_quantile(clip("n_below", 0.5, n_resamples - 0.5) / n_resamples),
        "acceleration": _median_acceleration(),
    }
    z_critical = normal_critical(confidence)
    quantile_levels = {
        name: normal_tail(-bias - try_divide(bias + z, 1 - acceleration * (bias + z)))
        for name, z in (("ci_low", -z_critical), ("ci_high", z_critical))
    }
    bounds = (
        _sorted_quantile("medians", col(name)).alias(name) for name in quantile_levels
    )
    return (
        bootstrap_medians(df, value, by, n_resamples, seed)
        .withColumn("n_below", n_below)
        .withColumns(corrections)
        .withColumns(quantile_levels)
        .select(*by, "n", "median", *bounds)
    )
