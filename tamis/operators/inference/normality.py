"""Normality checks: the Shapiro-Wilk test and normal scores for Q-Q plots."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    count,
    exp,
    expr,
    ln,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tamis.functions.columns import ColumnOrName
from tamis.functions.distributions import normal_tail
from tamis.functions.numeric import clip, polynomial
from tamis.operators.inference.probit import with_normal_quantile
from tamis.operators.lookup import summarise
from tamis.operators.ordering import with_row_numbers
from tamis.operators.quantiles import frequency_table
from tamis.operators.reshape import expand_ranges

# Polynomial coefficients of Royston's approximation (Applied Statistics remark R94), in ascending
# degree. The first two correct the two outermost weights and are evaluated at 1 / sqrt(n). The
# rest give the bound, mean and log standard deviation that normalise W, and are evaluated at n
# for n <= 11 and at ln(n) otherwise.
_OUTER_WEIGHT = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_INNER_WEIGHT = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_BOUND = (-2.273, 0.459)
_SMALL_MEAN = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_LOG_SD = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_LOG_SD = (-0.4803, -0.082676, 0.0030302)

RELIABLE_SAMPLE_SIZE_RANGE = (3, 5000)


def _order_statistic_sums(
    df: DataFrame, value: ColumnOrName, by: Sequence[str]
) -> DataFrame:
    """Aggregate sums and extremes of the centred order statistics and their normal scores ``m``."""
    i, n, m = col("i"), col("n_total"), col("m")
    x = expr("value - mean")
    frequencies_df = frequency_table(df, value, by)
    ranked_df = expand_ranges(frequencies_df, col("n_below") + 1, col("n_running"), "i")
    return summarise(
        with_normal_quantile(ranked_df, (i - 0.375) / (n + 0.25), "m"),
        by,
        n=count("*"),
        squares=F.sum(x * x),
        m_squares=F.sum(m * m),
        products=F.sum(m * x),
        m1=F.max(m),
        m2=zeroifnull(F.max(when((i < n) & (n > 5), m))),
        range1=F.max(x) - F.min(x),
        range2=F.max(when(i < n, x)) - F.min(when(i > 1, x)),
    )


def _p_value(w: Column, n: Column) -> Column:
    log_1_minus_w, log_n = ln(1 - w), ln(n)
    transformed_w = -ln(clip(polynomial(n, _SMALL_BOUND) - log_1_minus_w, lower=1e-300))
    z_small_n = (transformed_w - polynomial(n, _SMALL_MEAN)) / exp(
        polynomial(n, _SMALL_LOG_SD)
    )
    z_large_n = (log_1_minus_w - polynomial(log_n, _LARGE_MEAN)) / exp(
        polynomial(log_n, _LARGE_LOG_SD)
    )
    return (
        when(w == 1, 1.0)
        .when(n == 3, clip(6 / math.pi * asin(sqrt(w)) - 2, lower=0.0))
        .when(n > 3, normal_tail(when(n <= 11, z_small_n).otherwise(z_large_n)))
    )


def shapiro_wilk(
    df: DataFrame, value: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Shapiro-Wilk ``w`` and ``p_value`` per group, without sampling.

    Both are null for groups with fewer than three values or zero variance. ``p_reliable``
    indicates whether the group size is within the valid range of the p-value approximation.
    """
    n, norm = col("n"), sqrt("m_squares")
    a1_correction, a2_correction = (
        polynomial(n**-0.5, coeffs) for coeffs in (_OUTER_WEIGHT, _INNER_WEIGHT)
    )
    weights = {
        "a1": try_divide("m1", norm) + a1_correction,
        "a2": when(n > 5, try_divide("m2", norm) + a2_correction).otherwise(0.0),
    }
    weighted_df = _order_statistic_sums(df, value, by).withColumns(weights)
    estimates_df = weighted_df.selectExpr(
        "*",
        """sqrt(try_divide(1 - 2 * a1 * a1 - 2 * a2 * a2, m_squares - 2 * m1 * m1 - 2 * m2 * m2))
           AS scale""",
        """CASE WHEN n = 3 THEN range1 / sqrt(2)
                WHEN n > 3 THEN a1 * range1 + a2 * range2
                                + scale * (products - m1 * range1 - m2 * range2)
           END AS estimate""",
    )
    w = clip(try_divide(F.pow("estimate", 2), "squares"), upper=1.0)
    return estimates_df.select(*by, n, w.alias("w")).withColumns(
        {
            "p_value": _p_value(col("w"), n),
            "p_reliable": n.between(*RELIABLE_SAMPLE_SIZE_RANGE),
        }
    )


def with_normal_scores(df: DataFrame, value: str, key: str) -> DataFrame:
    """Add each row's ``position`` by ascending value and its ``normal_quantile`` for a Q-Q plot.

    Plotting positions are Filliben's medians of the uniform order statistics.
    """
    i, n = col("position"), col("group_size")
    max_probability = F.pow(0.5, 1 / n)
    probability = (
        when(i == n, max_probability)
        .when(i == 1, 1 - max_probability)
        .otherwise((i - 0.3175) / (n + 0.365))
    )
    scored_df = with_normal_quantile(
        with_row_numbers(df, [value, key]), probability, "normal_quantile"
    )
    return scored_df.select(*df.columns, i, "normal_quantile")
