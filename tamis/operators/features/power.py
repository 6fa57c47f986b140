"""The Yeo-Johnson transformation with a maximum-likelihood exponent.

On the signed log scale u = sign(x) ln(1 + |x|) the transformation is expm1(r u) / r, where the
rate r is the exponent for positive values and the exponent minus 2 for negative ones. Spark
aggregates all rows into narrow bins of u, each represented by two points that preserve its weight,
mean and variance. This takes two scans and matches the likelihood to about nine digits for any
exponent.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expm1,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    signum,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tamis.functions.columns import ColumnOrName, as_column
from tamis.operators.lookup import summarise, with_group_statistics

_BINS = 4096
_SEARCH_STEPS = 70

# Cap r u so that exp(r u) stays well below double-precision overflow.
_MAX_LOG_GROWTH = 300.0

# Replaces a rate of 0 to avoid division by zero. In that limit the transformation reduces to u.
_TINY_RATE = 1e-100


def _signed_log(value: ColumnOrName) -> Column:
    return signum(value) * log1p(F.abs(value))


@dataclass(frozen=True)
class YeoJohnson:
    """A fitted exponent with the ``centre`` and ``spread`` used to standardise the output.

    Values are offset by ``origin`` on the log scale to avoid precision loss for large inputs.
    This only shifts and scales the output, so it cancels out after standardisation.
    """

    exponent: float = 1.0
    origin: float = 0.0
    centre: float = 0.0
    spread: float = 1.0

    def apply(self, value: ColumnOrName) -> Column:
        """Transform and standardise a column of positive or negative values."""
        value = as_column(value)
        rates = [self.exponent or _TINY_RATE, self.exponent - 2 or _TINY_RATE]
        same_sign = value >= 0 if self.origin >= 0 else value < 0
        origin_rate, opposite_rate = rates if self.origin >= 0 else reversed(rates)
        u = _signed_log(value)

        def transform(rate: float, offset: Column) -> Column:
            return expm1(least(rate * offset, lit(_MAX_LOG_GROWTH))) / rate

        log_scale = min(-origin_rate * self.origin, _MAX_LOG_GROWTH)
        opposite_branch = math.expm1(log_scale) / origin_rate + math.exp(
            log_scale
        ) * transform(opposite_rate, u)
        transformed = when(same_sign, transform(origin_rate, u - self.origin)).when(
            ~same_sign, opposite_branch
        )
        return (transformed - self.centre) / self.spread


def _maximise_likelihood(u: np.ndarray, weights: np.ndarray) -> YeoJohnson:
    if u.min() == u.max():
        return YeoJohnson(origin=float(u[0]))
    weights = weights / weights.sum()
    mean_u = float(np.sum(weights * u))
    origin = mean_u if u.min() >= 0 or u.max() < 0 else 0.0

    def compute_mean_and_sd(exponent: float) -> tuple[float, float]:
        rate = np.where(u >= 0, exponent or _TINY_RATE, exponent - 2 or _TINY_RATE)
        transformed = np.expm1(rate * (u - origin)) / rate
        mean = float(np.sum(weights * transformed))
        return mean, math.sqrt(np.sum(weights * (transformed - mean) ** 2))

    def log_likelihood(exponent: float) -> float:
        return exponent * (mean_u - origin) - math.log(compute_mean_and_sd(exponent)[1])

    # The log-likelihood is concave in the exponent, so a ternary search finds its maximum.
    min_offset = 1e-9 * float(np.ptp(u))
    low = -_MAX_LOG_GROWTH / max(origin - float(u.min()), min_offset)
    high = _MAX_LOG_GROWTH / max(float(u.max()) - origin, min_offset)
    for _ in range(_SEARCH_STEPS):
        left = 0.55 * low + 0.45 * high
        right = 0.45 * low + 0.55 * high
        low, high = (
            (left, high)
            if log_likelihood(left) < log_likelihood(right)
            else (low, right)
        )
    return YeoJohnson(low, origin, *compute_mean_and_sd(low))


def fit_yeo_johnson_by(
    df: DataFrame, value: ColumnOrName, by: Sequence[str], weight_col: str | None = None
) -> dict[tuple, YeoJohnson]:
    """Fit one transformation per group, keyed by the tuple of its ``by`` values.

    Intended for a small number of groups, such as columns and folds, because about 4,096 bins per
    group are collected to the driver.
    """
    u = col("_u")
    low = col("_low")
    n = col(weight_col) if weight_col else lit(1)
    log_df = df.filter(isnotnull(value)).withColumn("_u", _signed_log(value))
    with_range_df = with_group_statistics(
        log_df, by, _low=F.min(u), _step=(F.max(u) - F.min(u)) / _BINS
    )
    edge = low + zeroifnull(floor(try_divide(u - low, "_step"))) * col("_step")
    binned_df = with_range_df.withColumns({"_edge": edge, "_negative": u < 0})
    first_moment, second_moment = (
        F.sum(n * (u - col("_edge")) ** power) / F.sum(n) for power in (1, 2)
    )
    bin_stats_df = summarise(
        binned_df,
        [*by, "_edge", "_negative"],
        mean=col("_edge") + first_moment,
        sd=sqrt(greatest(second_moment - first_moment * first_moment, lit(0.0))),
        rows=F.sum(n),
    )
    columns = bin_stats_df.select(*by, "mean", "sd", "rows").toArrow().to_pydict()
    points_by_group = defaultdict(list)
    for *group, mean, sd, n_rows in zip(*columns.values()):
        points_by_group[tuple(group)] += [(mean - sd, n_rows), (mean + sd, n_rows)]
    return {
        group: _maximise_likelihood(*np.array(sorted(points)).T)
        for group, points in points_by_group.items()
    }


def fit_yeo_johnson(df: DataFrame, value: ColumnOrName) -> YeoJohnson:
    """Fit the transformation that brings the non-null values closest to a normal distribution."""
    return fit_yeo_johnson_by(df, value, []).get((), YeoJohnson())
