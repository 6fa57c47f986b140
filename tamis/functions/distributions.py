"""Tail probabilities and quantiles used by the statistical tests. Null inputs return null.

Tail probabilities use the special functions of Apache Commons Math, which ships with Spark, so
they run in the JVM alongside the aggregates. Spark only allows these calls in a projection, so
compute the statistic in one step and its p-value in the next.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    lit,
    log1p,
    pandas_udf,
    reflect,
    sequence,
    tan,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType

from tamis.functions.columns import ColumnOrName, as_column

# Above this many denominator degrees of freedom, the incomplete beta function is less accurate
# than Bartlett's chi-square approximation of the F tail.
_LARGE_DOF = 1e8

_KNOTS = np.arange(-9 * 256, 9 * 256 + 1) / 256
_CDF_AT_KNOTS = np.array([math.erfc(-knot / math.sqrt(2)) / 2 for knot in _KNOTS])


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    return reflect(java_class, lit(method), *args).cast("double")


def normal_tail(z: ColumnOrName) -> Column:
    """Return the upper-tail probability of the standard normal distribution."""
    z = as_column(z)
    return when(
        z <= math.inf, _call_special_function("Erf", "erfc", z / math.sqrt(2)) / 2
    )


def normal_two_sided(z: ColumnOrName) -> Column:
    """Return the two-sided p-value for a z-score."""
    return 2 * normal_tail(F.abs(z))


def normal_quantile(p: ColumnOrName) -> Column:
    """Return the standard normal quantile (inverse CDF) at probability ``p``."""
    p = as_column(p)
    return when(
        p.between(0, 1),
        math.sqrt(2) * _call_special_function("Erf", "erfInv", 2.0 * p - 1),
    )


def chi2_tail(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the upper-tail probability of the chi-square distribution."""
    statistic = as_column(statistic)
    dof = as_column(dof)
    tail = _call_special_function(
        "Gamma", "regularizedGammaQ", dof / 2.0, statistic / 2.0
    )
    is_valid = statistic.between(0, math.inf) & (dof > 0)
    return when(is_valid, when(statistic < math.inf, tail).otherwise(0.0))


def f_tail(
    statistic: ColumnOrName, dof_between: ColumnOrName, dof_within: ColumnOrName
) -> Column:
    """Return the upper-tail probability of the F distribution."""
    statistic, dfn, dfd = map(as_column, (statistic, dof_between, dof_within))
    ratio = try_divide(statistic * dfn, dfd)
    beta = _call_special_function(
        "Beta", "regularizedBeta", 1 / (1 + ratio), dfd / 2.0, dfn / 2.0
    )
    chi2_approx = chi2_tail((dfd + dfn / 2 - 1) * log1p(ratio), dfn)
    is_valid = statistic.between(0, math.inf) & (dfn > 0) & (dfd > 0)
    return when(is_valid, when(dfd > _LARGE_DOF, chi2_approx).otherwise(beta))


def t_two_sided(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value for a Student's t statistic."""
    return f_tail(F.pow(t, 2), lit(1), dof)


def t_critical(dof: ColumnOrName, confidence: float) -> Column:
    """Return the two-sided critical value of Student's t, found by bisection on atan(t)."""

    def bisect_step(angle: Column, step: Column) -> Column:
        candidate = angle + math.pi * F.pow(0.5, step)
        return when(
            t_two_sided(tan(candidate), dof) > 1 - confidence, candidate
        ).otherwise(angle)

    steps = sequence(lit(2), lit(52))
    return when(as_column(dof) > 0, tan(aggregate(steps, lit(0.0), bisect_step)))


def _normal_cdf(x: np.ndarray) -> np.ndarray:
    """Approximate the normal CDF to within 1e-12 with a Taylor expansion at the nearest knot."""
    x = np.clip(x, _KNOTS[0], _KNOTS[-1])
    knot_idx = np.rint((x - _KNOTS[0]) / (_KNOTS[1] - _KNOTS[0])).astype(np.intp)
    knot, dx = _KNOTS[knot_idx], x - _KNOTS[knot_idx]
    correction = dx * (1 - dx * (knot / 2 - dx * (knot * knot - 1) / 6))
    return _CDF_AT_KNOTS[knot_idx] + correction * np.exp(-knot * knot / 2) / math.sqrt(
        2 * math.pi
    )


def _studentized_range_tail(q: float, groups: int, dof: float) -> float:
    """Compute the upper tail by integrating the normal range CDF over the scale's distribution."""
    z, z_step = np.linspace(-9, 9, 181, retstep=True)
    scale_sd = 1 / math.sqrt(2 * dof)
    log_scale = np.linspace(-9 * scale_sd - 20 / dof, min(9 * scale_sd, 2.5), 161)
    weights = np.exp(dof * (log_scale - np.expm1(2 * log_scale) / 2))
    interval_prob = _normal_cdf(z) - _normal_cdf(z - q * np.exp(log_scale)[:, None])
    density = np.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    range_cdf = groups * z_step * (interval_prob ** (groups - 1) @ density)
    return float(np.clip(1 - weights @ range_cdf / weights.sum(), 0, 1))


def _studentized_range_quantile(p: float, groups: int, dof: float) -> float:
    angle = 0.0
    for step in range(2, 28):
        candidate = angle + math.pi / 2**step
        if _studentized_range_tail(math.tan(candidate), groups, dof) > 1 - p:
            angle = candidate
    return math.tan(angle)


def _apply_to_distinct_rows(
    func: Callable[..., float], *columns: pd.Series
) -> pd.Series:
    rows = list(zip(*columns))
    results = {row: func(*row) for row in set(rows) if not pd.isna(list(row)).any()}
    return pd.Series([results.get(row) for row in rows], dtype="float64")


@pandas_udf(DoubleType())
def studentised_range_tail(
    q: pd.Series, groups: pd.Series, dof: pd.Series
) -> pd.Series:
    """Return the upper-tail probability of the studentised range. ``dof`` must be positive."""
    return _apply_to_distinct_rows(_studentized_range_tail, q, groups, dof)


@pandas_udf(DoubleType())
def studentised_range_quantile(
    p: pd.Series, groups: pd.Series, dof: pd.Series
) -> pd.Series:
    """Return the quantile of the studentised range. ``dof`` must be positive."""
    return _apply_to_distinct_rows(_studentized_range_quantile, p, groups, dof)
