"""Aggregate functions with well-defined results for empty and constant groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    covar_pop,
    lit,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from tamis.functions.columns import ColumnOrName

# Correlations above this magnitude are rounded to 1 or -1 to absorb floating-point error.
_PERFECT_CORRELATION = 1 - 1e-14


def sum_or_zero(col: ColumnOrName) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(col), lit(0))


def share_where(condition: Column) -> Column:
    """Return the fraction of all rows for which the condition is true."""
    return try_divide(count_if(condition), count("*"))


def has_variation(col: ColumnOrName) -> Column:
    """Return whether the non-null values differ, or null if there are none."""
    return F.min(col) < F.max(col)


def exact_mean(col: ColumnOrName) -> Column:
    """Return the mean, with no floating-point error when all values are equal."""
    return when(has_variation(col), avg(col)).otherwise(F.min(col))


def variance(col: ColumnOrName, ddof: int = 1) -> Column:
    """Return the variance with divisor ``n - ddof``, or null if the divisor is 0.

    Constant groups return exactly 0, because floating-point error from merging partial aggregates
    would otherwise break zero-variance checks.
    """
    raw_variance = (var_pop, var_samp)[ddof](col)
    return when(has_variation(col), raw_variance).when(count(col) > ddof, 0.0)


def standard_deviation(col: ColumnOrName, ddof: int = 1) -> Column:
    """Return the square root of ``variance``."""
    return sqrt(variance(col, ddof))


def pearson_correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation over complete rows, or null if either column is constant."""
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_variation(x) & has_variation(y),
        when(F.abs(r) > _PERFECT_CORRELATION, signum(r)).otherwise(r),
    )
