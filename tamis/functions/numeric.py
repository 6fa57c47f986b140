"""Null handling, clipping, binning and basic arithmetic. Missing values are null, never NaN."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, try_divide, when

from tamis.functions.columns import ColumnOrName, as_column, case_when, recode, total


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return nanvl(value, lit(None))


def normalize_double(value: ColumnOrName) -> Column:
    """Normalise NaN to null and -0.0 to 0.0, so equal doubles have the same representation."""
    return nan_to_null(value) + 0.0


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(as_column(value).cast("double")) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    value = as_column(value)
    return when(is_finite(value), value)


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    value = as_column(value)
    return when((value > 0) & (value < math.inf), value)


def nullify_codes(value: ColumnOrName, missing_codes: Iterable[object]) -> Column:
    """Replace sentinel codes for missing responses with null."""
    value = as_column(value)
    return when(~value.isin(list(missing_codes)), value)


def nullify_unlisted(value: ColumnOrName, allowed_values: Iterable[object]) -> Column:
    """Replace values that are not in ``allowed_values`` with null."""
    value = as_column(value)
    return when(value.isin(list(allowed_values)), value)


def nullify_out_of_range(
    value: ColumnOrName, lower: float, upper: float = math.inf
) -> Column:
    """Replace NaN and values outside the inclusive bounds with null."""
    value = as_column(value)
    return when(value.between(lower, upper), value)


def clip(
    value: ColumnOrName,
    lower: Column | float | None = None,
    upper: Column | float | None = None,
) -> Column:
    """Clip the value to the given bounds. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return try_divide(100.0 * as_column(numerator), denominator)


def bucketize(
    value: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence[str],
    right: bool = True,
) -> Column:
    """Return the label of the bin containing the value, or null if it is outside all bins.

    Bins include their upper edge, or their lower edge when ``right`` is false.
    """
    value = as_column(value)

    def is_in_bin(low: float, high: float) -> Column:
        return (
            (value > low) & (value <= high)
            if right
            else (value >= low) & (value < high)
        )

    bins = zip(pairwise(edges), labels, strict=True)
    return case_when((is_in_bin(*bounds), label) for bounds, label in bins)


def ordinal_encode(value: ColumnOrName, levels: Sequence[str]) -> Column:
    """Encode the value as its zero-based index in ``levels``, or null if it is not listed."""
    return recode(value, {level: index for index, level in enumerate(levels)})


def linear_combination(
    terms: Iterable[ColumnOrName], weights: Iterable[float]
) -> Column:
    """Return the weighted sum of the terms."""
    pairs = zip(terms, weights, strict=True)
    return total([as_column(term) * float(weight) for term, weight in pairs])


def polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial using Horner's method, with coefficients in ascending degree."""
    result = lit(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        result = result * x + coefficient
    return result
