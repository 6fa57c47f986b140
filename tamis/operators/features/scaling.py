"""Feature scaling and quantile binning."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, struct

from tamis.functions.aggregates import exact_mean, standard_deviation
from tamis.functions.columns import ColumnOrName, as_column
from tamis.functions.numeric import bucketize
from tamis.operators.descriptive import describe
from tamis.operators.quantiles import quantiles

# Relative tolerance for treating a value as equal to a bin edge.
_CUT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Scaler:
    """Fitted centring and scaling parameters. A zero or undefined ``spread`` is treated as 1."""

    centre: float | None
    spread: float | None

    def apply(self, value: ColumnOrName) -> Column:
        """Centre and scale a column."""
        return (as_column(value) - float(self.centre or 0)) / float(self.spread or 1)


def fit_scalers(df: DataFrame, value: ColumnOrName) -> dict[str, Scaler]:
    """Fit the ``z_population``, ``z_sample``, ``min_max`` and ``robust`` scalers in one scan."""
    params_df = describe(df, value).selectExpr(
        "struct(mean, sd * sqrt(try_divide(n - 1, n))) AS z_population",
        "struct(mean, sd) AS z_sample",
        "struct(minimum, maximum - minimum) AS min_max",
        "struct(median, q3 - q1) AS robust",
    )
    return {
        name: Scaler(*fields) for name, fields in params_df.first().asDict().items()
    }


def centre_and_spread(value: ColumnOrName) -> Column:
    """Aggregate the mean and population standard deviation into a struct of ``Scaler`` fields."""
    value = as_column(value)
    return struct(exact_mean(value), standard_deviation(value, ddof=0))


def standardise(
    df: DataFrame, columns: Mapping[str, Column]
) -> tuple[dict[str, Column], int]:
    """Return the columns scaled to mean 0 and population variance 1, along with the row count.

    Constant columns are mapped to 0.
    """
    n_rows, *params = df.select(
        count("*"), *map(centre_and_spread, columns.values())
    ).first()
    scalers = {name: Scaler(*fields) for name, fields in zip(columns, params)}
    return {
        name: scaler.apply(columns[name]) for name, scaler in scalers.items()
    }, n_rows


def bin_by_quantile(
    df: DataFrame, value: ColumnOrName, labels: Sequence[str]
) -> Column:
    """Assign values to labelled equal-frequency bins with inclusive upper edges.

    Tied values always fall in the same bin, so bins may differ in size or be empty.
    """
    probabilities = {f"cut_{i}": i / len(labels) for i in range(1, len(labels))}
    cuts = [cut or 0.0 for cut in quantiles(df, value, probabilities).first()]
    edges = [-math.inf, *(cut + abs(cut) * _CUT_TOLERANCE for cut in cuts), math.inf]
    return bucketize(value, edges, labels)
