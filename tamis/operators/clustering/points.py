"""Standardised rows, materialised for the many passes that clustering makes over them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tamis.functions.columns import alias_columns
from tamis.operators.batches import spread
from tamis.operators.features.scaling import standardise

ALL_ROWS_COLUMN = "_every_row"


@dataclass(frozen=True)
class Points:
    """``n`` materialised rows with a unique ``key`` and one axis per variable in ``names``.

    ``scaling`` maps each axis to an expression over the original columns, and can be applied to
    other rows. ``subsets`` are boolean columns that a clustering can be restricted to.
    """

    rows: DataFrame
    n: int
    key: str
    names: Sequence[str]
    scaling: Mapping[str, Column]
    subsets: Sequence[str]

    @property
    def axes(self) -> list[str]:
        """The names of the standardised columns."""
        return list(self.scaling)

    @cached_property
    def coordinates(self) -> DataFrame:
        """The rows projected to the axis and subset columns needed for a scan."""
        return self.rows.select(*self.axes, *self.subsets)

    def count_distinct(self, limit: int) -> int:
        """Count the distinct points among all rows, capped at ``limit``."""
        return self.rows.select(*self.axes).distinct().limit(limit).count()


def standardise_points(
    df: DataFrame,
    key: str,
    features: Mapping[str, Column],
    keep: Sequence[str] = (),
    subsets: Mapping[str, Column] | None = None,
) -> Points:
    """Scale the non-null features to mean 0 and variance 1, passing ``keep`` columns through."""
    scaled, n = standardise(df, features)
    axes = {f"_z{idx}": z for idx, z in enumerate(scaled.values())}
    subset_flags = {ALL_ROWS_COLUMN: lit(True), **(subsets or {})}
    scaled_df = spread(
        df.select(key, *keep, *alias_columns(axes), *alias_columns(subset_flags)), n
    )
    return Points(scaled_df, n, key, list(features), axes, list(subset_flags))
