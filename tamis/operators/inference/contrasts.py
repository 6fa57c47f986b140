"""Define two-group contrasts and reshape group statistics for comparison."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tamis.functions.columns import ColumnOrName, as_column, recode, stack
from tamis.operators.lookup import summarise
from tamis.operators.ordering import with_row_numbers
from tamis.operators.reshape import expand_ranges
from tamis.sources.tables import create_small_dataframe

CONTRAST_SIDE = ("contrast", "side")


@dataclass(frozen=True)
class Contrast:
    """A comparison between rows where ``column`` equals ``a`` and rows where it equals ``b``."""

    name: str
    column: str
    a: str
    b: str

    @property
    def side(self) -> Column:
        """The row's group label: 'a', 'b', or null if it is in neither group."""
        return recode(self.column, {self.a: "a", self.b: "b"})


def contrast_values(
    df: DataFrame, value: ColumnOrName, contrasts: Sequence[Contrast]
) -> DataFrame:
    """Return each non-null ``value`` once per ``contrast`` it belongs to, labelled by ``side``."""
    sides = stack(
        [(contrast.name, contrast.side) for contrast in contrasts], *CONTRAST_SIDE
    )
    return df.select(sides, as_column(value).cast("double").alias("value")).dropna()


def pivot_contrast_sides(stats: DataFrame, contrasts: Sequence[Contrast]) -> DataFrame:
    """Pivot per-side statistics to one row per contrast, with column suffixes ``_a`` and ``_b``.

    A side with no rows gets null statistics and a count ``n`` of 0.
    """
    names = [(contrast.name,) for contrast in contrasts]
    placeholders = create_small_dataframe(stats.sparkSession, names, "contrast string")
    side_conditions = {side: col("side") == side for side in "ab"}
    aggregates = {
        f"{name}_{side}": F.max(when(condition, col(name)))
        for name in stats.drop(*CONTRAST_SIDE).columns
        for side, condition in side_conditions.items()
    }
    padded_stats = stats.unionByName(placeholders, allowMissingColumns=True)
    return summarise(padded_stats, ["contrast"], **aggregates).fillna(0, ["n_a", "n_b"])


def build_group_pairs(group_stats: DataFrame, key: str) -> DataFrame:
    """Self-join one-row group summaries into all unordered pairs for post-hoc tests.

    Columns are suffixed ``_a`` and ``_b``, with ``key_a`` sorting before ``key_b``. Each group is
    equi-joined to later groups by row number, so only the output rows are generated and the work
    is distributed across tasks.
    """
    numbered = with_row_numbers(group_stats, [key])

    def suffix_columns(suffix: str) -> list[Column]:
        return [col(name).alias(f"{name}_{suffix}") for name in group_stats.columns]

    all_but_last = numbered.filter("position < group_size")
    expanded = expand_ranges(
        all_but_last, col("position") + 1, col("group_size"), "_next"
    )
    left = expanded.select(*suffix_columns("a"), col("_next").alias("position"))
    return left.join(
        numbered.select(*suffix_columns("b"), "position"), "position"
    ).drop("position")
