"""Mean, median and mode imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, desc, lit

from tamis.functions.columns import ColumnOrName, all_not_null
from tamis.operators.lookup import join_lookup
from tamis.operators.quantiles import column_medians, count_values, medians


def fill_nulls(value: ColumnOrName, replacement: object) -> Column:
    """Replace nulls in ``value`` with a constant."""
    return coalesce(value, lit(replacement))


def fit_mean(df: DataFrame, value: ColumnOrName) -> float | None:
    """Return the mean of the non-null values, or None if there are none."""
    return df.select(avg(value)).first()[0]


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute each column's exact median in one scan, or None if all its values are missing."""
    return column_medians(df, columns).first().asDict()


def fit_mode(df: DataFrame, value: ColumnOrName) -> object:
    """Return the most frequent non-null value (the smallest on ties), or None if there is none."""
    mode_row = count_values(df, value).orderBy(desc("n"), "value").first()
    return mode_row.value if mode_row else None


def with_group_median(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str],
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Add each row's group median as ``output_col``. Rows with a null grouping key get null."""
    return join_lookup(
        df, medians(df.filter(all_not_null(by)), value, output_col, by, weight), by
    )
