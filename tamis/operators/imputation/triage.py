"""Select and apply a missing value strategy for each column."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, count_if, lit, struct
from pyspark.sql.types import NumericType

from tamis.functions.columns import all_of, quoted
from tamis.functions.numeric import finite_or_null
from tamis.operators.profiling import SPARSE_THRESHOLD, normalise_nan_and_zero

RARE_MISSING_THRESHOLD = 0.05
INDICATOR_SUFFIX = "_manquant"


class MissingStats(NamedTuple):
    """A column's row count, null or NaN count, and mean of its finite numeric values, if any."""

    n_rows: int
    n_missing: int
    mean: float | None


def compute_missing_stats(df: DataFrame) -> dict[str, MissingStats]:
    """Compute missing value statistics for every column of a flat DataFrame in one scan."""
    aggregates = []
    for field in df.schema:
        value = normalise_nan_and_zero(field)
        is_numeric = isinstance(field.dataType, NumericType)
        finite_value = (
            finite_or_null(value.cast("double"))
            if is_numeric
            else lit(None).cast("double")
        )
        aggregates.append(
            struct(count("*"), count_if(value.isNull()), avg(finite_value))
        )
    return {
        name: MissingStats(*row)
        for name, row in zip(df.columns, df.agg(*aggregates).first())
    }


def choose_actions(
    stats: Mapping[str, MissingStats],
    sparse_threshold: float = SPARSE_THRESHOLD,
    rare_threshold: float = RARE_MISSING_THRESHOLD,
    keep: Collection[str] = (),
) -> dict[str, str]:
    """Choose an action for each column based on its missing rate.

    The action is 'keep' at 0, 'drop_rows' below ``rare_threshold``, 'drop_column' above
    ``sparse_threshold`` and 'flag' otherwise. Sparse columns in ``keep`` are flagged, not dropped.
    """

    def choose_action(name: str) -> str:
        missing_rate = stats[name].n_missing / max(stats[name].n_rows, 1)
        if missing_rate > sparse_threshold and name not in keep:
            return "drop_column"
        return (
            "keep"
            if not missing_rate
            else "drop_rows" if missing_rate < rare_threshold else "flag"
        )

    return {name: choose_action(name) for name in stats}


def apply_actions(df: DataFrame, actions: Mapping[str, str]) -> DataFrame:
    """Drop columns and rows according to ``actions`` and add a missing indicator for each 'flag'."""
    is_missing = {
        field.name: normalise_nan_and_zero(field).isNull() for field in df.schema
    }
    is_complete = all_of(
        ~is_missing[name] for name in is_missing if actions[name] == "drop_rows"
    )
    retained_cols = [name for name in is_missing if actions[name] != "drop_column"]
    indicators = {
        name + INDICATOR_SUFFIX: is_missing[name]
        for name in retained_cols
        if actions[name] == "flag"
    }
    if collisions := sorted(indicators.keys() & set(retained_cols)):
        raise ValueError(f"the indicators would replace the columns {collisions}")
    return (
        df.filter(is_complete)
        .select(*map(quoted, retained_cols))
        .withColumns(indicators)
    )
