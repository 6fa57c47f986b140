"""Helpers for combining a variable number of columns into one expression."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, isnotnull, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column in the mapping to its key."""
    return [as_column(col).alias(name) for name, col in columns.items()]


def constant_array(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM as one JSON string, regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Returns true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(cols: Iterable[ColumnOrName]) -> Column:
    """Return whether all of the columns are non-null."""
    return all_of(isnotnull(col) for col in cols)


def total(terms: Sequence[Column]) -> Column:
    """Sum the terms as a balanced tree to limit expression depth."""
    if len(terms) <= 1:
        return terms[0] if terms else lit(0)
    middle = len(terms) // 2
    return total(terms[:middle]) + total(terms[middle:])


def case_when(
    branches: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN from (condition, result) pairs. Null conditions are treated as false."""
    expr = None
    for condition, result in branches:
        expr = when(condition, result) if expr is None else expr.when(condition, result)
    return lit(otherwise) if expr is None else expr.otherwise(otherwise)


def recode(
    value: ColumnOrName, mapping: Mapping[object, object], otherwise: object = None
) -> Column:
    """Map values using ``mapping``, falling back to ``otherwise`` for unmapped values."""
    value = as_column(value)
    return case_when(((value == old, new) for old, new in mapping.items()), otherwise)


def stack(rows: Sequence[Sequence[object]], *names: str) -> Column:
    """Build a generator that expands one row into several. Cells may be columns or literals."""
    return F.stack(lit(len(rows)), *(lit(cell) for row in rows for cell in row)).alias(
        *names
    )
