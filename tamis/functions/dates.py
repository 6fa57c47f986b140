"""Date parsing, calendar period arithmetic and cyclical encoding."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    ceil,
    cos,
    date_from_unix_date,
    lit,
    month,
    regexp_replace,
    rint,
    sin,
    unix_date,
    year,
)

from tamis.functions.columns import ColumnOrName, as_column, case_when
from tamis.functions.text import is_full_match

# Regex for each date format symbol. Year 0000 is invalid.
_FIELD_PATTERNS = {
    "y": "(?<y>(?!0000)[0-9]{4})",
    "m": "(?<m>[0-9]{1,2})",
    "d": "(?<d>[0-9]{1,2})",
}

_DAYS_PER_PERIOD = {"day": 1, "week": 7}
_MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}

# Epoch day of the first Sunday after 1970-01-01. Day 0 and week 0 both end on this date.
_FIRST_SUNDAY_EPOCH_DAY = 3


def parse_date(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse a date with the first fully matching format (e.g. ``d/m/y``), or return null.

    Years have four digits, months and days one or two. Formats are detected by regex, which is
    much cheaper than attempting to parse with each in turn.
    """
    text = as_column(text)
    branches = []
    for fmt in formats:
        pattern = "".join(
            _FIELD_PATTERNS.get(symbol, re.escape(symbol)) for symbol in fmt
        )
        iso_date = (
            text if fmt == "y-m-d" else regexp_replace(text, pattern, "${y}-${m}-${d}")
        )
        branches.append((is_full_match(text, pattern), iso_date))
    return case_when(branches).try_cast("date")


def period_number(date: ColumnOrName, period: str) -> Column:
    """Return the sequential index of the date's day, week (Mon-Sun), month, quarter or year."""
    if period in _DAYS_PER_PERIOD:
        return ceil(
            (unix_date(date) - _FIRST_SUNDAY_EPOCH_DAY) / _DAYS_PER_PERIOD[period]
        ).cast("int")
    months = 12 * (year(date) - 1970) + month(date)
    return ceil(months / _MONTHS_PER_PERIOD[period]).cast("int")


def period_end(index: ColumnOrName, period: str) -> Column:
    """Return the last day of the period with the given index."""
    index = as_column(index)
    if period in _DAYS_PER_PERIOD:
        return date_from_unix_date(
            index * _DAYS_PER_PERIOD[period] + _FIRST_SUNDAY_EPOCH_DAY
        )
    return add_months(date_from_unix_date(lit(-1)), index * _MONTHS_PER_PERIOD[period])


def cyclical_encode(
    col: ColumnOrName, period: int, decimals: int = 9
) -> tuple[Column, Column]:
    """Encode a cyclical feature as sine and cosine, so the ends of the cycle are adjacent."""
    angle = as_column(col) * (2 * math.pi / period)
    scale = 10.0**decimals
    return (
        rint(sin(angle) * scale) / scale + 0.0,
        rint(cos(angle) * scale) / scale + 0.0,
    )
