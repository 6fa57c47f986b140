"""Time series operators: resampling, rolling windows and gap filling.

A series has at most one row per calendar day before any window is applied, so the size of a window
partition is bounded by the date range, regardless of how many raw rows its key had.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    isnotnull,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tamis.functions.columns import ColumnOrName
from tamis.functions.dates import period_end, period_number
from tamis.operators.lookup import summarise
from tamis.operators.partitioning import choose_partition_count

# A task that chains window functions buffers each row in several sorts at once.
_SORTS_PER_TASK = 4


def series_window(date_col: ColumnOrName, by: Sequence[str] = ()) -> WindowSpec:
    """Return a window partitioned by the series keys and ordered by date."""
    return Window.partitionBy(*by).orderBy(date_col)


def moving_mean(
    value: ColumnOrName,
    date_col: str,
    window_size: int,
    by: Sequence[str] = (),
    centred: bool = False,
) -> Column:
    """Return the rolling mean over ``window_size`` rows; null unless all of them have a value.

    A centred window of even size has one more preceding row than following rows.
    """
    n_following = (window_size - 1) // 2 if centred else 0
    window = series_window(date_col, by).rowsBetween(
        n_following + 1 - window_size, n_following
    )
    return when(count(value).over(window) == window_size, avg(value).over(window))


def choose_calendar_partition_count(
    df: DataFrame, date_col: str, by: Sequence[str]
) -> int:
    """Choose a partition count for windowing all series after missing days are filled in."""
    spans_df = summarise(df, by, _days=datediff(F.max(date_col), F.min(date_col)) + 1)
    n_days = spans_df.select(F.sum("_days")).first()[0] or 0
    return choose_partition_count(df.sparkSession, _SORTS_PER_TASK * n_days)


def fill_calendar(
    df: DataFrame, date_col: str, by: Sequence[str] = (), period: str = "day"
) -> DataFrame:
    """Insert a row of nulls for every missing period between a series' first and last rows."""
    value_cols = [name for name in df.columns if name not in (*by, date_col)]
    period_idx = period_number(date_col, period)
    spans_df = df.withColumns(
        {
            "_own": period_idx,
            "_last": coalesce(
                lead(period_idx).over(series_window(date_col, by)) - 1, period_idx
            ),
        }
    )
    is_observed = expr("_period = _own")
    return spans_df.withColumn("_period", explode(sequence("_own", "_last"))).select(
        *by,
        period_end("_period", period).alias(date_col),
        *(when(is_observed, col(name)).alias(name) for name in value_cols),
    )


def find_calendar_gaps(
    df: DataFrame, date_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per date gap in a series: ``first_absent``, ``last_absent``, ``n_days``."""
    next_date = lead(date_col).over(series_window(date_col, by))
    gaps_df = df.select(
        *by,
        date_add(date_col, 1).alias("first_absent"),
        date_sub(next_date, 1).alias("last_absent"),
        (datediff(next_date, date_col) - 1).alias("n_days"),
    )
    return gaps_df.filter("n_days > 0")


def resample(
    df: DataFrame,
    date_col: str,
    period: str,
    period_col: str,
    aggregations: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by calendar period, with 0 for empty periods; ``period_col`` holds the end date."""
    end_date = period_end(period_number(date_col, period), period)
    bucketed_df = df.filter(isnotnull(date_col)).withColumn(period_col, end_date)
    totals_df = summarise(bucketed_df, [*by, period_col], **aggregations)
    return fill_calendar(totals_df, period_col, by, period).fillna(
        0, list(aggregations)
    )


def interpolate(
    df: DataFrame,
    date_col: str,
    columns: Sequence[str],
    limit: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Linearly interpolate nulls that fall at most ``limit`` days after a non-null value.

    Trailing nulls are forward-filled up to the same limit; leading nulls are not filled.
    """
    day = unix_date(date_col)
    # In Spark, an unbounded preceding frame in reverse order is linear; a following one is quadratic.
    prev_window, next_window = (
        series_window(order, by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        for order in (date_col, desc(date_col))
    )
    neighbour_cols, filled_cols = {}, {}
    for name in columns:
        value = col(name)
        prev_obs = col(f"_past_{name}")
        next_obs = col(f"_next_{name}")
        observation = when(
            value.isNotNull(), struct(day.alias("day"), value.alias("value"))
        )
        neighbour_cols[f"_past_{name}"] = last(observation, ignorenulls=True).over(
            prev_window
        )
        neighbour_cols[f"_next_{name}"] = last(observation, ignorenulls=True).over(
            next_window
        )
        slope = try_divide(
            next_obs["value"] - prev_obs["value"], next_obs["day"] - prev_obs["day"]
        )
        elapsed_days = day - prev_obs["day"]
        estimate = prev_obs["value"] + zeroifnull(slope) * elapsed_days
        filled_cols[name] = coalesce(value, when(elapsed_days <= limit, estimate))
    return df.withColumns(neighbour_cols).withColumns(filled_cols).drop(*neighbour_cols)


def carry_forward(
    df: DataFrame, date_col: str, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill each row over at most ``limit`` missing days, adding ``days_carried``.

    Only the output rows are generated, and none after a series' last date.
    """
    gap_days = zeroifnull(
        datediff(lead(date_col).over(series_window(date_col, by)), date_col) - 1
    )
    return (
        df.withColumn("_reach", least(gap_days, lit(limit)))
        .select(*df.columns, explode(sequence(lit(0), "_reach")).alias("days_carried"))
        .withColumn(date_col, date_add(date_col, "days_carried"))
    )
