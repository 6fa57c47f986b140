"""Running totals and row numbers over groups of any size.

A plain window sorts a whole group in one task. Here the sort order is split into range slices of
similar size, each slice is summed independently, and the totals of preceding slices are added as
an offset. A large group spans many slices, and so does a run of tied rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from tamis.functions.aggregates import sum_or_zero
from tamis.functions.columns import ColumnOrName, alias_columns
from tamis.operators.lookup import join_lookup, summarise
from tamis.sources.checkpoints import is_small, materialise, measure

SLICE_ROWS = 4_000_000


def _assign_range_slices(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> tuple[DataFrame, int]:
    """Add the range ID ``_slice`` and tie-breaker ``_row``; return the result and the slice count.

    Both columns depend on the physical partitioning and are non-deterministic, so each is
    materialised before use.
    """
    id_columns = {"_row": monotonically_increasing_id(), "_slice": lit(0)}
    materialised_df, n_rows = measure(df.withColumns(id_columns), count("*"))
    if is_small(n_rows):
        return materialised_df.coalesce(1), 1
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_slices = max(2, cores, math.ceil(n_rows / SLICE_ROWS))
    partitioned_df = materialised_df.repartitionByRange(n_slices, *order_by, "_row")
    return (
        materialise(partitioned_df.withColumn("_slice", spark_partition_id())),
        n_slices,
    )


def _cumulative_window(window: WindowSpec, *order_by: ColumnOrName) -> WindowSpec:
    return window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _preceding_window(window: WindowSpec, *order_by: ColumnOrName) -> WindowSpec:
    return window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)


def _with_slice_offsets(
    sliced_df: DataFrame, weights: Mapping[str, ColumnOrName], by: Sequence[str]
) -> DataFrame:
    """Add the preceding slices' totals and the group totals for groups that span several slices."""
    group_window = Window.partitionBy(*by)
    subtotals = {name: sum_or_zero(weight) for name, weight in weights.items()}
    offsets = {"_slices": count("*").over(group_window)}
    for name in weights:
        offsets[f"_before_{name}"] = F.sum(name).over(
            _preceding_window(group_window, "_slice")
        )
        offsets[f"_whole_{name}"] = F.sum(name).over(group_window)
    keys = [*by, "_slice"]
    offsets_df = summarise(sliced_df, keys, **subtotals).select(
        *keys, *alias_columns(offsets)
    )
    return join_lookup(
        sliced_df, offsets_df.filter("_slices > 1").drop("_slices"), keys
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    weights: Mapping[str, ColumnOrName],
    by: Sequence[str] = (),
    slice_key: Column | None = None,
) -> DataFrame:
    """Compute cumulative sums of the named weights within each group, treating nulls as 0.

    For a weight ``w`` this adds ``w_running``, which includes the current row, and ``w_total``.
    If the ordering has no ties, pass an evenly distributed ``slice_key`` that increases with it
    to skip the passes that compute the slices.
    """
    if slice_key is None:
        sliced_df, n_slices = _assign_range_slices(df, [*by, *order_by])
        order_by = [*order_by, "_row"]
        needs_offsets = n_slices > 1
        if needs_offsets:
            sliced_df = _with_slice_offsets(sliced_df, weights, by).repartitionById(
                n_slices, "_slice"
            )
    else:
        sliced_df = _with_slice_offsets(df.withColumn("_slice", slice_key), weights, by)
        needs_offsets = True

    running_window = _cumulative_window(Window.partitionBy(*by, "_slice"), *order_by)
    slice_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name, weight in weights.items():
        weight_sum = F.sum(zeroifnull(weight))
        running = weight_sum.over(running_window)
        total = weight_sum.over(slice_window)
        if needs_offsets:
            running = zeroifnull(f"_before_{name}") + running
            total = coalesce(f"_whole_{name}", total)
        sums |= {f"{name}_running": running, f"{name}_total": total}
    return sliced_df.select(*df.columns, *alias_columns(sums))


def running_extremes(
    df: DataFrame, order_by: str, rising: Column, falling: Column
) -> DataFrame:
    """Add the running maximum of ``rising`` and the reverse running minimum of ``falling``.

    Both ``max_so_far`` and ``min_to_come`` include the current row. ``order_by`` must have no ties.
    """
    sliced_df, n_slices = _assign_range_slices(df, [order_by])
    slice_window = Window.partitionBy("_slice")
    global_window = Window.partitionBy()
    prefix_max = F.max(rising).over(_cumulative_window(slice_window, order_by))
    suffix_min = F.min(falling).over(_cumulative_window(slice_window, desc(order_by)))
    if n_slices > 1:
        extremes_df = summarise(
            sliced_df, ["_slice"], high=F.max(rising), low=F.min(falling)
        ).select(
            "_slice",
            F.max("high")
            .over(_preceding_window(global_window, "_slice"))
            .alias("_earlier"),
            F.min("low")
            .over(_preceding_window(global_window, desc("_slice")))
            .alias("_later"),
        )
        sliced_df = join_lookup(sliced_df, extremes_df, ["_slice"]).repartitionById(
            n_slices, "_slice"
        )
        prefix_max = greatest(prefix_max, "_earlier")
        suffix_min = least(suffix_min, "_later")
    return sliced_df.select(
        *df.columns, prefix_max.alias("max_so_far"), suffix_min.alias("min_to_come")
    )


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    slice_key: Column | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``."""
    numbered_df = running_totals(df, order_by, {"_count": lit(1)}, by, slice_key)
    return numbered_df.withColumnsRenamed(
        {"_count_running": "position", "_count_total": "group_size"}
    )


def select_positions(
    df: DataFrame, column: str, start: int, end: int | None, include_end: bool = False
) -> DataFrame:
    """Return the rows numbered from ``start`` to ``end``, with no upper bound if it is None."""
    position = col(column)
    if end is None:
        return df.filter(position >= start)
    return df.filter(position.between(start, end if include_end else end - 1))
