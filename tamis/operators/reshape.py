"""Pivoting, unpivoting, marginal totals and contingency tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    inline,
    least,
    lit,
    map_from_entries,
    raise_error,
    sequence,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tamis.functions.columns import ColumnOrName, stack
from tamis.operators.lookup import join_lookup, summarise
from tamis.sources.checkpoints import checkpoint_summary
from tamis.sources.tables import create_small_dataframe

FACTOR_LEVEL = ("factor", "level")
OVERALL = "all"

_RANGE_BLOCK = 4096


def union_tables(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union tables by column name, prepending each table's key as ``source_column``."""
    labelled_dfs = (
        df.select(lit(key).alias(source_column), "*") for key, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def explode_by_factor(
    df: DataFrame, factors: Sequence[str], *values: ColumnOrName
) -> DataFrame:
    """Explode each row by ``factor`` and ``level``: once as 'all' and once per non-null factor.

    A single aggregation then gives the overall statistics and every breakdown.
    """
    groups = [
        (OVERALL, OVERALL),
        *((name, col(name).cast("string")) for name in factors),
    ]
    return df.select(stack(groups, *FACTOR_LEVEL), *values).filter("level IS NOT NULL")


def with_overall_group(exploded_df: DataFrame) -> DataFrame:
    """Add a placeholder row of nulls so that the 'all' group exists even for empty input."""
    placeholder_df = create_small_dataframe(
        exploded_df.sparkSession, [(OVERALL, OVERALL)], "factor string, level string"
    )
    return exploded_df.unionByName(placeholder_df, allowMissingColumns=True)


def pivot_sums(
    df: DataFrame,
    by: Sequence[str],
    value: ColumnOrName,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Pivot to a wide table with one sum column per named condition.

    Null values count as 0, and a cell with no matching rows is null.
    """
    amount = zeroifnull(value)
    sums = {
        name: F.sum(when(condition, amount)) for name, condition in conditions.items()
    }
    return summarise(df, by, **sums)


def with_total_row(wide_df: DataFrame, key: str, label: str = "Total") -> DataFrame:
    """Append a row of column totals; ``is_total`` distinguishes it from data keyed by ``label``."""
    wide_df = checkpoint_summary(wide_df)
    value_columns = [name for name in wide_df.columns if name != key]
    totals_df = wide_df.select(lit(label), lit(True), *map(F.sum, value_columns))
    return wide_df.select(key, lit(False).alias("is_total"), *value_columns).union(
        totals_df
    )


def pivot_longer(
    wide_df: DataFrame,
    by: Sequence[str],
    columns: Mapping[str, object],
    label_column: str,
    value_column: str,
) -> DataFrame:
    """Unpivot to one row per cell, keeping nulls; ``columns`` maps each wide column to its label."""
    cells = [(label, col(column)) for column, label in columns.items()]
    return wide_df.select(*by, stack(cells, label_column, value_column))


def pivot_wider(
    long_df: DataFrame,
    by: Sequence[str],
    columns: Mapping[str, object],
    label_column: str,
    value_column: str,
) -> DataFrame:
    """The inverse of ``lengthen``. Nothing is summed: the query fails on a repeated cell."""
    labels = list(columns.values())
    cells = col("_cells")
    filtered_df = long_df.filter(col(label_column).isin(labels))
    grouped_df = summarise(
        filtered_df, by, _cells=collect_list(struct(label_column, value_column))
    )
    has_duplicates = size(array_distinct(cells[label_column])) < size(cells)
    duplicate_check = when(
        has_duplicates,
        raise_error(f"repeated cell: a row has the same {label_column} twice"),
    )
    validated_df = grouped_df.withColumn(
        "_cells", duplicate_check.otherwise(map_from_entries(cells))
    )
    return validated_df.select(
        *by, *(cells[label].alias(column) for column, label in columns.items())
    )


def contingency_table(
    df: DataFrame, rows: str, columns: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` for every combination of observed levels, including zero counts.

    Each cell has the totals ``n_row``, ``n_column`` and ``n_table``. Null levels are dropped. As in
    a pivot, ``columns`` should have low cardinality: its levels are collected in one list per table.
    """
    non_null_df = df.dropna(subset=[rows, columns])
    counts_df = checkpoint_summary(
        summarise(non_null_df, [*by, rows, columns], n=count("*"))
    )
    column_totals_df = summarise(
        summarise(counts_df, [*by, columns], n_column=F.sum("n")),
        by,
        n_table=F.sum("n_column"),
        _header=collect_list(struct(columns, "n_column")),
    )
    row_totals_df = summarise(
        counts_df,
        [*by, rows],
        n_row=F.sum("n"),
        _counts=map_from_entries(collect_list(struct(columns, "n"))),
    )
    grid_df = join_lookup(row_totals_df, column_totals_df, by).select(
        "*", inline("_header")
    )
    n = zeroifnull(try_element_at("_counts", columns))
    return grid_df.select(
        *by, rows, columns, n.alias("n"), "n_row", "n_column", "n_table"
    )


def expand_ranges(
    df: DataFrame, start: Column, end: Column, output_column: str
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end``, inclusive.

    Requires ``end >= start``. Ranges are split into blocks and repartitioned across the cluster
    before they are exploded.
    """

    def split_ranges(ranges_df: DataFrame, step: int) -> DataFrame:
        starts_df = ranges_df.withColumn(
            "_from", explode(sequence("_from", "_to", lit(step)))
        )
        return starts_df.withColumn("_to", least(col("_from") + (step - 1), "_to"))

    bounds_df = df.withColumns(
        {"_from": start.cast("bigint"), "_to": end.cast("bigint")}
    )
    blocks_df = split_ranges(split_ranges(bounds_df, _RANGE_BLOCK**2), _RANGE_BLOCK)
    partitioned_df = blocks_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "_from", "_to"
    )
    return partitioned_df.select(
        *df.columns, explode(sequence("_from", "_to")).alias(output_column)
    )
