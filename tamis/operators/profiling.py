"""Data profiling: missing values, distinct counts, level frequencies and text patterns."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from tamis.functions.aggregates import share_where
from tamis.functions.columns import (
    ColumnOrName,
    all_of,
    alias_columns,
    quoted,
    stack,
    total,
)
from tamis.functions.numeric import normalize_double, finite_or_null, percent
from tamis.functions.text import mask_digits
from tamis.operators.descriptive import describe
from tamis.operators.lookup import summarise, with_group_statistics
from tamis.operators.ordering import running_totals
from tamis.operators.partitioning import fits_one_task, summarise_high_cardinality
from tamis.operators.quantiles import count_values
from tamis.operators.reshape import (
    FACTOR_LEVEL,
    OVERALL,
    explode_by_factor,
    with_overall_group,
)
from tamis.session import run_concurrently
from tamis.sources.checkpoints import checkpoint_summary
from tamis.sources.tables import create_small_dataframe

SPARSE_THRESHOLD = 0.5

# 2^14 registers give distinct counts with a standard error below 1 %.
_SKETCH_BITS = 14

# A column is high-cardinality if, in a sample of about this size, over this share occur only once.
_VARIETY_ROWS, _VARIED_ABOVE = 50_000, 0.1

_COLUMN_KEY = ("table_name", "column_name")

# Types that are counted natively, which is much cheaper than casting to string.
_SLOT_TYPES = ("string", "bigint", "double", "date", "timestamp_ntz")


def normalise_nan_and_zero(field: StructField) -> Column:
    """Return the column with NaN replaced by null and -0.0 by 0.0."""
    value = col(quoted(field.name))
    return (
        normalize_double(value)
        if isinstance(field.dataType, (FloatType, DoubleType))
        else value
    )


def _as_text(field: StructField) -> list[Column]:
    value = normalise_nan_and_zero(field)
    return [
        F.hex(value) if isinstance(field.dataType, BinaryType) else value.cast("string")
    ]


def _as_number(field: StructField) -> list[Column]:
    return [finite_or_null(col(quoted(field.name)).cast("double"))]


def _in_own_slot(field: StructField) -> list[Column]:
    """Put the value in the slot for its type, falling back to string; the other slots are null."""
    type_name = (
        "bigint"
        if isinstance(field.dataType, IntegralType)
        else field.dataType.simpleString()
    )
    values = (
        {type_name: normalise_nan_and_zero(field)}
        if type_name in _SLOT_TYPES
        else {"string": _as_text(field)[0]}
    )
    return [lit(values.get(slot)).cast(slot) for slot in _SLOT_TYPES]


def _unpivot_tables(
    tables: Mapping[str, DataFrame],
    data_type: type[DataType],
    convert: Callable[[StructField], list[Column]],
    slots: Sequence[str] = ("value",),
    exclude: Collection[tuple[str, str]] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return metadata and unpivoted values for the ``data_type`` columns, keyed by ``column_no``.

    The (table, column) pairs in ``exclude`` appear in the metadata only.
    """
    metadata, long_dfs = [], []
    for table, df in tables.items():
        fields = [field for field in df.schema if isinstance(field.dataType, data_type)]
        indexed = list(enumerate(fields, start=len(metadata)))
        metadata += [
            (i, table, field.name, field.dataType.simpleString())
            for i, field in indexed
        ]
        if fields:
            values = [(i, *convert(field)) for i, field in indexed]
            included = [
                row
                for row, field in zip(values, fields)
                if (table, field.name) not in exclude
            ]
            long_df = df.select(stack(included or values, "column_no", *slots))
            long_dfs.append(long_df if included else long_df.limit(0))
    if not long_dfs:
        raise ValueError(f"the tables have no column of {data_type.__name__}")
    schema = "column_no int, table_name string, column_name string, data_type string"
    return create_small_dataframe(long_dfs[0].sparkSession, metadata, schema), reduce(
        DataFrame.union, long_dfs
    )


def _find_high_cardinality_columns(
    df: DataFrame, data_type: type[DataType]
) -> list[str]:
    """Use a sample to find ``data_type`` columns whose distinct values may not fit in one task."""
    names = [field.name for field in df.schema if isinstance(field.dataType, data_type)]
    if not names or fits_one_task((n_rows := df.count()) * len(names)):
        return []
    sample_df = df.select(*map(quoted, names)).sample(
        min(1.0, _VARIETY_ROWS / n_rows), seed=0
    )
    hashes_df = sample_df.select(
        posexplode(array(*(xxhash64(quoted(name)) for name in names)))
    )
    singletons_df = (
        hashes_df.groupBy("pos", "col")
        .count()
        .filter("count = 1")
        .groupBy("pos")
        .count()
    )
    threshold = _VARIED_ABOVE * min(n_rows, _VARIETY_ROWS)
    return [
        names[i]
        for i, n_singletons in singletons_df.collect()
        if n_singletons > threshold
    ]


def _count_column_values(
    tables: Mapping[str, DataFrame],
    data_type: type[DataType],
    convert: Callable[[StructField], list[Column]],
    slots: Sequence[str] = ("value",),
) -> tuple[DataFrame, DataFrame]:
    """Like ``_unpivot_tables``, but with an exact count ``n`` per distinct value, including null.

    Low-cardinality columns share one scan and are aggregated map-side. High-cardinality columns,
    such as keys, would exhaust task memory that way, so each is counted in a separate shuffle.
    """
    metadata_df, _ = _unpivot_tables(tables, data_type, convert, slots)
    spark = metadata_df.sparkSession
    dfs = list(tables.values())
    names_per_table = run_concurrently(
        spark, lambda df: _find_high_cardinality_columns(df, data_type), dfs
    )
    high_cardinality = [
        (table, name) for table, names in zip(tables, names_per_table) for name in names
    ]
    all_columns = [
        (table, field.name)
        for table, df in tables.items()
        for field in df.schema
        if isinstance(field.dataType, data_type)
    ]

    def count_column(column: tuple[str, str]) -> DataFrame:
        table, name = column
        values_df = tables[table].select(
            normalise_nan_and_zero(tables[table].schema[name]).alias("value")
        )
        counts_df = summarise_high_cardinality(values_df, ["value"], n=count("*"))
        return counts_df.select(
            lit(all_columns.index(column)), *convert(counts_df.schema["value"]), "n"
        )

    _, long_df = _unpivot_tables(tables, data_type, convert, slots, high_cardinality)
    low_cardinality_df = summarise(long_df, long_df.columns, n=count("*"))
    return metadata_df, reduce(
        DataFrame.union,
        run_concurrently(spark, count_column, high_cardinality),
        low_cardinality_df,
    )


def profile_columns(
    tables: Mapping[str, DataFrame], sparse_threshold: float = SPARSE_THRESHOLD
) -> DataFrame:
    """Return the type, missing count, exact distinct count and an example value for each column.

    The tables must be flat. Results are sorted by missing percentage, descending; ``sparse`` flags
    columns whose missing share exceeds ``sparse_threshold``.
    """
    metadata_df, counts_df = _count_column_values(
        tables, DataType, _in_own_slot, _SLOT_TYPES
    )
    is_missing = all_of(map(isnull, _SLOT_TYPES))
    stats_df = summarise(
        counts_df,
        ["column_no"],
        n_rows=F.sum("n"),
        n_missing=F.sum(when(is_missing, col("n"))),
        n_distinct=count_if(~is_missing),
        example=coalesce(*(F.min(slot).cast("string") for slot in _SLOT_TYPES)),
    )
    profile_df = metadata_df.join(stats_df, "column_no", "left").fillna(0)
    return profile_df.select(
        *_COLUMN_KEY,
        "data_type",
        "n_rows",
        "n_missing",
        F.round(percent("n_missing", "n_rows"), 2).alias("pct_missing"),
        "n_distinct",
        "example",
        (col("n_missing") > sparse_threshold * col("n_rows")).alias("sparse"),
    ).orderBy(desc("pct_missing"), *_COLUMN_KEY)


def drop_sparse_columns(
    df: DataFrame, threshold: float = SPARSE_THRESHOLD
) -> DataFrame:
    """Drop columns whose share of missing values exceeds ``threshold``."""
    shares_df = df.select(
        *(share_where(normalise_nan_and_zero(field).isNull()) for field in df.schema)
    )
    missing_shares = zip(df.columns, shares_df.first())
    return df.drop(
        *(name for name, share in missing_shares if (share or 0) > threshold)
    )


def sketch_columns(df: DataFrame, group_column: str) -> DataFrame:
    """Return exact missing counts and approximate distinct counts per group and overall ('all').

    The table is scanned once: the per-group HyperLogLog sketches are merged into the overall one.
    """
    group_aggs = {"_rows": count("*")}
    merge_aggs = {"_rows": F.sum("_rows")}
    rows = []
    for i, field in enumerate(df.drop(group_column).schema):
        value = normalise_nan_and_zero(field)
        missing = f"_missing_{i}"
        sketch = f"_sketch_{i}"
        hashed = when(value.isNotNull(), xxhash64(value))
        group_aggs[missing], merge_aggs[missing] = count_if(value.isNull()), F.sum(
            missing
        )
        group_aggs[sketch] = hll_sketch_agg(hashed, _SKETCH_BITS)
        merge_aggs[sketch] = hll_union_agg(sketch)
        rows.append(
            (field.name, col("_rows"), col(missing), hll_sketch_estimate(sketch))
        )
    return (
        summarise(df, [group_column], **group_aggs)
        .rollup(group_column)
        .agg(grouping_id().alias("_whole"), *alias_columns(merge_aggs))
        .select(
            when(col("_whole") == 1, OVERALL)
            .otherwise(col(group_column))
            .alias(group_column),
            stack(rows, "column_name", "n_rows", "n_missing", "approx_distinct"),
        )
    )


def summarise_numeric_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return summary statistics and exact quartiles of the finite values in each numeric column."""
    metadata_df, long_df = _unpivot_tables(tables, NumericType, _as_number)
    stats_df = metadata_df.join(
        describe(long_df, "value", ["column_no"]), "column_no", "left"
    )
    stat_columns = ("mean", "sd", "minimum", "q1", "median", "q3", "maximum")
    return stats_df.select(*_COLUMN_KEY, zeroifnull("n").alias("n"), *stat_columns)


def summarise_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count, distinct count and mode (smallest value on ties) of each string column."""
    metadata_df, counts_df = _count_column_values(tables, StringType, _as_text)
    stats_df = summarise(
        counts_df.dropna(subset="value"),
        ["column_no"],
        n=F.sum("n"),
        n_distinct=count("*"),
        top=F.min(struct(-col("n"), "value"))["value"],
        top_count=F.max("n"),
    )
    summary_df = metadata_df.join(stats_df, "column_no", "left").fillna(0)
    return summary_df.select(*_COLUMN_KEY, "n", "n_distinct", "top", "top_count")


def level_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, share and frequency rank of each level per column; rank 1 is the mode."""
    long_df = df.unpivot([], list(columns), "column_name", "value")
    counts_df = count_values(long_df, "value", ["column_name"])
    weights = {"n": "n", "levels": lit(1)}
    return running_totals(
        counts_df, [desc("n"), "value"], weights, ["column_name"]
    ).selectExpr(
        "column_name",
        "value AS level",
        "n",
        "n / n_total AS share",
        "levels_total AS n_levels",
        "levels_running AS frequency_rank",
    )


def profile_text_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the frequency of each digit-masked pattern in the given string columns."""
    long_df = df.unpivot([], list(columns), "column_name", "text")
    counts_df = checkpoint_summary(
        count_values(long_df, mask_digits("text"), ["column_name"])
    )
    return with_group_statistics(counts_df, ["column_name"], n_known=F.sum("n")).select(
        "column_name",
        col("value").alias("shape"),
        col("n").alias("n_rows"),
        percent("n", "n_known").alias("pct_rows"),
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Return the row count ``n`` and percentage ``pct`` for each combination of null columns."""
    flags_df = df.select(*(isnull(name).alias(name) for name in df.columns))
    null_flags = {name: col(name) for name in df.columns}
    patterns_df = summarise(flags_df, df.columns, _rows=count("*")).select(
        concat_ws(",", *(when(flag, name) for name, flag in null_flags.items())).alias(
            "pattern"
        ),
        total([flag.cast("int") for flag in null_flags.values()]).alias(
            "n_missing_columns"
        ),
        col("_rows").alias("n"),
    )
    with_total_df = with_group_statistics(
        checkpoint_summary(patterns_df), _all=F.sum("n")
    )
    return with_total_df.withColumn("pct", percent("n", "_all")).drop("_all")


def missing_rates(
    df: DataFrame, value: ColumnOrName, factors: Sequence[str]
) -> DataFrame:
    """Return the null rate of ``value``, overall and for each factor level."""
    exploded_df = with_overall_group(
        explode_by_factor(df, factors, isnull(value).alias("missing"))
    )
    counts_df = summarise(
        exploded_df, FACTOR_LEVEL, n=count("missing"), n_missing=count_if("missing")
    )
    return counts_df.withColumn("pct_missing", percent("n_missing", "n"))
