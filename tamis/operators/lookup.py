"""Skew-resistant lookup joins that add group-level values without moving a group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tamis.functions.columns import all_of, alias_columns, total
from tamis.operators.partitioning import choose_partition_count
from tamis.sources.checkpoints import measure

BROADCAST_BYTES = 64 * 2**20

# Sampling fraction for hot key detection, and limits on the number of hot keys and salts per key.
HOT_KEY_SAMPLE = 0.001
_MAX_HOT_KEYS = 1000
_MAX_SALTS = 1000

# Min and max Bloom filter size in 64-bit words, and the target values per word within that range.
_BLOOM_FILTER_WORD_RANGE = (2**16, 2_000_000)
_VALUES_PER_WORD = 4


def _estimate_row_bytes(frame: DataFrame) -> Column:
    sizes = [lit(32.0 + 8 * len(frame.columns))]
    for field in frame.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(zeroifnull(octet_length(field.name)))
        elif not isinstance(field.dataType, AtomicType):
            sizes.append(4.0 * zeroifnull(octet_length(col(field.name).cast("string"))))
    return total(sizes)


def broadcast_if_small(frame: DataFrame) -> tuple[DataFrame, bool]:
    """Materialise a DataFrame with a broadcast or sort-merge join hint, based on its estimated size.

    Return the hinted DataFrame and whether it is small enough to broadcast.
    """
    materialised_df, size_bytes = measure(frame, F.sum(_estimate_row_bytes(frame)))
    can_broadcast = (size_bytes or 0) <= BROADCAST_BYTES
    return (
        broadcast(materialised_df) if can_broadcast else materialised_df.hint("merge")
    ), can_broadcast


def _null_safe_join_condition(left: Sequence[str], right: Sequence[str]) -> Column:
    return all_of(equal_null(a, b) for a, b in zip(left, right, strict=True))


def _partitioned_join(
    n_partitions: int,
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Perform a null-safe sort-merge join with the given number of partitions."""
    # Struct equality is null-safe per field and, unlike ``equal_null``, preserves the partitioning.
    key_schema = left.select(*left_keys).union(right.select(*right_keys)).schema
    left_key, right_key = (
        struct(*keys).cast(key_schema) for keys in (left_keys, right_keys)
    )
    left = left.repartition(n_partitions, left_key)
    right = right.repartition(n_partitions, right_key)
    return left.join(right.hint("merge"), left_key == right_key, how)


def _salted_join(
    frame: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    lookup_keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Perform a shuffle join, salting hot keys to spread their rows across tasks.

    Lookup rows for hot keys are replicated once per salt. Hot key detection affects only load
    balancing, never the result. The partition count is raised above the session's shuffle
    partitions if a task would otherwise have too many rows to sort.
    """
    spark = frame.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_salts = min(_MAX_SALTS, shuffle_partitions)
    hot_key_cols = [f"_hot_{i}" for i in range(len(on))]
    key_counts = (
        frame.sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy(*on)
        .count()
        .toDF(*hot_key_cols, "_heat")
    )
    key_counts, n_sampled = measure(key_counts, F.sum("_heat"))
    n_partitions = choose_partition_count(
        spark, round((n_sampled or 0) / HOT_KEY_SAMPLE)
    )
    hot_keys_df, _ = broadcast_if_small(
        key_counts.filter("_heat > 1").orderBy(desc("_heat")).limit(_MAX_HOT_KEYS)
    )

    def add_salt(df: DataFrame, keys: Sequence[str], salt: Column) -> DataFrame:
        flagged_df = df.join(
            hot_keys_df, _null_safe_join_condition(keys, hot_key_cols), "left"
        )
        return flagged_df.select("*", salt).drop(*hot_key_cols, "_heat")

    salts_per_key = when(isnull("_heat"), 1).otherwise(n_salts)
    left = add_salt(frame, on, pmod(spark_partition_id(), salts_per_key).alias("_salt"))
    right = add_salt(
        lookup_df,
        lookup_keys,
        explode(sequence(lit(0), salts_per_key - 1)).alias("_copy"),
    )
    left_keys = [*on, "_salt"]
    right_keys = [*lookup_keys, "_copy"]
    if n_partitions > shuffle_partitions:
        joined_df = _partitioned_join(
            n_partitions, left, right, left_keys, right_keys, how
        )
    else:
        joined_df = left.join(
            right, _null_safe_join_condition(left_keys, right_keys), how
        )
    return joined_df.drop("_salt", "_copy")


def join_lookup(
    frame: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df``, which must have one row per join key, using null-safe equality.

    Use a broadcast join if the lookup table is small enough, and a salted join otherwise.
    With no join keys, the lookup must be a single row and is added as a scalar subquery.
    """
    if not on:
        lookup_row = lookup_df.select(struct("*")).scalar()
        return (
            frame.withColumn("_facts", lookup_row)
            .select("*", "_facts.*")
            .drop("_facts")
        )
    lookup_keys = [f"_key_{i}" for i in range(len(on))]
    hinted_df, can_broadcast = broadcast_if_small(
        lookup_df.withColumnsRenamed(dict(zip(on, lookup_keys)))
    )
    if can_broadcast:
        return frame.join(
            hinted_df, _null_safe_join_condition(on, lookup_keys), how
        ).drop(*lookup_keys)
    return _salted_join(frame, hinted_df, on, lookup_keys, how).drop(*lookup_keys)


def summarise(
    frame: DataFrame, by: Sequence[str] = (), /, **aggregates: Column
) -> DataFrame:
    """Aggregate to one row per group, naming each aggregate column after its keyword."""
    return frame.groupBy(*by).agg(*alias_columns(aggregates))


def with_group_statistics(
    frame: DataFrame, by: Sequence[str] = (), /, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row. The input is scanned twice.

    A window would shuffle each group to one task; this aggregates map-side and joins back.
    """
    return join_lookup(frame, summarise(frame, by, **aggregates), by)


def filter_groups(
    frame: DataFrame, by: Sequence[str], condition: Column, /, **aggregates: Column
) -> DataFrame:
    """Keep the rows of groups whose aggregates satisfy ``condition``, and add those aggregates."""
    return join_lookup(
        frame, summarise(frame, by, **aggregates).filter(condition), by, "inner"
    )


def with_membership_flag(
    frame: DataFrame, column: str, values_df: DataFrame, flag_col: str
) -> DataFrame:
    """Flag rows whose ``column`` value is in the single-column ``values_df``. Nulls never match."""
    lookup_df = (
        values_df.toDF(column).dropna().distinct().withColumn(flag_col, lit(True))
    )
    return join_lookup(frame, lookup_df, [column]).withColumn(
        flag_col, isnotnull(flag_col)
    )


def with_bloom_filter_flag(
    frame: DataFrame, column: str, values_df: DataFrame, n_values: int, flag_col: str
) -> DataFrame:
    """Flag rows whose ``column`` value may be in the single-column ``values_df``.

    The values are broadcast as a Bloom filter of bounded size to avoid shuffling ``frame``.
    False positives are possible, but false negatives are not.
    """
    min_words, max_words = _BLOOM_FILTER_WORD_RANGE
    n_words = min(max(n_values // _VALUES_PER_WORD, min_words), max_words)
    hashed = xxhash64(column)
    bit_positions = (
        shiftright(hashed, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12, 18)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    word_index = shiftrightunsigned(hashed, 24) % n_words
    bloom_df = (
        values_df.toDF(column)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    joined_df = frame.join(broadcast(bloom_df), word_index == col("_word"), "left")
    might_contain = zeroifnull("_bits").bitwiseAND(mask) == mask
    return joined_df.withColumn(flag_col, might_contain).drop("_word", "_bits")
