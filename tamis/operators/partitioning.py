"""Shuffle partitioning that keeps task size bounded as tables grow.

Spark runs a partial aggregation before the shuffle. With high-cardinality keys that saves nothing,
yet each task holds its whole input in a hash table. It is better to repartition such rows first,
with a partition count based on the row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from tamis.functions.columns import alias_columns
from tamis.sources.checkpoints import is_small

# Target number of rows for one task to group or sort.
TASK_ROWS = 500_000

# Above this partition count, Spark by default buffers and spills shuffle writes. To stay under it
# for longer, tasks may exceed the target row count by up to this factor.
_STREAMED_PARTITIONS, _MAX_OVERLOAD = 200, 3

_SAMPLES_PER_TASK = 100


def fits_one_task(n_rows: int) -> bool:
    """Return whether a single task can group or sort ``n_rows`` rows."""
    return n_rows <= TASK_ROWS


def choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses all cores and bounds task size, or 1 for small inputs."""
    if is_small(n_rows):
        return 1
    tasks = n_rows / TASK_ROWS
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(
        max(cores, min(tasks, _STREAMED_PARTITIONS), tasks / _MAX_OVERLOAD)
    )


@dataclass(frozen=True)
class HighCardinalityGrouping:
    """Grouping strategy for high-cardinality keys. It affects load balancing, never the result.

    ``hot`` holds the hashes of the few hot keys that would cause partition skew. Their rows are
    still partially aggregated before the shuffle.
    """

    by: Sequence[str]
    partitions: int
    hot: Sequence[int] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, by: Sequence[str], n_rows: int, partitions: int
    ) -> HighCardinalityGrouping:
        """Detect hot keys from a sample of ``df``, which has ``n_rows`` rows."""
        if fits_one_task(n_rows):
            return cls(by, partitions)
        sample_df = df.select(*by).sample(
            min(1.0, _SAMPLES_PER_TASK / TASK_ROWS), seed=0
        )
        key_counts_df = sample_df.groupBy(xxhash64(*by).alias("hash")).count()
        hot_keys = key_counts_df.filter(col("count") >= _SAMPLES_PER_TASK / 2).collect()
        return cls(by, partitions, [row.hash for row in hot_keys])

    def summarise(self, df: DataFrame, /, **aggregates: Column) -> DataFrame:
        """Return one row per group, with each aggregate aliased to its keyword."""
        is_hot = xxhash64(*self.by).isin(*self.hot) if self.hot else lit(False)
        non_hot_df = df.filter(~is_hot).repartition(self.partitions, *self.by)
        aggregated_df = non_hot_df.groupBy(*self.by).agg(*alias_columns(aggregates))
        if self.hot:
            return aggregated_df.union(
                df.filter(is_hot).groupBy(*self.by).agg(*alias_columns(aggregates))
            )
        return aggregated_df


def summarise_high_cardinality(
    df: DataFrame, by: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Aggregate like ``summarise``, for nearly unique keys. ``df`` should be cheap to rescan."""
    n_rows = df.count()
    if is_small(n_rows):
        return df.groupBy(*by).agg(*alias_columns(aggregates))
    grouping = HighCardinalityGrouping.fit(
        df, by, n_rows, choose_partition_count(df.sparkSession, n_rows)
    )
    return grouping.summarise(df, **aggregates)
