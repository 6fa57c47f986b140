"""Helpers for running NumPy over the Arrow batches of a DataFrame."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tamis.sources.checkpoints import checkpoint, is_small, materialise

# Maximum number of partial results merged by one process, regardless of partition count.
FAN_IN = 64

# (min, max) rows per task. Below the minimum, a task is not worth its overhead; a scan with more
# than the maximum per core already has enough partitions.
_ROWS_PER_TASK = (5000, 1_000_000)


def as_matrix(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert the given columns to a float64 matrix of shape (rows, columns); nulls become NaN."""
    arrays = [batch.column(name).to_numpy(zero_copy_only=False) for name in columns]
    return np.array(arrays, dtype=np.float64).T


def _as_arrow(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def add_up(first: Any, second: Any) -> Any:
    """Add numbers or arrays, recursing into lists, tuples and dictionaries."""
    if isinstance(first, dict):
        sums = {
            key: add_up(first[key], second[key]) for key in first.keys() & second.keys()
        }
        return {**first, **second, **sums}
    if isinstance(first, (list, tuple)):
        return [add_up(a, b) for a, b in zip(first, second, strict=True)]
    return first + second


def tree_reduce_batches(
    df: DataFrame,
    reduce_batch: Callable[[pa.RecordBatch], Any],
    combine: Callable[[Any, Any], Any] = add_up,
) -> Any:
    """Compute a partial result per batch and tree-reduce them; return None if there are no rows.

    A partial result's size must not depend on the number of rows. ``df`` should be a scan or
    a checkpoint, since counting its partitions would run any upstream shuffle one extra time.
    """

    def fold(states: Iterable[Any]) -> Any:
        result = None
        for state in states:
            result = state if result is None else combine(result, state)
        return result

    def serialise(state: Any) -> Iterator[pa.RecordBatch]:
        if state is not None:
            yield pa.record_batch(
                {"state": pa.array([pickle.dumps(state)], pa.binary())}
            )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from serialise(
            fold(reduce_batch(batch) for batch in batches if batch.num_rows)
        )

    def merge_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pickled_states = (
            state for batch in batches for state in batch.column(0).to_pylist()
        )
        yield from serialise(fold(map(pickle.loads, pickled_states)))

    states, n_partitions = (
        df.mapInArrow(reduce_partition, "state binary"),
        df.rdd.getNumPartitions(),
    )
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        states = states.repartition(n_partitions).mapInArrow(
            merge_states, "state binary"
        )
    return fold(pickle.loads(row.state) for row in states.collect())


def with_computed_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Mapping[str, np.ndarray]],
    added_schema: str,
) -> DataFrame:
    """Append the columns in ``added_schema`` (DDL), computed per batch; matrices become arrays."""

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for name, values in compute(batch).items():
                    batch = batch.append_column(name, _as_arrow(values))
                yield batch

    return df.mapInArrow(
        append_columns, StructType([*df.schema, *StructType.fromDDL(added_schema)])
    )


def spread(df: DataFrame, n_rows: int) -> DataFrame:
    """Materialise ``df`` for repeated passes, across as many cores as ``n_rows`` justifies."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    min_rows, max_rows = _ROWS_PER_TASK
    if n_rows < cores * max_rows:
        df = df.repartition(max(1, min(cores, n_rows // min_rows)))
    return checkpoint(df) if is_small(n_rows) else materialise(df)
