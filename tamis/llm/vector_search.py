"""Exact top-k search by inner product, with vector-approximation files (Weber, Schek and Blott).

Vectors are hash-partitioned into shards, and each shard is quantised to a few bits per dimension.
For each query, the shard's cells give lower and upper bounds on every score. Candidates are then
scored exactly, by descending upper bound, until none of the rest can enter the top k.

The files are built once and never reshuffled. Queries are broadcast one bounded block at a time.
Each task keeps a running top k across its shards, so it prunes more candidates as it goes and
returns only k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    count,
    desc,
    isnotnull,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from tamis.llm.corpus import get_shuffle_partitions
from tamis.llm.ragged import from_list_array, offsets_to_row_indices
from tamis.sources.checkpoints import checkpoint, materialise
from tamis.sources.tables import create_small_dataframe

# Target number of vector components per shard and per query block.
SHARD_COMPONENTS = 2**20
BLOCK_COMPONENTS = 2**22

# Number of score bounds that a task holds in memory at once.
_BOUNDS_PER_BATCH = 2**21

# The inner product of two vectors with squared norms below this fits in a long.
_MAX_SQUARED_NORM = 9.2e18

_FILE_SCHEMA = "vec_ids binary, marks binary, cells binary, vectors binary"
_SCORES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Convert each component to ``floor(scale * x)``, or null if missing, infinite or too large."""

    def convert(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return transform(vector, convert)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed.filter(isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_NORM))


def _as_matrix(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct ids and the lexicographically greatest zero-padded vector of each."""
    values, offsets = from_list_array(rows["vector"].combine_chunks())
    row_indices = offsets_to_row_indices(offsets)
    matrix = np.zeros((rows.num_rows, width), np.int64)
    matrix[row_indices, np.arange(len(values)) - offsets[row_indices]] = (
        values.to_numpy()
    )
    ids = rows["vec_id"].to_numpy()
    order = np.lexsort([*matrix.T[::-1], ids])
    last_per_id = order[np.append(ids[order][1:] != ids[order][:-1], True)]
    return ids[last_per_id], matrix[last_per_id]


def quantize_vectors(vectors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-frequency cell boundaries (marks) per dimension, and each component's cell."""
    n_cells = 2**bits
    marks = np.sort(vectors, axis=0)[
        np.linspace(0, len(vectors) - 1, n_cells + 1).astype(int)
    ]
    cells = [
        np.searchsorted(edges, values)
        for edges, values in zip(marks[1:-1].T, vectors.T)
    ]
    return marks, np.array(cells, np.uint8).T


def compute_score_bounds(
    queries: np.ndarray, marks: np.ndarray, cells: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, yield lower and upper bounds on the score of every quantised vector."""
    low = np.take_along_axis(marks[:-1], cells, axis=0)
    high = np.take_along_axis(marks[1:], cells, axis=0)
    centres = (low + high) / 2
    # The relative tolerance covers floating-point error in the products below.
    radii = (high - low) / 2 + 1e-9 * (np.abs(low) + np.abs(high))
    batch_size = max(1, _BOUNDS_PER_BATCH // len(cells))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size].astype(np.float64)
        approx_scores = batch @ centres.T
        max_errors = np.abs(batch) @ radii.T
        yield from zip(approx_scores - max_errors, approx_scores + max_errors)


def refine_candidates(
    query: np.ndarray,
    vectors: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    k: int,
    floor: float = -np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact scores of rows read to find the top k at or above ``floor``."""
    candidates = np.flatnonzero(upper >= floor)
    if len(candidates) > k:
        candidates = candidates[
            upper[candidates] >= np.partition(lower[candidates], -k)[-k]
        ]
    candidates = candidates[np.argsort(-upper[candidates], kind="stable")]
    scores = vectors[candidates[:k]] @ query
    while (
        len(scores) < len(candidates)
        and upper[candidates[len(scores)]] >= np.sort(scores)[-k]
    ):
        next_batch = candidates[len(scores) : len(scores) + max(k, len(scores) // 2)]
        scores = np.append(scores, vectors[next_batch] @ query)
    return candidates[: len(scores)], scores


def _read_files(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Deserialise the ids, marks, cells and exact vectors of each shard."""
    for batch in batches:
        for row in range(batch.num_rows):
            vec_ids, marks, cells, vectors = (
                column[row].as_py() for column in batch.columns
            )
            yield (
                np.frombuffer(vec_ids, np.int64),
                np.frombuffer(marks, np.int64).reshape(-1, width),
                np.frombuffer(cells, np.uint8).reshape(-1, width),
                np.frombuffer(vectors, f"i{len(vectors) // len(cells)}").reshape(
                    -1, width
                ),
            )


def _search_files(
    batches: Iterator[pa.RecordBatch], block: Row, k: int, skip_own: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the top k for each query in the block, across all shards in one task."""
    query_ids = np.frombuffer(block.query_ids, np.int64)
    queries = np.frombuffer(block.queries, np.int64).reshape(len(query_ids), -1)
    top_ids, top_scores = ([np.empty(0, np.int64)] * len(queries) for _ in range(2))
    for vec_ids, marks, cells, vectors in _read_files(batches, queries.shape[1]):
        for i, bounds in enumerate(compute_score_bounds(queries, marks, cells)):
            floor = top_scores[i][-1] if len(top_scores[i]) == k else -np.inf
            rows, scores = refine_candidates(
                queries[i], vectors, *bounds, k + skip_own, floor
            )
            ids = np.append(top_ids[i], vec_ids[rows])
            scores = np.append(top_scores[i], scores)
            order = np.lexsort([ids, -scores])
            top_indices = (order[ids[order] != query_ids[i]] if skip_own else order)[:k]
            top_ids[i], top_scores[i] = ids[top_indices], scores[top_indices]
    result_query_ids = np.repeat(query_ids, list(map(len, top_ids)))
    yield pa.record_batch(
        [result_query_ids, np.concatenate(top_ids), np.concatenate(top_scores)],
        _SCORES_SCHEMA,
    )


def _group_into_shards(df: DataFrame, n_shards: int, n_tasks: int) -> GroupedData:
    sharded = _filter_valid_vectors(df).withColumn(
        "part", pmod(xxhash64("vec_id"), n_shards).cast("int")
    )
    return sharded.repartitionById(n_tasks, "part").groupBy("part")


def _build_approximation_files(shards: GroupedData, width: int, bits: int) -> DataFrame:
    """Build one row per shard, storing exact vectors in the narrowest integer type that fits."""

    def serialise_shard(rows: pa.Table) -> pa.Table:
        ids, matrix = _as_matrix(rows, width)
        marks, cells = quantize_vectors(matrix, bits)
        exact_vectors = matrix.astype(
            np.min_scalar_type(-int(np.abs(matrix).max()) - 1)
        )
        columns = {
            "vec_ids": ids,
            "marks": marks,
            "cells": cells,
            "vectors": exact_vectors,
        }
        return pa.table({name: [values.tobytes()] for name, values in columns.items()})

    return shards.applyInArrow(serialise_shard, _FILE_SCHEMA)


def _build_query_blocks(blocks: GroupedData, width: int) -> DataFrame:
    def serialise_block(rows: pa.Table) -> pa.Table:
        ids, matrix = _as_matrix(rows, width)
        return pa.table({"query_ids": [ids.tobytes()], "queries": [matrix.tobytes()]})

    return blocks.applyInArrow(serialise_block, "query_ids binary, queries binary")


def _search_query_block(
    files: DataFrame, block: Row, k: int, skip_own: bool
) -> DataFrame:
    """Broadcast a query block, materialise its ranked results, then destroy the broadcast."""
    broadcast_block = files.sparkSession.sparkContext.broadcast(block)
    scores = files.mapInArrow(
        lambda batches: _search_files(batches, broadcast_block.value, k, skip_own),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = scores.select("query_id", rank.alias("rank"), "vec_id", "score")
    results = materialise(ranked.filter(col("rank") <= k))
    broadcast_block.destroy()
    return results


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    bits: int = 6,
    skip_own: bool = True,
) -> DataFrame:
    """Return each query's top ``k`` inner products as query_id, rank (1-based), vec_id and score.

    Both inputs have a ``vec_id`` and an integer ``vector`` (see ``to_fixed_point``). Ties go to the
    smaller id, and ``skip_own`` excludes a query's own id. ``bits`` affects only performance.

    Rows with a null id, vector or component are dropped, as are vectors whose norm could overflow
    a score. Vectors with fewer dimensions are zero-padded. Rows are deduplicated by id, keeping
    the lexicographically greatest vector. The result is empty if either input is empty.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError("k must be positive, and bits between 1 and 8")
    (n_vectors, vector_width), (n_queries, query_width) = (
        df.agg(count("*"), F.max(array_size("vector"))).first()
        for df in (vectors, queries)
    )
    width = max(vector_width or 1, query_width or 1)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(cores, math.ceil(n_vectors * width / SHARD_COMPONENTS))
    n_tasks = min(n_shards, max(cores, get_shuffle_partitions(vectors)))
    n_blocks = max(1, math.ceil(n_queries * max(width, k) / BLOCK_COMPONENTS))

    files = checkpoint(
        _build_approximation_files(
            _group_into_shards(vectors, n_shards, n_tasks), width, bits
        )
    )
    # Each block has its own partition, so the driver fetches only one at a time.
    blocks = _build_query_blocks(
        _group_into_shards(queries, n_blocks, n_blocks), width
    ).toLocalIterator()
    results = [_search_query_block(files, block, k, skip_own) for block in blocks]
    return reduce(
        DataFrame.union,
        results or [create_small_dataframe(vectors.sparkSession, [], _RESULT_SCHEMA)],
    )
