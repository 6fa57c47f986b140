"""Exact neighbour search in low dimensions.

K-d trees built on a sample partition the space into cells with similar row counts. Each reference
point (``residents``) is assigned to the cell that contains it, and each query point (``probes``) is
replicated to every cell within its search radius, so no neighbour is missed. Executors handle skew
by salting: a cell with too many reference points is split into shards (``parts``), and one with too
many probes into salt buckets, so task size does not grow with the data. Only the trees are shipped
to the tasks, and they affect only load balancing.

Rows carry an integer ``_space``; points in different spaces are never compared.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tamis.operators.batches import as_matrix, tree_reduce_batches
from tamis.operators.geometry import DISTANCE_TOLERANCE_FACTOR, box_distance, distances

CELL_ROWS = 4096
MAX_CELLS = 65_536
PROBES_PER_TASK = 200_000
RESIDENTS_PER_TASK = 32_768

_SAMPLES_PER_CELL = 64
_TARGET_CELLS = 64

Route = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
CellPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _find_balanced_split(sample: np.ndarray) -> tuple[int, float] | None:
    """Find a near-median split on the widest axis that has one, else the most balanced split."""
    candidates = []
    for axis in np.argsort(-np.ptp(sample, axis=0)):
        values = np.sort(sample[:, axis])
        boundaries = np.flatnonzero(np.diff(values)) + 1
        if len(boundaries):
            split_idx = boundaries[np.argmin(np.abs(2 * boundaries - len(values)))]
            imbalance = abs(2 * split_idx / len(values) - 1)
            if imbalance <= 0.5:
                return axis, values[split_idx]
            candidates.append((imbalance, axis, values[split_idx]))
    return min(candidates)[1:] if candidates else None


@dataclass
class _Node:
    """A bounding box and its sample ``rows``. Its children are ``child`` and ``child + 1``."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    child: int = -1
    axis: int = 0
    cut: float = 0.0


def _build_kd_trees(sample: np.ndarray, root_rows: Sequence[np.ndarray]) -> list[_Node]:
    """Split the roots breadth first until each leaf has about ``_SAMPLES_PER_CELL`` sample rows."""
    unbounded = np.full(sample.shape[1], np.inf)
    nodes = [_Node(rows, -unbounded, unbounded) for rows in root_rows]
    queue = deque(nodes)
    while queue:
        node = queue.popleft()
        if len(node.rows) > 1.5 * _SAMPLES_PER_CELL and (
            split := _find_balanced_split(sample[node.rows])
        ):
            node.child, (node.axis, node.cut) = len(nodes), split
            is_upper = sample[node.rows, node.axis] >= node.cut
            lower = _Node(node.rows[~is_upper], node.low, node.high.copy())
            upper = _Node(node.rows[is_upper], node.low.copy(), node.high)
            lower.high[node.axis] = upper.low[node.axis] = node.cut
            nodes += [lower, upper]
            queue += [lower, upper]
    return nodes


class SpatialIndex:
    """One k-d tree per space, stored as arrays indexed by node ID. The leaves are the cells."""

    def __init__(
        self,
        sample: pa.Table,
        fraction: float,
        coordinates: Sequence[str],
        spaces: Iterable[int],
    ):
        self.coordinates = list(coordinates)
        self.spaces = np.array(sorted(spaces), dtype=np.int64)
        space_ids = sample.column("_space").to_numpy()
        root_rows = [np.flatnonzero(space_ids == space) for space in self.spaces]
        nodes = _build_kd_trees(as_matrix(sample, coordinates), root_rows)
        self.child = np.array([node.child for node in nodes])
        self.axis = np.array([node.axis for node in nodes])
        self.cut = np.array([node.cut for node in nodes])
        self.low = np.array([node.low for node in nodes])
        self.high = np.array([node.high for node in nodes])
        estimated_counts = np.array([len(node.rows) for node in nodes]) / fraction
        self.parts = 1 + (estimated_counts // RESIDENTS_PER_TASK).astype(np.int64)

    @classmethod
    def fit(
        cls,
        residents: DataFrame,
        n_rows: int,
        coordinates: Sequence[str],
        spaces: Iterable[int],
        max_cell_scale: int = 1,
    ) -> SpatialIndex:
        """Build the trees from a sample whose size is bounded by ``MAX_CELLS``.

        Cells hold up to ``max_cell_scale * CELL_ROWS`` rows, as long as that leaves enough cells.
        """
        rows_per_cell = np.clip(
            n_rows / _TARGET_CELLS, CELL_ROWS, max_cell_scale * CELL_ROWS
        )
        fraction = min(
            1.0, _SAMPLES_PER_CELL / max(float(rows_per_cell), n_rows / MAX_CELLS)
        )
        sample_df = residents.select("_space", *coordinates).sample(fraction, seed=0)
        return cls(sample_df.toArrow(), fraction, coordinates, spaces)

    def _start(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        roots = np.searchsorted(self.spaces, batch.column("_space").to_numpy())
        return as_matrix(batch, self.coordinates), roots

    def home(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the ID of the cell that contains each row."""
        points, nodes = self._start(batch)
        while len(active := np.flatnonzero(self.child[nodes] >= 0)):
            parents = nodes[active]
            nodes[active] = self.child[parents] + (
                points[active, self.axis[parents]] >= self.cut[parents]
            )
        return nodes

    def stay_home(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Route each row only to the cell that contains it."""
        return np.arange(batch.num_rows), self.home(batch)

    def within(
        self, batch: pa.RecordBatch, predicate: CellPredicate | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, cell) pairs within each row's ``_reach``; ``predicate`` can prune nodes."""
        points, nodes = self._start(batch)
        radii = batch.column("_reach").to_numpy()
        rows = np.arange(len(points))
        matches = []
        while len(rows):
            box_distances = box_distance(
                points[rows], self.low[nodes], self.high[nodes]
            )
            mask = box_distances <= radii[rows] * DISTANCE_TOLERANCE_FACTOR
            if predicate:
                mask &= predicate(rows, nodes)
            children = self.child[nodes]
            leaf_mask = mask & (children < 0)
            internal_mask = mask & (children >= 0)
            matches.append((rows[leaf_mask], nodes[leaf_mask]))
            rows = np.tile(rows[internal_mask], 2)
            nodes = np.concatenate(
                [children[internal_mask], children[internal_mask] + 1]
            )
        return tuple(map(np.concatenate, zip(*matches)))

    def minima(self, df: DataFrame, column: str) -> np.ndarray:
        """Return the minimum of a bigint column over the rows in each node's bounding box."""
        initial_mins = np.full(len(self.child), np.iinfo(np.int64).max)

        def compute_cell_mins(batch: pa.RecordBatch) -> np.ndarray:
            mins = initial_mins.copy()
            np.minimum.at(mins, self.home(batch), batch.column(column).to_numpy())
            return mins

        cell_mins = tree_reduce_batches(df, compute_cell_mins, np.minimum)
        mins = initial_mins if cell_mins is None else cell_mins
        for node in np.flatnonzero(self.child >= 0)[::-1]:
            mins[node] = min(mins[self.child[node]], mins[self.child[node] + 1])
        return mins


def _estimate_salts_per_cell(
    cells: SpatialIndex, probes: DataFrame, n_probes: int, route: Route
) -> np.ndarray:
    """Estimate the number of salt buckets each cell needs from a sample of the probes."""
    n_salts = (cells.child < 0).astype(np.int64)
    if n_probes > PROBES_PER_TASK:
        fraction = min(1.0, _SAMPLES_PER_CELL / PROBES_PER_TASK)
        probe_counts = tree_reduce_batches(
            probes.sample(fraction, seed=0),
            lambda batch: np.bincount(route(batch)[1], minlength=len(cells.child)),
        )
        if probe_counts is not None:
            n_salts += (probe_counts / fraction // PROBES_PER_TASK).astype(np.int64)
    return n_salts


def _route_to_partitions(df: DataFrame, route: Route, n_partitions: int) -> GroupedData:
    def assign_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows, task_ids = route(batch)
                yield batch.take(rows).append_column(
                    "_task", pa.array(task_ids, pa.int32())
                )

    schema = StructType([*df.schema, StructField("_task", IntegerType())])
    return (
        df.mapInArrow(assign_tasks, schema)
        .repartitionById(n_partitions, "_task")
        .groupBy("_task")
    )


def _repeat_with_index(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each position ``i`` repeated ``counts[i]`` times, and each copy's zero-based index."""
    positions = np.repeat(np.arange(len(counts)), counts)
    return (
        positions,
        np.arange(len(positions)) - (np.cumsum(counts) - counts)[positions],
    )


def cogroup_by_cell(
    cells: SpatialIndex,
    probes: DataFrame,
    n_probes: int,
    residents: DataFrame,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    route: Route | None = None,
    all_parts: bool = True,
) -> DataFrame:
    """Call ``work(probes, residents)`` per cell, or per shard and salt bucket of a skewed cell.

    Probes are sent to all cells within their ``_reach``, unless a custom ``route`` is given. In
    each cell, a probe is grouped with every reference point exactly once, or only with those of a
    single shard if ``all_parts`` is false.
    """
    route = route or cells.within
    n_salts = _estimate_salts_per_cell(cells, probes, n_probes, route)
    n_shards = cells.parts
    task_offsets = np.cumsum(n_salts * n_shards) - n_salts * n_shards

    def route_probes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        rows, cell_ids = route(batch)
        shard_hash, bucket = np.divmod(
            batch.column("_salt").to_numpy()[rows], n_salts[cell_ids]
        )
        task_ids = task_offsets[cell_ids] + bucket * n_shards[cell_ids]
        if not all_parts:
            return rows, task_ids + shard_hash % n_shards[cell_ids]
        pair_idx, shard = _repeat_with_index(n_shards[cell_ids])
        return rows[pair_idx], task_ids[pair_idx] + shard

    def route_references(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        cell_ids = cells.home(batch)
        task_ids = (
            task_offsets[cell_ids]
            + batch.column("_salt").to_numpy() % n_shards[cell_ids]
        )
        rows, bucket = _repeat_with_index(n_salts[cell_ids])
        return rows, task_ids[rows] + bucket * n_shards[cell_ids[rows]]

    parallelism = probes.sparkSession.sparkContext.defaultParallelism
    n_tasks = int(n_salts @ n_shards)
    n_partitions = min(n_tasks, max(2 * parallelism, n_tasks // 16))
    probe_groups = _route_to_partitions(
        probes.withColumn("_salt", F.hash("*")), route_probes, n_partitions
    )
    ref_groups = _route_to_partitions(
        residents.withColumn("_salt", F.hash("*")), route_references, n_partitions
    )
    return probe_groups.cogroup(ref_groups).applyInArrow(work, schema.toNullable())


def with_search_radius(
    cells: SpatialIndex,
    probes: DataFrame,
    n_probes: int,
    residents: DataFrame,
    k: int,
    witnesses: int,
) -> DataFrame:
    """Add ``_reach``, a search radius guaranteed to contain at least ``k`` reference points.

    The radius is the distance to the k-th nearest neighbour in a sample of about ``witnesses``
    reference points from the probe's own cell, or infinity if the sample has fewer than ``k``.
    A larger sample gives a tighter radius.
    """
    coordinates = cells.coordinates
    probe_cols = probes.columns

    def compute_radii(probe_table: pa.Table, ref_table: pa.Table) -> pa.Table:
        points = as_matrix(probe_table, coordinates)
        ref_points = as_matrix(ref_table, coordinates)
        ref_points = ref_points[np.lexsort(ref_points.T)][
            :: max(1, len(ref_points) // witnesses)
        ]
        radii = np.full(len(points), np.inf)
        for start in range(
            0, len(points) if len(ref_points) >= k else 0, _SAMPLES_PER_CELL
        ):
            rows = slice(start, start + _SAMPLES_PER_CELL)
            radii[rows] = (
                np.partition(distances(points[rows], ref_points), k - 1)[:, k - 1]
                * DISTANCE_TOLERANCE_FACTOR
            )
        return probe_table.select(probe_cols).append_column("_reach", [radii])

    schema = StructType([*probes.schema, StructField("_reach", DoubleType())])
    ref_df = residents.select("_space", *coordinates)
    route = cells.stay_home
    return cogroup_by_cell(
        cells, probes, n_probes, ref_df, compute_radii, schema, route, all_parts=False
    )
