"""k-means with multiple restarts, sharing table scans across all restarts and all k.

Choosing k takes dozens of fits, and Spark ML would scan the table once per iteration of each.
Here every run is initialised from a summary of all rows, then performs Lloyd iterations on all rows
until it converges. A single scan advances all unconverged runs by one iteration.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode

from tamis.functions.columns import constant_array
from tamis.functions.draws import DEFAULT_SEED
from tamis.operators.batches import (
    as_matrix,
    tree_reduce_batches,
    with_computed_columns,
)
from tamis.operators.clustering.points import ALL_ROWS_COLUMN, Points
from tamis.operators.clustering.seeding import SampleSpec, Summary, summarise_points
from tamis.operators.geometry import (
    cluster_sums,
    find_nearest_centres,
    squared_distances,
)
from tamis.sources.tables import create_small_dataframe

_log = logging.getLogger(__name__)

N_STARTS = 10
MAX_STEPS = 300

# Each run starts from the best of this many initialisations on the summary, where they are cheap.
_N_SEEDINGS = 4

# A clustering has converged when at most this fraction of its rows would still be reassigned.
# Micro-clusters have long boundaries whose exact position does not matter.
_CONVERGENCE_TOLERANCE = 0.002
_MICRO_CONVERGENCE_TOLERANCE = 0.02


@dataclass(frozen=True)
class KMeansSpec:
    """Parameters for fitting ``k`` clusters to one subset of the rows."""

    k: int
    seed: int = DEFAULT_SEED
    subset: str = ALL_ROWS_COLUMN

    @property
    def draw(self) -> SampleSpec:
        """The sample spec of the summary used for initialisation."""
        return SampleSpec(self.seed, self.subset)


class KMeansRun(NamedTuple):
    """A single restart of a ``KMeansSpec``."""

    search: KMeansSpec
    start: int


@dataclass(frozen=True)
class Clustering:
    """Fitted ``centres``, with the exact ``sizes`` and ``means`` of the rows nearest to each.

    ``inertia`` sums the squared distances to those means. There are fewer clusters than requested
    when there are fewer distinct points. ``converged`` is false if the iteration limit was reached.
    """

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertia: float
    converged: bool = False

    @property
    def k(self) -> int:
        """The number of clusters."""
        return len(self.centres)


def _compute_cluster_means(
    sizes: np.ndarray, sums: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Compute the mean of each cluster; an empty cluster keeps its centre."""
    return np.divide(sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0)


def _seed(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select k of the distinct weighted points by greedy k-means++, or all if there are at most k."""
    if len(points) <= k:
        return points
    selected = []
    min_sq_distances = np.inf
    sampling_weights = weights
    for _ in range(k):
        n_trials = 2 + int(np.log(k)) if selected else 1
        candidates = np.searchsorted(
            sampling_weights.cumsum()[:-1],
            rng.random(n_trials) * sampling_weights.sum(),
        )
        sq_distances = np.minimum(
            min_sq_distances, squared_distances(points[candidates], points)
        )
        best = np.argmin(sq_distances @ weights)
        selected.append(candidates[best])
        min_sq_distances = sq_distances[best]
        sampling_weights = sq_distances[best] * weights
    return points[selected]


def _run_weighted_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray, max_iter: int
) -> np.ndarray:
    """Run Lloyd's algorithm on weighted points and return the distinct centres."""
    k = len(centres)
    weighted_points = points * weights[:, None]
    for _ in range(max_iter):
        labels = find_nearest_centres(points, centres)
        previous_centres = centres
        sizes = np.bincount(labels, weights, k)
        centres = _compute_cluster_means(
            sizes, cluster_sums(labels, weighted_points, k), previous_centres
        )
        if np.abs(centres - previous_centres).max() < 1e-3:
            break
    return np.unique(centres, axis=0)


def _initialise_centres(
    points: Points, runs: Sequence[KMeansRun], summaries: Mapping[SampleSpec, Summary]
) -> list[np.ndarray]:
    """Compute each run's initial centres from its summary, in parallel Spark tasks."""
    spark = points.rows.sparkSession

    def initialise_run(run: KMeansRun) -> np.ndarray:
        _, weights, x, _ = summaries[run.search.draw]
        rng = np.random.default_rng((run.search.seed % 2**64, run.start))
        seedings = (_seed(x, weights, run.search.k, rng) for _ in range(_N_SEEDINGS))
        candidates = (
            _run_weighted_lloyd(x, weights, centres, MAX_STEPS) for centres in seedings
        )
        return min(
            candidates,
            key=lambda centres: squared_distances(centres, x).min(axis=0) @ weights,
        )

    def initialise_batch(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
        return {
            run_idx: initialise_run(runs[run_idx])
            for run_idx in batch.column(0).to_pylist()
        }

    n_partitions = min(len(runs), spark.sparkContext.defaultParallelism)
    centres_by_run = tree_reduce_batches(
        spark.range(len(runs), numPartitions=n_partitions), initialise_batch
    )
    return [centres_by_run[run_idx] for run_idx in range(len(runs))]


def _run_lloyd_pass(
    points: Points,
    subsets: Sequence[str],
    centres: Sequence[np.ndarray],
    earlier: Sequence[np.ndarray] = (),
) -> list[tuple[Clustering, int]]:
    """Cluster each subset by its centres in one scan, counting rows reassigned since ``earlier``."""
    axes = points.axes

    def aggregate_batch(batch: pa.RecordBatch) -> list:
        coords_by_subset = {
            name: as_matrix(batch.filter(batch.column(name)), axes)
            for name in set(subsets)
        }
        partials = []
        for subset, run_centres, previous_centres in zip_longest(
            subsets, centres, earlier
        ):
            x, k = coords_by_subset[subset], len(run_centres)
            labels = find_nearest_centres(x, run_centres)
            n_reassigned = (
                0
                if previous_centres is None
                else np.count_nonzero(
                    labels != find_nearest_centres(x, previous_centres)
                )
            )
            sizes = np.bincount(labels, minlength=k)
            sum_squares = np.einsum("ij,ij", x, x)
            partials.append(
                [sizes, cluster_sums(labels, x, k), sum_squares, n_reassigned]
            )
        return partials

    results = []
    for run_centres, (sizes, sums, sum_squares, n_reassigned) in zip(
        centres, tree_reduce_batches(points.coordinates, aggregate_batch)
    ):
        means = _compute_cluster_means(sizes, sums, run_centres)
        inertia = max(float(sum_squares - np.sum(sums * means)), 0.0)
        results.append((Clustering(run_centres, sizes, means, inertia), n_reassigned))
    return results


def _empty_clustering(points: Points) -> Clustering:
    empty_centres = np.empty((0, len(points.axes)))
    return Clustering(
        empty_centres, np.empty(0, int), empty_centres, 0.0, converged=True
    )


def _run_until_converged(
    points: Points,
    runs: Sequence[KMeansRun],
    centres: Sequence[np.ndarray],
    settled_share: float,
) -> dict[KMeansRun, Clustering]:
    """Iterate each run on all rows until at most ``settled_share`` of them would be reassigned."""
    first_pass = _run_lloyd_pass(points, [run.search.subset for run in runs], centres)
    clusterings = {run: clustering for run, (clustering, _) in zip(runs, first_pass)}
    for _ in range(MAX_STEPS):
        if not (active_runs := [run for run in runs if not clusterings[run].converged]):
            break
        results = _run_lloyd_pass(
            points,
            subsets=[run.search.subset for run in active_runs],
            centres=[clusterings[run].means for run in active_runs],
            earlier=[clusterings[run].centres for run in active_runs],
        )
        for run, (clustering, n_reassigned) in zip(active_runs, results):
            converged = n_reassigned <= settled_share * clustering.sizes.sum()
            clusterings[run] = (
                replace(clusterings[run], converged=True) if converged else clustering
            )
    return clusterings


def fit_kmeans(
    points: Points,
    specs: Sequence[KMeansSpec],
    n_starts: int = N_STARTS,
    summaries: Mapping[SampleSpec, Summary] | None = None,
    settled_share: float = _CONVERGENCE_TOLERANCE,
) -> list[Clustering]:
    """Return the lowest-inertia clustering for each spec; a spec with no rows gets no clusters."""
    if summaries is None:
        summaries = build_summaries(points, specs)
    runs = [
        KMeansRun(spec, start)
        for start in range(n_starts)
        for spec in specs
        if spec.draw in summaries
    ]
    best: dict[KMeansSpec, Clustering] = {}
    if runs:
        centres = _initialise_centres(points, runs, summaries)
        for (spec, _), clustering in _run_until_converged(
            points, runs, centres, settled_share
        ).items():
            # The tolerance prevents floating-point summation order from breaking ties.
            if spec not in best or clustering.inertia < best[spec].inertia * (1 - 1e-9):
                best[spec] = clustering
    for spec in (spec for spec, clustering in best.items() if not clustering.converged):
        _log.warning("%s has not converged after %d steps", spec, MAX_STEPS)
    return [best.get(spec) or _empty_clustering(points) for spec in specs]


def build_summaries(
    points: Points, specs: Sequence[KMeansSpec]
) -> dict[SampleSpec, Summary]:
    """Build the summaries of all rows used to initialise the given specs."""
    sample_specs = dict.fromkeys(spec.draw for spec in specs)
    return summarise_points(
        points, sample_specs, max((spec.k for spec in specs), default=1)
    )


def fit_micro_clusters(
    points: Points, count: int, seed: int = DEFAULT_SEED
) -> Clustering:
    """Fit many small clusters that summarise all rows."""
    return fit_kmeans(
        points, [KMeansSpec(count, seed)], 1, settled_share=_MICRO_CONVERGENCE_TOLERANCE
    )[0]


def with_cluster(points: Points, clustering: Clustering) -> DataFrame:
    """Add each row's ``cluster`` and its ``distance`` to the cluster mean."""
    axes = points.axes

    def assign_clusters(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        x = as_matrix(batch, axes)
        labels = find_nearest_centres(x, clustering.centres)
        return {
            "cluster": labels,
            "distance": np.linalg.norm(x - clustering.means[labels], axis=1),
        }

    return with_computed_columns(
        points.rows, assign_clusters, "cluster bigint, distance double"
    )


class Segments:
    """A clustering of all rows, numbered from 0 by descending size and then by smallest key."""

    def __init__(self, points: Points, clustering: Clustering):
        self.points, self.clustering = points, clustering
        sizes, min_keys = clustering.sizes.tolist(), {}
        if len(set(sizes)) < len(sizes):
            by_cluster = with_cluster(points, clustering).groupBy("cluster")
            min_keys = dict(by_cluster.agg(F.min(points.key)).collect())
        self.order = sorted(
            range(len(sizes)), key=lambda idx: (-sizes[idx], min_keys.get(idx, idx))
        )

    @property
    def rows(self) -> DataFrame:
        """Every row with its ``segment`` and its ``distance`` to that segment's mean."""
        segment_ids = constant_array(np.argsort(self.order).tolist(), "int")
        assigned_df = with_cluster(self.points, self.clustering)
        return assigned_df.withColumn("segment", segment_ids[col("cluster")]).drop(
            "cluster"
        )

    @property
    def means(self) -> DataFrame:
        """Each segment's size ``n``, its standardised means, and whether the fit ``converged``."""
        rows = [
            (segment, int(self.clustering.sizes[cluster]), name, mean)
            for segment, cluster in enumerate(self.order)
            for name, mean in zip(self.points.names, self.clustering.means[cluster])
        ]
        schema = "segment int, n bigint, variable string, mean double"
        means_df = create_small_dataframe(self.points.rows.sparkSession, rows, schema)
        return means_df.withColumn("converged", lit(self.clustering.converged))


def find_segments(points: Points, k: int, seed: int = DEFAULT_SEED) -> Segments:
    """Return the best k-means clustering of all rows as numbered segments."""
    return Segments(points, fit_kmeans(points, [KMeansSpec(k, seed)])[0])


def compare_clusterings(
    points: Points, base: Clustering, others: Sequence[Clustering]
) -> DataFrame:
    """Assign every row to the nearest mean of each ``other`` clustering, numbered from 0.

    Returns the row count ``n`` and the sum of squared distances ``squares`` per ``other``,
    ``base_cluster`` and ``cluster``.
    """
    axes = points.axes

    def assign_clusters(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        x = as_matrix(batch, axes)
        # An empty clustering has no means; fall back to the global mean, which is the origin.
        means = [
            other.means if other.k else np.zeros((1, len(axes))) for other in others
        ]
        sq_distances = [squared_distances(x, centres) for centres in means]
        return {
            "base_cluster": find_nearest_centres(x, base.centres),
            "cluster": np.column_stack(
                [matrix.argmin(axis=1) for matrix in sq_distances]
            ),
            "squares": np.column_stack([matrix.min(axis=1) for matrix in sq_distances]),
        }

    added_schema = "base_cluster bigint, cluster array<bigint>, squares array<double>"
    assigned_df = with_computed_columns(
        points.rows.select(*axes), assign_clusters, added_schema
    )
    exploded_df = assigned_df.select(
        "base_cluster", "squares", posexplode("cluster").alias("other", "cluster")
    )
    return exploded_df.groupBy("other", "base_cluster", "cluster").agg(
        F.count("*").alias("n"), expr("sum(squares[other]) AS squares")
    )
