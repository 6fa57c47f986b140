"""Mean silhouette score using Euclidean distance.

Spark ML's evaluator uses squared distances, which gives different scores and can favour a
different k. The exact score requires all pairwise distances. Instead, every row is scored using
mean cluster distances estimated from the counts, means and variances of micro-clusters that cover
the full dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tamis.operators.batches import as_matrix, tree_reduce_batches
from tamis.operators.clustering.kmeans import Clustering
from tamis.operators.clustering.points import Points
from tamis.operators.clustering.seeding import Summary
from tamis.operators.geometry import (
    distance_factors,
    find_nearest_centres,
    squared_norms,
)

_BLOCK_ROWS = 64


def _compute_representatives(
    points: Points, summary: Summary, clusterings: Sequence[Clustering]
) -> tuple[np.ndarray, np.ndarray]:
    """Return representative points and their per-cluster weights, concatenated across clusterings.

    Each micro-cluster has one representative for rows equal to its anchor, which may be heavily
    duplicated, and one for the remaining rows. The dispersion of those rows increases the mean
    distance, so it is appended as an extra dimension.
    """
    axes, anchors = points.axes, summary.anchors

    def count_assignments(batch: pa.RecordBatch) -> np.ndarray:
        x, n_micro = as_matrix(batch, axes), len(anchors)
        micro_labels = find_nearest_centres(x, anchors)
        rep_ids = micro_labels + n_micro * (x != anchors[micro_labels]).any(axis=1)
        cells = (
            (rep_ids * model.k + find_nearest_centres(x, model.centres), model.k)
            for model in clusterings
        )
        return np.hstack(
            [np.bincount(idx, None, 2 * n_micro * k).reshape(-1, k) for idx, k in cells]
        )

    counts = tree_reduce_batches(points.coordinates, count_assignments)
    scale = summary.weights / np.maximum(
        counts[len(anchors) :].sum(axis=1) / len(clusterings), 1
    )
    offsets = summary.means - anchors
    variances = (summary.spreads + squared_norms(offsets) * (1 - scale)) * scale
    # Only variance orthogonal to the direction of the query point contributes.
    orthogonal_sd = np.sqrt(np.maximum(variances, 0) * (1 - 1 / len(axes)))
    non_anchor_reps = np.column_stack(
        [anchors + offsets * scale[:, None], orthogonal_sd]
    )
    representatives = np.vstack([np.pad(anchors, [(0, 0), (0, 1)]), non_anchor_reps])
    return representatives, counts / np.maximum(counts.sum(axis=0), 1)


def _mean_distances(
    x: np.ndarray, representatives: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate each row's mean distance to each cluster.

    This dominates the runtime, so it uses single precision and cache-sized blocks.
    """
    left, right, weights = (
        m.astype(np.float32) for m in (*distance_factors(x, representatives), weights)
    )
    means = []
    for block in np.split(left, np.arange(_BLOCK_ROWS, len(x), _BLOCK_ROWS)):
        sq_dists = block @ right
        means.append(np.sqrt(np.abs(sq_dists, out=sq_dists), out=sq_dists) @ weights)
    return np.vstack(means)


def _silhouette_scores(
    mean_distances: np.ndarray, labels: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    row_idx = np.arange(len(labels))
    cluster_size = sizes[labels]
    intra_dist = (
        mean_distances[row_idx, labels] * cluster_size / np.maximum(cluster_size - 1, 1)
    )
    is_other_cluster = (labels[:, None] != np.arange(len(sizes))) & (sizes > 0)
    inter_dist = mean_distances.min(axis=1, where=is_other_cluster, initial=np.inf)
    scale = np.maximum(intra_dist, inter_dist)
    is_defined = (cluster_size > 1) & (scale > 0) & np.isfinite(scale)
    return np.divide(
        inter_dist - intra_dist, scale, out=np.zeros(len(labels)), where=is_defined
    )


def mean_silhouettes(
    points: Points, clusterings: Sequence[Clustering], summary: Summary
) -> list[float]:
    """Compute each clustering's mean silhouette over all rows in two scans. Singletons score 0."""
    axes, (representatives, weights) = points.axes, _compute_representatives(
        points, summary, clusterings
    )
    splits = np.cumsum([clustering.k for clustering in clusterings])[:-1]

    def sum_scores(batch: pa.RecordBatch) -> list[float]:
        x = as_matrix(batch, axes)
        means = _mean_distances(np.pad(x, [(0, 0), (0, 1)]), representatives, weights)
        return [
            float(
                _silhouette_scores(
                    distances,
                    find_nearest_centres(x, clustering.centres),
                    clustering.sizes,
                ).sum()
            )
            for clustering, distances in zip(
                clusterings, np.split(means, splits, axis=1)
            )
        ]

    return [
        score / points.n
        for score in tree_reduce_batches(points.coordinates, sum_scores)
    ]
