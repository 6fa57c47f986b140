"""Distance computations within a single task, with points stored as matrix rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Allows for rounding error in radius checks, so points exactly on the boundary are included.
DISTANCE_TOLERANCE_FACTOR = 1 + 1e-12

_TILE_PAIRS = 2**19
_CACHED_PAIRS = 2**16
_PRODUCT_ROUNDING = 1e-14


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each point."""
    return np.einsum("ij,ij->i", points, points)


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances directly from coordinate differences.

    Use this when ties and very small distances matter.
    """
    sq_dists = np.zeros((len(x), len(y)))
    for a, b in zip(x.T, np.ascontiguousarray(y.T)):
        diff = a[:, None] - b
        sq_dists += np.multiply(diff, diff, out=diff)
    return np.sqrt(sq_dists, out=sq_dists)


def distance_factors(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices whose product is the pairwise squared distance matrix.

    Rounding error can have either sign, so entries of the product may be slightly negative.
    """
    left = [x, squared_norms(x), np.ones(len(x), x.dtype)]
    right = [-2 * y.T, np.ones(len(y), x.dtype), squared_norms(y)]
    return np.column_stack(left), np.vstack(right)


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances in one matrix product, much faster than ``distances``."""
    sq_dists = np.matmul(*distance_factors(x, y))
    return np.abs(sq_dists, out=sq_dists)


def find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    factors = -2 * centres.T
    offsets = squared_norms(centres)
    labels = np.empty(len(points), np.intp)
    block_size = max(1, _CACHED_PAIRS // len(centres))
    for start in range(0, len(points), block_size):
        scores = points[start : start + block_size] @ factors
        scores += offsets
        labels[start : start + block_size] = scores.argmin(axis=1)
    return labels


def cluster_sums(labels: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """Sum the rows of ``values`` for each of the ``k`` cluster labels."""
    return np.column_stack([np.bincount(labels, column, k) for column in values.T])


def box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return each point's distance to a shared or per-point bounding box, or 0 if inside it."""
    diff = points - np.minimum(np.maximum(points, low), high)
    return np.sqrt(squared_norms(diff))


def iter_tiles(
    queries: np.ndarray,
    candidates: np.ndarray,
    radius: np.ndarray | float,
    pairs: int = _TILE_PAIRS,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield tiles of (query indices, candidate indices), each limited to roughly ``pairs`` pairs.

    Each query point appears in at most one tile, which includes every candidate within its radius.
    """
    radius = np.broadcast_to(radius, len(queries))
    pending = (
        [(np.arange(len(queries)), np.arange(len(candidates)))] if len(queries) else []
    )
    while pending:
        query_idx, nearby_idx = pending.pop()
        points = queries[query_idx]
        low, high = points.min(axis=0), points.max(axis=0)
        nearby_idx = nearby_idx[
            box_distance(candidates[nearby_idx], low, high)
            <= radius[query_idx].max() * DISTANCE_TOLERANCE_FACTOR
        ]
        if len(query_idx) > 1 and len(query_idx) * len(nearby_idx) > pairs:
            order = np.argsort(points[:, np.argmax(high - low)])
            pending += [
                (query_idx[half], nearby_idx) for half in np.array_split(order, 2)
            ]
        elif len(nearby_idx):
            yield query_idx, nearby_idx


def iter_pairs_within_radius(
    queries: np.ndarray, candidates: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and candidate indices of all pairs within ``radius``, one tile at a time."""
    candidates = np.ascontiguousarray(candidates)
    for query_idx, nearby_idx in iter_tiles(queries, candidates, radius):
        # Rounding error grows with the squared norms, so move the origin to a point in the tile.
        origin = queries[query_idx[0]]
        left, right = distance_factors(
            queries[query_idx] - origin, candidates[nearby_idx] - origin
        )
        threshold = (
            radius**2 * DISTANCE_TOLERANCE_FACTOR + _PRODUCT_ROUNDING * right[-1].max()
        )
        rows, columns = np.divmod(
            np.flatnonzero(left @ right <= threshold), len(nearby_idx)
        )
        yield query_idx[rows], nearby_idx[columns]
