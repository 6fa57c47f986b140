"""Voronoi partitioning for the Jaccard similarity join, run per task on a bounded number of sets.

Each set is assigned to the home cell of its nearest pivot. If ``x`` is within ``r`` of a set
assigned to pivot ``p``, the triangle inequality gives ``d(x, p) <= d(x, home pivot) + 2 r``. Sets
within that bound are replicated to the lower-numbered cells, so each similar pair shares exactly
one cell in which at most one of them is a replica. A bitmask flags replicas, with one bit per
recursion level.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

N_PIVOTS = 16

# Regions up to this size are compared by brute force.
MAX_LEAF_SETS = 32

# Split a region only if its cells need at most this fraction of the original comparisons.
MAX_REMAINING_WORK_RATIO = 0.75

# Maximum recursion depth, limited by the bits available in the replica mask.
MAX_LEVELS = 60

_MATRIX_CELLS_PER_BATCH = 2**21


def intersection_sizes(sets: Sequence[np.ndarray], n_columns: int) -> np.ndarray:
    """Return the intersection size of each set with each of the first ``n_columns`` sets."""
    sizes = [len(members) for members in sets]
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    elements = elements[order]
    set_indices = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    starts = np.flatnonzero(np.append(True, elements[1:] != elements[:-1]))
    counts = np.diff(starts, append=len(elements))
    is_shared = (counts > 1) & (set_indices[starts] < n_columns)
    n_shared = np.count_nonzero(is_shared)
    set_indices = set_indices[np.repeat(is_shared, counts)]
    codes = np.repeat(np.arange(n_shared), counts[is_shared])

    overlaps = np.zeros((len(sets), n_columns), np.int32)
    batch_size = max(1, min(n_shared, _MATRIX_CELLS_PER_BATCH // len(sets)))
    for start, end in pairwise(
        np.searchsorted(codes, np.arange(0, n_shared + batch_size, batch_size))
    ):
        incidence = np.zeros((len(sets), batch_size), np.float32)
        incidence[set_indices[start:end], codes[start:end] % batch_size] = 1
        np.add(
            overlaps,
            incidence @ incidence[:n_columns].T,
            out=overlaps,
            casting="unsafe",
        )
    np.fill_diagonal(overlaps, sizes[:n_columns])
    return overlaps


def assign_cells(
    sets: Sequence[np.ndarray], pivots: Sequence[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, cell index and replica flag of every set-to-cell assignment."""
    all_sets = [*pivots, *sets]
    sizes = np.array([len(members) for members in all_sets])
    overlaps = intersection_sizes(all_sets, len(pivots))
    distances = (1 - overlaps / (sizes[:, None] + sizes[: len(pivots)] - overlaps))[
        len(pivots) :
    ]
    home_cells = distances.argmin(axis=1)
    max_distance = distances.min(axis=1) + 2 * float(1 - threshold) + 1e-9
    is_assigned = (distances <= max_distance[:, None]) & (
        np.arange(len(pivots)) <= home_cells[:, None]
    )
    rows, cells = np.nonzero(is_assigned)
    return rows, cells, cells != home_cells[rows]


def _compare_all_pairs(
    sets: Sequence[np.ndarray], replica_bits: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    overlaps = intersection_sizes(sets, len(sets))
    sizes = overlaps.diagonal().astype(np.int64)
    batch_size = max(1, _MATRIX_CELLS_PER_BATCH // 4 // len(sets))
    for start in range(0, len(sets), batch_size):
        rows = slice(start, start + batch_size)
        intersection = overlaps[rows].astype(np.int64)
        union = sizes[rows, None] + sizes - intersection
        is_similar = intersection * threshold.denominator >= union * threshold.numerator
        a, b = np.nonzero(
            np.triu(
                is_similar & (replica_bits[rows, None] & replica_bits == 0), start + 1
            )
        )
        yield a + start, b


def find_similar_pairs(
    sets: Sequence[np.ndarray],
    replica_bits: np.ndarray,
    threshold: Fraction,
    level: int = 0,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs of similar sets that share no replica bit, each pair once."""
    if len(sets) > MAX_LEAF_SETS and level < MAX_LEVELS:
        pivot_rows = np.random.default_rng(level).permutation(len(sets))[:N_PIVOTS]
        rows, cells, is_replica = assign_cells(
            sets, [sets[row] for row in pivot_rows], threshold
        )
        if (np.bincount(cells) ** 2).sum() <= MAX_REMAINING_WORK_RATIO * len(sets) ** 2:
            bits = replica_bits[rows] | (is_replica.astype(np.int64) << level)
            for cell in np.unique(cells):
                members = rows[cells == cell]
                cell_sets = [sets[row] for row in members]
                for a, b in find_similar_pairs(
                    cell_sets, bits[cells == cell], threshold, level + 1
                ):
                    yield members[a], members[b]
            return
    yield from _compare_all_pairs(sets, replica_bits, threshold)
