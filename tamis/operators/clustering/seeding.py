"""Summarise all rows as a few hundred weighted points used to initialise clusterings.

Points are sampled as in k-means|| (Bahmani et al.): each scan samples rows in proportion to their
squared distance from those already sampled, so small remote groups are not missed. A final scan
computes the count, mean and spread of all rows nearest to each sampled point.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tamis.functions.draws import uniform
from tamis.operators.batches import as_matrix, tree_reduce_batches
from tamis.operators.clustering.points import ALL_ROWS_COLUMN, Points
from tamis.operators.geometry import cluster_sums, find_nearest_centres, squared_norms

POINTS_PER_SCAN = 256

_SAMPLING_PASSES = 3


class SampleSpec(NamedTuple):
    """The random seed of a summary, and the subset of the rows that it covers."""

    seed: int
    subset: str = ALL_ROWS_COLUMN


class Summary(NamedTuple):
    """Sampled ``anchors``, with the count, mean and total variance of the rows nearest to each."""

    anchors: np.ndarray
    weights: np.ndarray
    means: np.ndarray
    spreads: np.ndarray


def _iter_subset_rows(
    batch: pa.RecordBatch, axes: list[str], specs: Iterable[SampleSpec]
) -> Iterator[tuple[SampleSpec, pa.RecordBatch, np.ndarray]]:
    for spec in specs:
        rows = batch.filter(batch.column(spec.subset))
        yield spec, rows, as_matrix(rows, axes)


def _sample_more_anchors(
    points: Points, anchors: Mapping[SampleSpec, np.ndarray], count: int, pass_idx: int
) -> dict[SampleSpec, np.ndarray]:
    """Add up to ``count`` anchors per spec by weighted sampling without replacement.

    Each row gets an exponentially distributed sort key whose rate is its squared distance to the
    nearest anchor. The distinct points with the smallest keys are selected.
    """
    axes = points.axes
    random_columns = {spec: f"_chance_{idx}" for idx, spec in enumerate(anchors)}
    uniforms = (
        uniform(points.key, (spec, pass_idx)).alias(name)
        for spec, name in random_columns.items()
    )

    def keep_smallest_keys(*candidates: np.ndarray) -> np.ndarray:
        rows = np.vstack(candidates)
        rows = rows[np.argsort(rows[:, 0])]
        for head in (rows[: 2 * count], rows):
            distinct_idx = np.sort(np.unique(head[:, 1:], axis=0, return_index=True)[1])
            if len(distinct_idx) >= count:
                break
        return rows[distinct_idx[:count]]

    def sample_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        batch_samples = []
        for spec, rows, x in _iter_subset_rows(batch, axes, anchors):
            existing = anchors[spec]
            rates = (
                squared_norms(x - existing[find_nearest_centres(x, existing)])
                if len(existing)
                else np.ones(len(x))
            )
            sort_keys = (
                -np.log(rows.column(random_columns[spec]).to_numpy()[rates > 0])
                / rates[rates > 0]
            )
            batch_samples.append(
                keep_smallest_keys(np.column_stack([sort_keys, x[rates > 0]]))
            )
        return batch_samples

    input_df = points.rows.select(*axes, *points.subsets, *uniforms)
    samples = tree_reduce_batches(
        input_df,
        sample_batch,
        lambda left, right: list(map(keep_smallest_keys, left, right)),
    )
    return {
        spec: np.vstack([anchors[spec], sample[:, 1:]])
        for spec, sample in zip(anchors, samples)
    }


def summarise_points(
    points: Points, specs: Iterable[SampleSpec], k: int
) -> dict[SampleSpec, Summary]:
    """Build a summary large enough for ``k`` clusters for each spec with rows, in shared scans."""
    axes = points.axes
    anchors = {spec: np.empty((0, len(axes))) for spec in specs}
    if not (points.n and anchors):
        return {}
    for pass_idx in range(_SAMPLING_PASSES):
        anchors = _sample_more_anchors(
            points, anchors, max(POINTS_PER_SCAN, 2 * k), pass_idx
        )
    anchors = {spec: sample for spec, sample in anchors.items() if len(sample)}

    def aggregate_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        sums = []
        for spec, _, x in _iter_subset_rows(batch, axes, anchors):
            labels = find_nearest_centres(x, anchors[spec])
            offsets = x - anchors[spec][labels]
            row_stats = np.column_stack(
                [np.ones(len(x)), squared_norms(offsets), offsets]
            )
            sums.append(cluster_sums(labels, row_stats, len(anchors[spec])))
        return sums

    summaries = {}
    for (spec, sample), sums in zip(
        anchors.items(), tree_reduce_batches(points.coordinates, aggregate_batch)
    ):
        sample, sums = sample[sums[:, 0] > 0], sums[sums[:, 0] > 0]
        weights = sums[:, 0]
        mean_offsets = sums[:, 2:] / sums[:, :1]
        spreads = np.maximum(sums[:, 1] / weights - squared_norms(mean_offsets), 0)
        summaries[spec] = Summary(sample, weights, sample + mean_offsets, spreads)
    return summaries
