"""A two-dimensional embedding that keeps similar rows close: landmark t-SNE.

The landmarks are the means of a few hundred micro-clusters of all rows, embedded with t-SNE. Each
row is then embedded independently, where the t-SNE attraction of its nearest landmarks balances.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tamis.functions.draws import DEFAULT_SEED
from tamis.operators.batches import as_matrix, with_computed_columns
from tamis.operators.clustering.kmeans import fit_micro_clusters
from tamis.operators.clustering.points import Points
from tamis.operators.geometry import squared_distances

N_LANDMARKS = 512

# The effective number of neighbours per landmark and per row, and the maximum per row.
_LANDMARK_PERPLEXITY = 20.0
_ROW_PERPLEXITY = 3.0
_N_ANCHORS = 8

# (steps, exaggeration, momentum) of the two phases of gradient descent.
_OPTIMISATION_SCHEDULE = ((100, 8.0, 0.5), (250, 1.0, 0.8))
_PLACEMENT_STEPS = 5


def _compute_affinities(sq_distances: np.ndarray, perplexity: float) -> np.ndarray:
    """Compute row-normalised Gaussian affinities, tuning each bandwidth to match the perplexity."""
    relative_distances = sq_distances - sq_distances.min(axis=1, keepdims=True)
    relative_distances /= np.maximum(
        relative_distances.mean(axis=1, keepdims=True), 1e-300
    )
    log_precision = np.zeros((len(sq_distances), 1))
    for step_size in 8 / 2.0 ** np.arange(10):
        exponent = relative_distances * np.exp(log_precision)
        affinities = np.exp(-exponent)
        row_sums = affinities.sum(axis=1, keepdims=True)
        affinities /= row_sums
        entropy = np.log(row_sums) + np.sum(
            affinities * exponent, axis=1, keepdims=True
        )
        log_precision += np.where(entropy > np.log(perplexity), step_size, -step_size)
    return affinities


def _fit_tsne(landmarks: np.ndarray) -> np.ndarray:
    """Run exact t-SNE, initialised from the first two principal components."""
    n_landmarks = len(landmarks)
    if n_landmarks < 3:
        return np.eye(n_landmarks, 2)
    off_diagonal = ~np.eye(n_landmarks, dtype=bool)
    sq_distances = squared_distances(landmarks, landmarks)[off_diagonal].reshape(
        n_landmarks, n_landmarks - 1
    )
    affinities = np.zeros((n_landmarks, n_landmarks), dtype=np.float32)
    affinities[off_diagonal] = _compute_affinities(
        sq_distances, min(_LANDMARK_PERPLEXITY, n_landmarks / 3)
    ).ravel()
    affinities = (affinities + affinities.T) / (2 * n_landmarks)

    components = np.linalg.svd(landmarks - landmarks.mean(axis=0))[0][:, :2]
    embedding = (1e-2 * components).astype(np.float32)
    velocity = np.zeros_like(embedding)
    for steps, exaggeration, momentum in _OPTIMISATION_SCHEDULE:
        for _ in range(steps):
            kernel = off_diagonal / (1 + squared_distances(embedding, embedding))
            force = (exaggeration * affinities - kernel / kernel.sum()) * kernel
            gradient = force.sum(axis=1, keepdims=True) * embedding - force @ embedding
            velocity = momentum * velocity - n_landmarks / exaggeration * gradient
            embedding += velocity
    return embedding.astype(np.float64)


def _embed_rows(
    rows: np.ndarray, landmarks: np.ndarray, embedding: np.ndarray
) -> np.ndarray:
    """Embed rows among their nearest landmarks, ignoring missing coordinates in the distances."""
    is_finite = np.isfinite(rows)
    n_anchors = min(_N_ANCHORS, len(landmarks))
    # Omit the row's own squared norm: only differences between its distances matter.
    sq_distances = (
        is_finite @ landmarks.T**2 - 2 * np.where(is_finite, rows, 0) @ landmarks.T
    )
    nearest = np.argpartition(sq_distances, n_anchors - 1, axis=1)[:, :n_anchors]
    affinities = _compute_affinities(
        np.take_along_axis(sq_distances, nearest, axis=1), _ROW_PERPLEXITY
    )
    anchors = embedding[nearest]
    position = embedding[sq_distances.argmin(axis=1)]
    for _ in range(_PLACEMENT_STEPS):
        weights = affinities / (1 + np.sum((anchors - position[:, None]) ** 2, axis=2))
        position = np.einsum("ij,ijk->ik", weights, anchors) / weights.sum(
            axis=1, keepdims=True
        )
    return position


def with_map_position(
    df: DataFrame,
    points: Points,
    n_landmarks: int = N_LANDMARKS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``map_x`` and ``map_y`` from an embedding of ``points``; ``df`` must have their axes.

    Only proximity in the embedding is meaningful. If there are no points, all rows get the origin.
    """
    if not points.n:
        return df.withColumns({"map_x": lit(0.0), "map_y": lit(0.0)})
    # Round the means: t-SNE amplifies floating-point errors, which depend on summation order.
    axes = points.axes
    means = fit_micro_clusters(points, n_landmarks, seed).means.round(6)
    embedding = _fit_tsne(means)

    def embed_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        return dict(
            zip(
                ("map_x", "map_y"),
                _embed_rows(as_matrix(batch, axes), means, embedding).T,
            )
        )

    return with_computed_columns(df, embed_batch, "map_x double, map_y double")
