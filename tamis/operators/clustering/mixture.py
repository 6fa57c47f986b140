"""Gaussian mixtures with full covariances, fitted by expectation-maximisation.

Spark ML initialises from a few random rows and often ends in a poor local optimum. This
implementation initialises from a k-means clustering and runs every iteration on all rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tamis.operators.batches import (
    as_matrix,
    tree_reduce_batches,
    with_computed_columns,
)
from tamis.operators.clustering.kmeans import Clustering
from tamis.operators.clustering.points import Points
from tamis.operators.geometry import find_nearest_centres
from tamis.sources.tables import create_small_dataframe

_log = logging.getLogger(__name__)

# Added to every variance, so that a component on a single point keeps a finite density.
RIDGE = 1e-6

MAX_STEPS = 300
_LIKELIHOOD_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Mixture:
    """Weights, means and covariances, by descending weight, and whether the fit converged."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    converged: bool = False

    @classmethod
    def from_sums(
        cls, mass: np.ndarray, first: np.ndarray, second: np.ndarray
    ) -> Mixture:
        """Build the maximum-likelihood mixture from sufficient statistics (the M-step).

        The arguments are each component's sums of memberships, weighted points and outer products.
        """
        divisor = np.maximum(mass, 1e-300)[:, None]
        means = first / divisor
        scatter = second / divisor[:, None] - means[:, :, None] * means[:, None, :]
        order = np.argsort(-mass, kind="stable")
        covariances = scatter + RIDGE * np.eye(means.shape[1])
        return cls((mass / divisor.sum())[order], means[order], covariances[order])

    def posterior(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's membership probabilities and its log density under the mixture."""
        log_joint = np.full((len(self.weights), len(points)), -np.inf)
        for component in np.flatnonzero(self.weights):
            variances, eigenvectors = np.linalg.eigh(self.covariances[component])
            variances = np.maximum(variances, RIDGE)
            whitened = (points - self.means[component]) @ (
                eigenvectors / np.sqrt(variances)
            )
            log_scale = (
                np.log(self.weights[component])
                - np.log(2 * np.pi * variances).sum() / 2
            )
            log_joint[component] = (
                log_scale - np.einsum("ij,ij->i", whitened, whitened) / 2
            )
        max_log_joint = log_joint.max(axis=0)
        scaled_joint = np.exp(log_joint - max_log_joint)
        return (scaled_joint / scaled_joint.sum(axis=0)).T, max_log_joint + np.log(
            scaled_joint.sum(axis=0)
        )


def _compute_sufficient_statistics(
    points: np.ndarray, memberships: np.ndarray
) -> list[np.ndarray]:
    outer_products = np.array(
        [(points * weights[:, None]).T @ points for weights in memberships.T]
    )
    return [memberships.sum(axis=0), memberships.T @ points, outer_products]


def _expectation_step(mixture: Mixture, axes: list[str], batch: pa.RecordBatch) -> list:
    points = as_matrix(batch, axes)
    memberships, log_density = mixture.posterior(points)
    return [log_density.sum(), *_compute_sufficient_statistics(points, memberships)]


def fit_mixture(points: Points, start: Clustering, n_components: int) -> Mixture:
    """Fit a mixture to all rows. Components beyond the clusters in ``start`` keep a weight of 0."""
    axes = points.axes
    if not points.n:
        return Mixture.from_sums(
            *_compute_sufficient_statistics(
                np.empty((0, len(axes))), np.empty((0, n_components))
            )
        )

    def compute_initial_statistics(batch: pa.RecordBatch) -> list:
        x = as_matrix(batch, axes)
        return _compute_sufficient_statistics(
            x, np.eye(n_components)[find_nearest_centres(x, start.centres)]
        )

    mixture = Mixture.from_sums(
        *tree_reduce_batches(points.coordinates, compute_initial_statistics)
    )
    previous_log_likelihood = -np.inf
    for _ in range(MAX_STEPS):
        log_likelihood, *sums = tree_reduce_batches(
            points.coordinates, partial(_expectation_step, mixture, axes)
        )
        mixture = Mixture.from_sums(*sums)
        if log_likelihood - previous_log_likelihood < _LIKELIHOOD_TOLERANCE * points.n:
            return replace(mixture, converged=True)
        previous_log_likelihood = log_likelihood
    _log.warning("the mixture has not converged after %d steps", MAX_STEPS)
    return mixture


def with_memberships(points: Points, mixture: Mixture) -> DataFrame:
    """Return each row's key, ``memberships``, most likely ``component`` and ``log_density``."""
    axes = points.axes

    def score_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        memberships, log_density = mixture.posterior(as_matrix(batch, axes))
        component = memberships.argmax(axis=1).astype(np.int32)
        return {
            "memberships": memberships,
            "component": component,
            "log_density": log_density,
        }

    added_schema = "memberships array<double>, component int, log_density double"
    return with_computed_columns(
        points.rows.select(points.key, *axes), score_batch, added_schema
    ).drop(*axes)


def mixture_table(points: Points, mixture: Mixture) -> DataFrame:
    """Return the weight, mean and covariance matrix row for each component and variable."""
    components = enumerate(zip(mixture.weights, mixture.means, mixture.covariances))
    rows = [
        (component, weight, *entry)
        for component, (weight, means, covariance) in components
        for entry in zip(points.names, means, covariance.tolist())
    ]
    schema = "component int, weight double, variable string, mean double, covariances array<double>"
    components_df = create_small_dataframe(points.rows.sparkSession, rows, schema)
    return components_df.withColumn("converged", lit(mixture.converged))
