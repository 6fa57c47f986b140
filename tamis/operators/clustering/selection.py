"""Choosing the number of clusters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tamis.functions.draws import DEFAULT_SEED
from tamis.operators.clustering.kmeans import (
    Clustering,
    KMeansSpec,
    fit_kmeans,
    build_summaries,
)
from tamis.operators.clustering.points import Points
from tamis.operators.clustering.silhouette import mean_silhouettes
from tamis.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class ClusterCountResults:
    """The k-means clusterings in ascending order of k, with their mean silhouette scores."""

    points: Points
    clusterings: Sequence[Clustering]
    silhouettes: Sequence[float]

    @property
    def best(self) -> tuple[Clustering, float] | None:
        """The clustering with the highest silhouette, and its score. Ties go to the smaller k."""
        return max(
            zip(self.clusterings, self.silhouettes),
            key=lambda pair: pair[1],
            default=None,
        )

    @property
    def table(self) -> DataFrame:
        """The elbow curve and silhouette scores, one row per k."""
        rows = [
            (
                clustering.k,
                self.points.n,
                clustering.inertia,
                silhouette,
                clustering is self.best[0],
            )
            for clustering, silhouette in zip(self.clusterings, self.silhouettes)
        ]
        schema = "k int, n bigint, inertia double, silhouette double, chosen boolean"
        return create_small_dataframe(self.points.rows.sparkSession, rows, schema)


def evaluate_cluster_counts(
    points: Points, k_values: Iterable[int], seed: int = DEFAULT_SEED
) -> ClusterCountResults:
    """Fit and score k-means on all rows for each k; no k may exceed the number of distinct points."""
    if not (specs := [KMeansSpec(k, seed) for k in sorted(k_values)]):
        return ClusterCountResults(points, [], [])
    summaries = build_summaries(points, specs)
    clusterings = fit_kmeans(points, specs, summaries=summaries)
    silhouettes = mean_silhouettes(points, clusterings, summaries[specs[0].draw])
    return ClusterCountResults(points, clusterings, silhouettes)
