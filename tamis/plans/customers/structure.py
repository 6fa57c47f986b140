"""Customer cluster structure: Ward hierarchy, Gaussian mixture, DBSCAN and a 2D embedding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tamis.functions.columns import alias_columns
from tamis.functions.draws import DEFAULT_SEED
from tamis.operators.clustering.density import density_clusters
from tamis.operators.clustering.kmeans import KMeansSpec, find_segments, fit_kmeans
from tamis.operators.clustering.layout import N_LANDMARKS, with_map_position
from tamis.operators.clustering.mixture import (
    fit_mixture,
    mixture_table,
    with_memberships,
)
from tamis.operators.clustering.ward import N_LEAVES, fit_ward
from tamis.operators.lookup import join_lookup
from tamis.operators.models.metrics import adjusted_rand
from tamis.operators.reshape import contingency_table
from tamis.plans.customers.segments import N_SEGMENTS
from tamis.plans.customers.usage import KEY, LABEL, is_usable, load_usage_points
from tamis.sources.checkpoints import checkpoint_summary
from tamis.sources.tables import Output, read_table

CLUSTER_COUNTS = (2, 3, 4, 5, 6, 7, 8)


def customer_ward_hierarchy(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    counts: Sequence[int] = CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
    leaves: int = N_LEAVES,
) -> DataFrame:
    """Build a Ward hierarchy over all customers and cut it into nested segments.

    The tree is exact above its ``leaves``, which are micro-clusters fitted to all customers. The
    merges needed to plot a dendrogram are written to ``customer_ward_merges``.
    """
    hierarchy = fit_ward(load_usage_points(spark, source), leaves, seed)
    store = Output(spark, output)
    store.publish("customer_ward_merges", hierarchy.merges)
    return store.publish("customer_ward_hierarchy", hierarchy.cuts(counts))


def ward_label_agreement(
    spark: SparkSession,
    source: str,
    counts: Sequence[int] = CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
    leaves: int = N_LEAVES,
    segments: int = N_SEGMENTS,
) -> DataFrame:
    """Compare each cut of the Ward hierarchy with the manual labels, using k-means as a baseline.

    Each cut gets a contingency table and an adjusted Rand index. The cut into ``segments`` clusters
    also reports the index of the k-means segmentation. Neither model uses the labels for fitting.
    """
    points = load_usage_points(spark, source, keep=[LABEL])
    cuts_df = fit_ward(points, leaves, seed, keep=[LABEL]).cuts(counts)
    crosstab_df = checkpoint_summary(
        contingency_table(cuts_df, LABEL, "segment", ["k"]).select(
            "k", LABEL, "segment", "n"
        )
    )
    ward_ari_df = join_lookup(
        crosstab_df, adjusted_rand(crosstab_df, LABEL, "segment", ["k"]), ["k"]
    )
    kmeans_crosstab_df = contingency_table(
        find_segments(points, segments, seed).rows, LABEL, "segment"
    )
    kmeans_ari_df = adjusted_rand(kmeans_crosstab_df, LABEL, "segment").toDF(
        "kmeans_adjusted_rand"
    )
    return join_lookup(ward_ari_df, kmeans_ari_df.withColumn("k", lit(segments)), ["k"])


def customer_gaussian_mixture(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    components: int = N_SEGMENTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a Gaussian mixture to the usage features and compute customer membership probabilities.

    The weights, means and covariances are written to ``customer_mixture_components``.
    """
    points = load_usage_points(spark, source)
    store = Output(spark, output)
    (kmeans_init,) = fit_kmeans(points, [KMeansSpec(components, seed)])
    mixture = fit_mixture(points, kmeans_init, components)
    store.publish("customer_mixture_components", mixture_table(points, mixture))
    return store.publish("customer_gaussian_mixture", with_memberships(points, mixture))


def customer_density_clusters(
    spark: SparkSession,
    source: str,
    radius: float | None = None,
    min_points: int | None = None,
) -> DataFrame:
    """Find arbitrarily shaped customer clusters and noise points with DBSCAN.

    If neither parameter is given, both are tuned to label 0.5% to 30% of customers as noise.
    """
    return density_clusters(load_usage_points(spark, source), radius, min_points)


def customer_neighbour_map(
    spark: SparkSession,
    source: str,
    segments: int = N_SEGMENTS,
    seed: int = DEFAULT_SEED,
    landmarks: int = N_LANDMARKS,
) -> DataFrame:
    """Embed all customers in two dimensions, keeping similar customers close together.

    Each row includes its k-means segment for colouring plots. Customers that fail ``is_usable``
    have a null segment and are positioned using their available features. ``landmarks`` is the
    number of micro-clusters, fitted to all customers, on which the embedding is built.
    """
    points = load_usage_points(spark, source)
    assigned_df = find_segments(points, segments, seed).rows.select(
        KEY, "segment", *points.axes
    )
    unusable_df = read_table(spark, source, "clients_mobile").filter(~is_usable())
    customers_df = assigned_df.unionByName(
        unusable_df.select(KEY, *alias_columns(points.scaling)),
        allowMissingColumns=True,
    )
    return with_map_position(customers_df, points, landmarks, seed).drop(*points.axes)
