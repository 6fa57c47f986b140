"""K-means usage segmentation: choice of k, segment assignment, profiling and stability."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tamis.functions.draws import DEFAULT_SEED, uniform
from tamis.functions.numeric import percent
from tamis.operators.clustering.kmeans import (
    KMeansSpec,
    compare_clusterings,
    find_segments,
    fit_kmeans,
)
from tamis.operators.clustering.points import ALL_ROWS_COLUMN
from tamis.operators.clustering.selection import evaluate_cluster_counts
from tamis.operators.lookup import join_lookup, summarise
from tamis.operators.models.metrics import adjusted_rand
from tamis.operators.quantiles import column_medians
from tamis.operators.reshape import contingency_table
from tamis.plans.customers.usage import (
    KEY,
    LABEL,
    USAGE_COLUMNS,
    is_usable,
    load_usage_points,
)
from tamis.sources.checkpoints import checkpoint_summary
from tamis.sources.tables import Output, read_table, create_small_dataframe

N_SEGMENTS = 4


def customer_segmentation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    segments: int = N_SEGMENTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign customers to usage segments with k-means, and also write the segment means."""
    segmentation = find_segments(load_usage_points(spark, source), segments, seed)
    assigned_df = segmentation.rows.select(
        KEY, lit(True).alias("usable"), "segment", "distance"
    )
    flagged_df = read_table(spark, source, "clients_mobile").select(
        KEY, is_usable().alias("usable")
    )
    customers_df = assigned_df.unionByName(
        flagged_df.filter("NOT usable"), allowMissingColumns=True
    )
    store = Output(spark, output)
    store.publish("customer_segment_means", segmentation.means)
    return store.publish("customer_segmentation", customers_df)


def segment_count_selection(
    spark: SparkSession,
    source: str,
    counts: Sequence[int] = (2, 3, 4, 5, 6, 7, 8),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Choose the number of segments from the elbow curve and the mean silhouette score."""
    points = load_usage_points(spark, source)
    n_distinct = points.count_distinct(max(counts) + 1)
    return evaluate_cluster_counts(
        points, [k for k in counts if k < n_distinct], seed
    ).table


def segment_portraits(
    spark: SparkSession,
    source: str,
    segments: int = N_SEGMENTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Profile each segment by size and median usage, so that it can be named and targeted."""
    points = load_usage_points(spark, source, keep=USAGE_COLUMNS)
    segmentation = find_segments(points, segments, seed)
    sizes_df = segmentation.means.select("segment", "n").distinct()
    shares_df = sizes_df.withColumn("pct_customers", percent("n", lit(points.n)))
    return shares_df.join(
        column_medians(segmentation.rows, USAGE_COLUMNS, ["segment"]), "segment"
    )


def segment_label_agreement(
    spark: SparkSession,
    source: str,
    segments: int = N_SEGMENTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare segments with the manual labels using a contingency table and adjusted Rand index."""
    segmentation = find_segments(
        load_usage_points(spark, source, keep=[LABEL]), segments, seed
    )
    crosstab_df = checkpoint_summary(
        contingency_table(segmentation.rows, LABEL, "segment")
    )
    counts_df = crosstab_df.selectExpr(
        LABEL, "segment", "n", "n_row AS n_label", "n_column AS n_segment"
    )
    return join_lookup(counts_df, adjusted_rand(crosstab_df, LABEL, "segment"), [])


def segment_stability(
    spark: SparkSession,
    source: str,
    segments: int = N_SEGMENTS,
    seed: int = DEFAULT_SEED,
    repeats: int = 3,
    subsample_share: float = 0.8,
) -> DataFrame:
    """Measure segment stability across seeds and subsamples with the adjusted Rand index."""
    run_numbers = range(1, repeats + 1)
    subsample_masks = {
        f"_draw_{run_no}": uniform(KEY, (seed, "subsample", run_no)) < subsample_share
        for run_no in run_numbers
    }
    runs = [("seed", run_no, ALL_ROWS_COLUMN) for run_no in run_numbers]
    runs += [
        ("subsample", run_no, subset)
        for run_no, subset in zip(run_numbers, subsample_masks)
    ]
    points = load_usage_points(spark, source, subsets=subsample_masks)
    specs = [
        KMeansSpec(segments, seed + 1 + idx, subset)
        for idx, (*_, subset) in enumerate(runs)
    ]
    base_model, *variant_models = fit_kmeans(
        points, [KMeansSpec(segments, seed), *specs]
    )

    # With fewer distinct points than segments, pad the centroids by repeating them.
    rows = []
    for idx, ((variation, run_no, _), model) in enumerate(zip(runs, variant_models)):
        centroids = np.resize(model.means, segments * len(USAGE_COLUMNS)).tolist()
        rows.append(
            (idx, variation, run_no, points.n, int(model.sizes.sum()), centroids)
        )
    schema = """other int, variation string, run_no int, n bigint, n_fitted bigint,
                centres array<double>"""
    crosstab_df = checkpoint_summary(
        compare_clusterings(points, base_model, variant_models)
    )
    return (
        create_small_dataframe(spark, rows, schema)
        .join(
            summarise(crosstab_df, ["other"], inertia=F.sum("squares")), "other", "left"
        )
        .join(
            adjusted_rand(crosstab_df, "base_cluster", "cluster", ["other"]),
            "other",
            "left",
        )
        .fillna({"inertia": 0.0, "adjusted_rand": 1.0})
        .drop("other")
    )
