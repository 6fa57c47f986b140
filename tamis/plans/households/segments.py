"""K-means segmentation of households by living conditions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, ln

from tamis.functions.aggregates import share_where
from tamis.functions.columns import alias_columns
from tamis.functions.draws import DEFAULT_SEED
from tamis.operators.clustering.kmeans import KMeansSpec, Segments, fit_kmeans
from tamis.operators.clustering.points import standardise_points
from tamis.operators.clustering.selection import evaluate_cluster_counts
from tamis.operators.imputation.simple import fill_nulls, fit_medians
from tamis.operators.lookup import summarise
from tamis.operators.quantiles import column_medians
from tamis.plans.households.cleaning import (
    AGE,
    INCOME,
    KEY,
    SERVICE_COLUMNS,
    SIZE,
    SPENDING,
    URBAN,
    YES,
    load_households,
)
from tamis.sources.checkpoints import materialise
from tamis.sources.tables import Output

_PROFILE_COLUMNS = (INCOME, SIZE, "acces_electricite", "acces_internet", "milieu")


def _profile_segments(assignments: DataFrame) -> DataFrame:
    shares = summarise(
        assignments,
        ["segment"],
        n_households=count("*"),
        share_electricity=share_where(F.col("acces_electricite") == YES),
        share_internet=share_where(F.col("acces_internet") == YES),
        share_urban=share_where(F.col("milieu") == URBAN),
    )
    medians = column_medians(assignments, [INCOME, SIZE], ["segment"])
    return shares.join(
        medians.toDF("segment", "median_income", "median_size"), "segment", "left"
    )


def household_segmentation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    k_values: Sequence[int] = (2, 3, 4, 5, 6),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster households on income, spending, size, age and services, selecting k by silhouette."""
    households = load_households(spark, source)
    numeric_cols = {
        "income": ln(INCOME),
        "spending": ln(SPENDING),
        "size": F.col(SIZE),
        "age": F.col(AGE),
    }
    medians = fit_medians(
        households.select(*alias_columns(numeric_cols)), list(numeric_cols)
    )
    features = {
        name: fill_nulls(col, medians[name] or 0.0)
        for name, col in numeric_cols.items()
    }
    features |= {
        name: F.col(name).eqNullSafe(YES).cast("double") for name in SERVICE_COLUMNS
    }
    points = standardise_points(households, KEY, features, keep=_PROFILE_COLUMNS)

    n_distinct = points.count_distinct(max(k_values))
    evaluation = evaluate_cluster_counts(
        points, [k for k in k_values if k <= n_distinct], seed
    )
    model, silhouette = evaluation.best or (
        fit_kmeans(points, [KMeansSpec(1)])[0],
        None,
    )
    assignments = materialise(Segments(points, model).rows)
    model_cols = {"k": lit(model.k), "silhouette": lit(silhouette).cast("double")}

    store = Output(spark, output)
    store.publish("household_segment_counts", evaluation.table)
    store.publish("household_segment_portraits", _profile_segments(assignments))
    return store.publish(
        "household_segmentation",
        assignments.select(KEY, "segment", *alias_columns(model_cols)),
    )
