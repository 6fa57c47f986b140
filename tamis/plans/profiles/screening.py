"""Feature selection on a wide numeric table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from tamis.functions.aggregates import standard_deviation
from tamis.functions.draws import DEFAULT_SEED
from tamis.operators.features.selection import score_features
from tamis.operators.lookup import summarise
from tamis.operators.models.leakage import selection_accuracies
from tamis.sources.tables import read_table


def best_features_by_anova(
    spark: SparkSession, source: str, top_k: int = 20
) -> DataFrame:
    """Score each feature against the class label with ANOVA and select the best ``top_k``."""
    return score_features(
        read_table(spark, source, "embeddings"), "embedding", "label", top_k
    )


def selection_leakage_check(
    spark: SparkSession, source: str, top_k: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Measure how much leakage from feature selection before cross-validation inflates accuracy."""
    embeddings = read_table(spark, source, "embeddings")
    return summarise(
        selection_accuracies(
            embeddings, "vec_id", "embedding", "label", top_k, seed=seed
        ),
        ["protocol"],
        n=F.sum("n"),
        accuracy_mean=avg("accuracy"),
        accuracy_sd=standard_deviation("accuracy", ddof=0),
    )
