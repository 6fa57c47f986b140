"""Reproducible random forest training on a feature array column, using all input rows.

Spark ML passes every row through every tree at every level. When many rows fall into the same
bins, a histogram-based forest is trained on their aggregated counts instead.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tamis.functions.draws import DEFAULT_SEED
from tamis.operators.lookup import summarise
from tamis.operators.models.counted_forest import HistogramForest, BinGrid
from tamis.sources.checkpoints import checkpoint, is_small, materialise

# Row limit for the counts table, which each histogram training task holds entirely in memory.
MAX_COUNTS = 200_000

# Target (min, max) rows per partition. Each partition sends split statistics for every node, so
# partitions should be large, and should get larger as the partition count grows.
_ROWS_PER_PARTITION = (4000, 500_000)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Spark ML supports a ``depth`` of up to 30, but each level adds training cost. Increase it
    while the validation score keeps improving.
    """

    trees: int = 300
    min_leaf_rows: int = 5
    depth: int = 6
    seed: int = DEFAULT_SEED


class _LightweightForestModel(RandomForestClassificationModel):
    """A model that skips PySpark's per-tree wrappers, which take longer to build than the trees."""

    trees = None


class _LightweightForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model: object) -> _LightweightForestModel:
        return _LightweightForestModel(java_model)


@dataclass(frozen=True)
class Forest:
    """A trained Spark ML random forest and its feature array column."""

    features: Column
    n_classes: int
    model: RandomForestClassificationModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``probabilities`` array indexed by class."""
        scored_df = self.model.transform(
            df.withColumn("_features", array_to_vector(self.features))
        )
        probabilities = F.slice(vector_to_array("_votes"), 1, self.n_classes)
        return scored_df.select(*df.columns, probabilities.alias("probabilities"))


def fit_forest(
    train_df: DataFrame,
    key: str,
    label: Column,
    n_classes: int,
    features: Column,
    settings: ForestSettings,
) -> Forest | HistogramForest | None:
    """Train a random forest on 0-based class labels. Return None if the input is empty."""
    n_rows = train_df.count()
    if not n_rows:
        return None
    if not is_small(n_rows):
        grid = BinGrid.fit(train_df, key, features, n_rows, settings.seed)
        binned_df = grid.with_cell(train_df, label.cast("bigint").alias("_label"))
        counts_df = materialise(summarise(binned_df, binned_df.columns, n=count("*")))
        if counts_df.count() <= min(MAX_COUNTS, n_rows / 2):
            return HistogramForest.fit(grid, counts_df, n_classes, settings)
    min_rows, max_rows = _ROWS_PER_PARTITION
    n_partitions = max(math.isqrt(n_rows // min_rows), math.ceil(n_rows / max_rows))
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(n_classes, 2)}}
    features_df = train_df.select(
        key,
        label.cast("double").alias("_label", metadata=label_metadata),
        array_to_vector(features).alias("_features"),
    )
    classifier = _LightweightForestClassifier(
        featuresCol="_features",
        labelCol="_label",
        probabilityCol="_votes",
        predictionCol="",
        rawPredictionCol="",
        numTrees=settings.trees,
        minInstancesPerNode=settings.min_leaf_rows,
        maxDepth=settings.depth,
        featureSubsetStrategy="sqrt",
        seed=settings.seed,
    )
    # Bootstrap samples depend on the data layout, so partition and sort by key for reproducibility.
    partitioned_df = checkpoint(
        features_df.repartition(n_partitions, key).sortWithinPartitions(key).drop(key)
    )
    # Copying drops the training summary, which references the session and is not serialisable.
    return Forest(features, n_classes, classifier.fit(partitioned_df).copy())
