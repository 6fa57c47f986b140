"""Cross-validation that refits both the preprocessing and the model for each fold."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, exp, expr, lit, when

from tamis.functions.columns import recode
from tamis.operators.features.preparation import Recipe, fit_fold_preprocessors
from tamis.operators.models.forest import ForestSettings, fit_forest
from tamis.operators.models.logistic import LogisticModel, fit_coefficients, pack_folds
from tamis.operators.sampling import FOLDS, stratified_split
from tamis.session import run_concurrently
from tamis.sources.checkpoints import materialise


class LogisticTrial(NamedTuple):
    """Scores and the model refitted on all folds, per inverse regularisation strength ``c``."""

    scores: DataFrame
    refitted: dict[float, LogisticModel]


class CrossValidation:
    """Stratified cross-validation that splits the data once so all models share the same folds.

    The input needs a unique key and a 0/1 ``label``. Each model produces out-of-fold predictions
    with columns ``fold``, ``label`` and ``probability``. A ``test_share`` fraction of the rows is
    held out as fold ``test_fold`` and is never used for training.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        spec: Recipe,
        seed: int,
        folds: int = FOLDS,
        test_share: float = 0.0,
    ):
        self.key = key
        self.folds = range(folds)
        self.test_fold = folds
        split_df = stratified_split(rows, key, ["label"], test_share, folds, seed)
        self.rows = materialise(
            split_df.drop("is_test").fillna({"fold": self.test_fold})
        )
        self.training = self.rows.filter(col("fold") != self.test_fold)
        self.preparations = fit_fold_preprocessors(
            self.training, spec, [*self.folds, self.test_fold]
        )

    def baseline(self) -> DataFrame:
        """For each fold, predict the majority class of the other training folds."""
        fold, label = col("fold"), col("label")
        positive_rates = self.training.select(
            *(avg(when(fold != i, label)) for i in self.folds)
        )
        majority = {
            i: float((rate or 0) > 0.5) for i, rate in enumerate(positive_rates.first())
        }
        return self.training.select(
            fold, label, recode(fold, majority).alias("probability")
        )

    def logistic(self, c_values: Sequence[float] = (1.0,)) -> LogisticTrial:
        """Cross-validate logistic regression for each ``c``; refitted models score the test set."""
        packed_df, layouts = pack_folds(self.rows, self.preparations)
        train_df = packed_df.filter(col("fold") != self.test_fold)
        coefficients = fit_coefficients(train_df, layouts, c_values)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for fold, layout in layouts.items():
                    held_out = batch.filter(batch.column("fold").to_numpy() == fold)
                    x = layout.matrix(held_out)
                    labels = held_out.select(["fold", "label"])
                    for c in c_values:
                        scored = labels.append_column(
                            "c", pa.array(np.full(len(x), float(c)))
                        )
                        yield scored.append_column(
                            "margin", pa.array(x @ coefficients[fold, c])
                        )

        margins_df = packed_df.mapInArrow(
            score_batches, "fold int, label int, c double, margin double"
        )
        scores_df = margins_df.withColumn(
            "probability", 1 / (1 + exp(-col("margin")))
        ).drop("margin")
        preprocessor = self.preparations[self.test_fold]
        refitted = {
            c: LogisticModel(preprocessor, coefficients[self.test_fold, c])
            for c in c_values
        }
        return LogisticTrial(scores_df, refitted)

    def forest(self, settings: ForestSettings) -> DataFrame:
        """Train one random forest per fold concurrently and return out-of-fold predictions."""
        fold, label = col("fold"), col("label")

        def score_fold(fold_id: int) -> DataFrame:
            features = self.preparations[fold_id].design.vector
            is_held_out = fold == fold_id
            validation_df = self.training.filter(is_held_out)
            train_df = self.training.filter(~is_held_out)
            forest = fit_forest(train_df, self.key, label, 2, features, settings)
            if forest is None:
                return validation_df.select(fold, label, lit(0.5).alias("probability"))
            # Materialise the scores to avoid sending every forest to each downstream task.
            probability = expr("probabilities[1] AS probability")
            return materialise(
                forest.score(validation_df).select(fold, label, probability)
            )

        fold_scores = run_concurrently(self.rows.sparkSession, score_fold, self.folds)
        return reduce(DataFrame.union, fold_scores)
