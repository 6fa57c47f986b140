"""L2-regularised logistic regression and its preprocessing as one Spark ML estimator and model.

A grid search needs a model per fold and penalty. Newton's method fits them all together in about
six scans, whereas fitting them one by one with a quasi-Newton method takes hundreds. It also
converges to full precision, so scores are reproducible across refits.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit

from tamis.operators.batches import tree_reduce_batches, spread
from tamis.operators.features.design import DesignLayout
from tamis.operators.features.preparation import Preparation, Recipe, fit_preprocessor
from tamis.sources.tables import Output, create_small_dataframe

DECISION_THRESHOLD = 0.5

_MAX_PASSES = 50
_STEP_TOLERANCE = 1e-4

_STORED_SCHEMA = "preparation string, coefficients array<double>"

_log = logging.getLogger(__name__)


class _NewtonSearch:
    """Newton solver for ``c * sum(log loss) + ||w||^2 / 2``, with an unpenalised intercept."""

    def __init__(self, c: float, width: int):
        self.c = c
        self.weights = self.accepted = np.zeros(width)
        self.lowest = np.inf
        self.done = False

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take a Newton step, or backtrack by halving the last step if the objective increased."""
        objective = self.c * loss + (self.weights[1:] @ self.weights[1:]) / 2
        if objective > self.lowest * (1 + 1e-9):
            self.weights = (self.weights + self.accepted) / 2
            return
        self.accepted, self.lowest = self.weights, objective
        penalty_mask = np.arange(len(self.weights)) > 0
        objective_grad = self.c * gradient + penalty_mask * self.weights
        step = np.linalg.solve(
            self.c * hessian + np.diag(penalty_mask + 1e-12), objective_grad
        )
        self.weights = self.weights - step
        self.done = (
            np.abs(step).max() < _STEP_TOLERANCE
            or step @ objective_grad < 1e-8 * self.c
        )


def _compute_derivatives(
    packed_df: DataFrame,
    layouts: Mapping[int, DesignLayout],
    weights: Mapping[tuple[int, float], np.ndarray],
) -> dict:
    """Compute the loss, gradient and Hessian for every (held-out fold, c) pair in one scan."""

    def compute_partial_sums(batch: pa.RecordBatch) -> dict:
        sums = {}
        for fold in {fold for fold, _ in weights}:
            train_batch = batch.filter(batch.column("fold").to_numpy() != fold)
            x = layouts[fold].matrix(train_batch)
            y = train_batch.column("label").to_numpy()
            for key in (key for key in weights if key[0] == fold):
                margin = x @ weights[key]
                softplus = np.maximum(margin, 0) + np.log1p(np.exp(-np.abs(margin)))
                p = np.exp(margin - softplus)
                scaled = x * np.sqrt(p * (1 - p))[:, None]
                sums[key] = [
                    (softplus - y * margin).sum(),
                    (p - y) @ x,
                    scaled.T @ scaled,
                ]
        return sums

    return tree_reduce_batches(packed_df, compute_partial_sums) or {}


def pack_folds(
    df: DataFrame, preprocessors: Mapping[int, Preparation]
) -> tuple[DataFrame, dict[int, DesignLayout]]:
    """Materialise ``fold``, ``label`` and a separate set of feature columns per preprocessor."""
    columns, layouts = [], {}
    for fold, preprocessor in preprocessors.items():
        features, layouts[fold] = preprocessor.design.pack(f"_x{fold}")
        columns += features
    return spread(df.select("fold", "label", *columns), df.count()), layouts


def fit_coefficients(
    packed_df: DataFrame, layouts: Mapping[int, DesignLayout], c_values: Sequence[float]
) -> dict[tuple[int, float], np.ndarray]:
    """Fit coefficients for every (held-out fold, c) pair, training on the remaining folds."""
    solvers = {
        (fold, c): _NewtonSearch(c, layout.width)
        for fold, layout in layouts.items()
        for c in c_values
    }
    for _ in range(_MAX_PASSES):
        pending = {
            key: solver.weights for key, solver in solvers.items() if not solver.done
        }
        derivatives_by_key = (
            _compute_derivatives(packed_df, layouts, pending) if pending else {}
        )
        if not derivatives_by_key:
            break
        for key, derivatives in derivatives_by_key.items():
            solvers[key].advance(*derivatives)
    else:
        _log.warning("logistic regression stopped after %d passes", _MAX_PASSES)
    return {key: solver.weights for key, solver in solvers.items()}


class LogisticModel(Model):
    """A model that adds ``probability`` of label 1 and ``predicted`` to raw batch or stream rows."""

    def __init__(self, preprocessor: Preparation, coefficients: Sequence[float]):
        super().__init__()
        self.preparation = preprocessor
        self.coefficients = list(map(float, coefficients))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probability = 1 / (1 + exp(-self.preparation.design.predict(self.coefficients)))
        predicted = (col("probability") > DECISION_THRESHOLD).cast("int")
        return dataset.withColumn("probability", probability).withColumn(
            "predicted", predicted
        )

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return each feature's coefficient in ascending order, excluding the intercept."""
        _, *features = zip(self.preparation.design.names, self.coefficients)
        features.sort(key=lambda feature: feature[1])
        return create_small_dataframe(
            spark, features, "feature string, coefficient double"
        )

    def save(self, output: Output, name: str) -> None:
        """Save the preprocessor and coefficients as a single-row table."""
        row = self.preparation.to_json(), self.coefficients
        output.publish(
            name, create_small_dataframe(output.spark, [row], _STORED_SCHEMA)
        )

    @classmethod
    def load(cls, output: Output, name: str) -> LogisticModel:
        """Load the model saved under ``name``."""
        row = (
            output.spark.read.schema(_STORED_SCHEMA).parquet(output.path(name)).first()
        )
        return cls(Preparation.from_json(row.preparation), row.coefficients)


class LogisticPipeline(Estimator):
    """An estimator that fits a preprocessor and a logistic regression on the same rows.

    The target is the 0/1 column ``label``, and the objective is ``c * sum(log loss) + ||w||^2 / 2``.
    """

    def __init__(self, spec: Recipe, c: float = 1.0):
        super().__init__()
        self.recipe, self.c = spec, c

    def _fit(self, dataset: DataFrame) -> LogisticModel:
        preprocessor = fit_preprocessor(dataset, self.recipe)
        # Assign all rows to fold 0 and hold out the empty fold 1 to train on the full dataset.
        packed_df, layouts = pack_folds(
            dataset.withColumn("fold", lit(0)), {1: preprocessor}
        )
        (coefficients,) = fit_coefficients(packed_df, layouts, [self.c]).values()
        return LogisticModel(preprocessor, coefficients)
