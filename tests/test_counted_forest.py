"""Test histogram-based random forests against Spark ML random forests."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col, expr

from tamis.functions.draws import standard_normal, uniform
from tamis.operators.models import forest
from tamis.sources import checkpoints


@pytest.fixture
def rows(spark):
    features = {
        "a": standard_normal("id", 1),
        "b": expr("double(id % 2)"),
        "c": expr("id % 3D"),
    }
    label = uniform("id", 2) < expr("1 / (1 + exp(1 - 2 * a - 2 * b))")
    return (
        spark.range(12_000).withColumns(features).withColumn("label", label.cast("int"))
    )


def fit(df, **overrides):
    features = array("a", "b", "c")
    settings = forest.ForestSettings(trees=60, **overrides)
    return forest.fit_forest(df, "id", col("label"), 2, features, settings)


def predict_probabilities(model, df) -> np.ndarray:
    return np.array(
        [row.probabilities[1] for row in model.score(df).orderBy("id").collect()]
    )


def test_large_input_uses_histogram_forest_and_matches_spark_ml(rows, monkeypatch):
    expected = predict_probabilities(fit(rows), rows)
    monkeypatch.setattr(checkpoints, "SMALL_ROWS", 1000)
    model = fit(rows)
    assert isinstance(model, forest.HistogramForest) and len(model.trees) == 60
    actual = predict_probabilities(model, rows)
    assert np.abs(actual - expected).mean() < 0.02
    assert np.array_equal(actual, predict_probabilities(fit(rows.repartition(3)), rows))


def test_respects_min_leaf_rows(rows, monkeypatch):
    monkeypatch.setattr(checkpoints, "SMALL_ROWS", 1000)
    assert len(set(predict_probabilities(fit(rows, min_leaf_rows=7000), rows))) == 1


def test_falls_back_to_spark_ml_when_histogram_is_too_large_for_one_task(
    rows, monkeypatch
):
    monkeypatch.setattr(checkpoints, "SMALL_ROWS", 1000)
    monkeypatch.setattr(forest, "MAX_COUNTS", 10)
    assert isinstance(fit(rows, depth=1), forest.Forest)
