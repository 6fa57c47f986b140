"""Admission prediction from features available before the exam."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from tamis.functions.aggregates import standard_deviation
from tamis.functions.draws import DEFAULT_SEED
from tamis.operators.features.preparation import Recipe
from tamis.operators.lookup import summarise
from tamis.operators.models.cross_validation import CrossValidation
from tamis.operators.models.forest import ForestSettings
from tamis.operators.models.metrics import (
    binary_classification_metrics,
    classification_report,
)
from tamis.operators.reshape import union_tables
from tamis.operators.sampling import FOLDS, TEST_SHARE, stratified_split
from tamis.plans.students.results import (
    COURSEWORK,
    HOURS,
    KEY,
    NO,
    PROGRAMME,
    YES,
    parse_yes_no,
    load_students,
)
from tamis.sources.checkpoints import checkpoint_summary
from tamis.sources.tables import Output, create_small_dataframe

# The exam mark determines admission, so it must be excluded to avoid target leakage.
ADMISSION_FEATURE_SPEC = Recipe(
    plain=(HOURS, COURSEWORK), nominal=("tutorat", PROGRAMME, "sexe")
)

_METRICS = ["accuracy", "f1", "roc_auc"]


def student_stratified_split(
    spark: SparkSession,
    source: str,
    test_share: float = TEST_SHARE,
    folds: int = FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split students into a test set and training folds, stratified by admission outcome."""
    labelled = load_students(spark, source).filter(col("admis").isin(YES, NO))
    return stratified_split(
        labelled.select(KEY, "admis"), KEY, ["admis"], test_share, folds, seed
    )


def admission_score_metrics(
    spark: SparkSession,
    source: str,
    score: str = COURSEWORK,
    label: str = "admis",
    threshold: float = 10,
) -> DataFrame:
    """Evaluate a score as a predictor of a yes/no label: confusion matrix, F1 and exact ROC AUC."""
    students = load_students(spark, source)
    metrics = binary_classification_metrics(
        students, parse_yes_no(label), score, decide=lambda mark: mark >= threshold
    )
    return classification_report(metrics, YES, NO)


def admission_model_comparison(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trees: int = ForestSettings.trees,
    depth: int = ForestSettings.depth,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cross-validate baseline, logistic regression and random forest models.

    The logistic regression is also evaluated once on the 25% held-out test set. Its confusion
    matrix and per-class metrics are written to ``admission_test_report``.
    """
    feature_cols = [*ADMISSION_FEATURE_SPEC.plain, *ADMISSION_FEATURE_SPEC.nominal]
    label = parse_yes_no("admis").cast("int").alias("label")
    students = load_students(spark, source).select(KEY, label, *feature_cols).dropna()
    validation = CrossValidation(
        students, KEY, ADMISSION_FEATURE_SPEC, seed, test_share=TEST_SHARE
    )
    model_predictions = {
        "baseline": validation.baseline(),
        "logistic": validation.logistic().scores.drop("c"),
        "forest": validation.forest(ForestSettings(trees, depth=depth, seed=seed)),
    }
    predictions = union_tables(model_predictions, "model")
    is_admitted = col("label") == 1
    fold_metrics = checkpoint_summary(
        binary_classification_metrics(
            predictions, is_admitted, "probability", ["model", "fold"]
        )
    )

    is_test = col("fold") == validation.test_fold
    value = col("value")
    metric_summary = summarise(
        fold_metrics.unpivot(["model", "fold"], _METRICS, "metric", "value"),
        ["model", "metric"],
        cv_mean=avg(when(~is_test, value)),
        cv_sd=standard_deviation(when(~is_test, value), ddof=0),
        test_score=F.max(when(is_test, value)),
    )
    grid_rows = product(model_predictions, _METRICS, [validation.rows.count()])
    metric_grid = create_small_dataframe(
        spark, grid_rows, "model string, metric string, n bigint"
    )
    store = Output(spark, output)
    store.publish(
        "admission_test_report",
        classification_report(fold_metrics.filter(is_test), YES, NO),
    )
    comparison = metric_grid.join(metric_summary, ["model", "metric"], "left")
    return store.publish("admission_model_comparison", comparison)
