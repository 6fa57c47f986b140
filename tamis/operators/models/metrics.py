"""Evaluation metrics for classification, regression and clustering."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    grouping_id,
    isnotnull,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tamis.functions.aggregates import sum_or_zero, variance
from tamis.functions.columns import stack
from tamis.operators.lookup import summarise
from tamis.operators.models.logistic import DECISION_THRESHOLD
from tamis.operators.ordering import running_totals


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return zeroifnull(try_divide(numerator, denominator))


def binary_classification_metrics(
    df: DataFrame,
    is_positive: Column,
    score_col: str,
    by: Sequence[str] = (),
    decide: Callable[[Column], Column] = lambda score: score > DECISION_THRESHOLD,
) -> DataFrame:
    """Compute confusion matrix counts, ``accuracy``, ``f1`` and the exact ``roc_auc``.

    ``is_positive`` is the true label as a boolean, and ``decide`` maps a score to a predicted
    label. Tied scores receive half credit in the AUC.
    """
    valid_df = df.filter(is_positive.isNotNull() & isnotnull(score_col))
    counts_df = summarise(
        valid_df, [*by, score_col], yes=count_if(is_positive), no=count_if(~is_positive)
    )
    n_positive = col("yes")
    n_negative = col("no")
    predicted_positive = decide(col(score_col))
    totals_df = summarise(
        running_totals(counts_df, [score_col], {"no": n_negative}, by),
        by,
        tp=sum_or_zero(when(predicted_positive, n_positive)),
        fp=sum_or_zero(when(predicted_positive, n_negative)),
        fn=sum_or_zero(when(~predicted_positive, n_positive)),
        tn=sum_or_zero(when(~predicted_positive, n_negative)),
        roc_auc=expr(
            "try_divide(sum(yes * (no_running - no / 2)), double(sum(yes)) * sum(no))"
        ),
    )
    return totals_df.selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
        "zeroifnull(try_divide(2 * tp, 2 * tp + fp + fn)) AS f1",
    )


def classification_report(
    metrics_df: DataFrame, positive_name: str, negative_name: str
) -> DataFrame:
    """Expand one row of ``binary_classification_metrics`` into a one-vs-rest row per class."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    count_cols = ("true_positives", "false_positives", "false_negatives")
    class_tp, class_fp, class_fn = map(col, count_cols)
    classes = [(positive_name, tp, fp, fn), (negative_name, tn, fn, fp)]
    return metrics_df.select("*", stack(classes, "class_label", *count_cols)).select(
        "class_label",
        (class_tp + class_fn).alias("support"),
        *count_cols,
        _divide_or_zero(class_tp, class_tp + class_fp).alias("precision_score"),
        _divide_or_zero(class_tp, class_tp + class_fn).alias("recall_score"),
        _divide_or_zero(2 * class_tp, 2 * class_tp + class_fp + class_fn).alias(
            "f1_score"
        ),
        "accuracy",
        try_divide(greatest(tp + fn, tn + fp), tp + fp + fn + tn).alias(
            "baseline_accuracy"
        ),
        "roc_auc",
    )


def accuracy_against_baseline(
    scored_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row comparing model and baseline accuracy on the 'test' ``subset``.

    The baseline always predicts the majority class of the 'train' subset.
    """
    subset = col("subset")
    class_counts = summarise(
        scored_df.filter(isnotnull(label_col)),
        [label_col],
        trained=count_if(subset == "train"),
        tested=count_if(subset == "test"),
        correct=count_if((subset == "test") & (col(label_col) == col(prediction_col))),
    )
    baseline_correct = F.min(struct(-col("trained"), label_col, "tested"))["tested"]
    return summarise(
        class_counts,
        n_test=sum_or_zero("tested"),
        accuracy=try_divide(F.sum("correct"), F.sum("tested")),
        baseline_accuracy=try_divide(baseline_correct, F.sum("tested")),
    )


def r_squared(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for R-squared, which is null if ``actual`` is constant."""
    return 1 - try_divide(avg((actual - predicted) ** 2), variance(actual, ddof=0))


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the mean absolute error (MAE)."""
    return avg(F.abs(actual - predicted))


def root_mean_squared_error(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the root mean squared error (RMSE)."""
    return sqrt(avg((actual - predicted) ** 2))


def adjusted_rand(
    contingency_df: DataFrame, first_col: str, second_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Hubert-Arabie ``adjusted_rand`` index from counts ``n`` per non-null label pair."""
    grouping_sets = [
        [*by, first_col, second_col],
        [*by, first_col],
        [*by, second_col],
        list(by),
    ]
    pair_counts = contingency_df.groupingSets(
        grouping_sets, *by, first_col, second_col
    ).agg(grouping_id().alias("_set"), expr("sum(n) * (sum(n) - 1D) / 2 AS _pairs"))
    joint_pairs, first_pairs, second_pairs, total_pairs = (
        F.sum(when(col("_set") == i, col("_pairs"))) for i in range(len(grouping_sets))
    )
    expected_pairs = first_pairs * try_divide(second_pairs, total_pairs)
    ari = try_divide(
        joint_pairs - expected_pairs, (first_pairs + second_pairs) / 2 - expected_pairs
    )
    return summarise(pair_counts, by, adjusted_rand=coalesce(ari, lit(1.0)))
