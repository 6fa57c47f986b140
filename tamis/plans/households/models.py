"""Income and mobile-money usage models, evaluated on held-out households."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, expr, lit, ln, when

from tamis.functions.aggregates import standard_deviation
from tamis.functions.columns import recode
from tamis.functions.draws import DEFAULT_SEED
from tamis.operators.features.design import fit_design
from tamis.operators.features.preparation import Recipe
from tamis.operators.imputation.simple import fill_nulls, fit_medians
from tamis.operators.lookup import summarise, with_group_statistics
from tamis.operators.models.cross_validation import CrossValidation
from tamis.operators.models.least_squares import fit_least_squares
from tamis.operators.models.logistic import LogisticModel, LogisticPipeline
from tamis.operators.models.metrics import (
    accuracy_against_baseline,
    binary_classification_metrics,
    mean_absolute_error,
    r_squared,
)
from tamis.operators.sampling import stratified_split, with_train_test_subset
from tamis.plans.households.cleaning import (
    AGE,
    EDUCATION,
    EDUCATION_LEVELS,
    INCOME,
    KEY,
    NO,
    SIZE,
    SPENDING,
    YES,
    load_households,
)
from tamis.sources.checkpoints import materialise
from tamis.sources.tables import Output, create_small_dataframe

MOBILE_MONEY_PREPROCESSING = Recipe(
    skewed=(SIZE, AGE, INCOME, SPENDING),
    ordered={EDUCATION: EDUCATION_LEVELS},
    nominal=("region", "milieu", "sexe_chef", "acces_electricite", "acces_internet"),
)
MOBILE_MONEY_SCORER = "mobile_money_scorer"


def income_regression_holdout(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Regress log income on household features and evaluate on a 25% holdout set.

    Spending is excluded because it is a close proxy for the target.
    """
    factors = ["milieu", "region", EDUCATION, "acces_internet"]
    labelled_df = load_households(spark, source).dropna(subset=INCOME)
    features_df = labelled_df.select(KEY, INCOME, SIZE, AGE, *factors)
    df = materialise(stratified_split(features_df, KEY, seed=seed))
    train_df = df.filter("NOT is_test")
    medians = fit_medians(train_df, [SIZE, AGE])
    design = fit_design(
        train_df, {x: fill_nulls(x, medians[x] or 0.0) for x in medians}, factors
    )
    model = fit_least_squares(train_df, ln(INCOME), design)

    predicted_log = col("predicted_log")
    test_income = when(col("is_test"), col(INCOME))
    scored_df = with_group_statistics(
        df.withColumn(
            "predicted_log", design.predict(model.coefficients) if model else lit(0.0)
        ),
        test_r2=r_squared(ln(test_income), predicted_log),
        test_mae=mean_absolute_error(test_income, exp(predicted_log)),
    )
    return scored_df.select(
        KEY,
        ln(INCOME).alias("log_income"),
        "is_test",
        predicted_log,
        exp(predicted_log).alias("predicted_income"),
        "test_r2",
        "test_mae",
    )


def _load_labelled_households(spark: SparkSession, source: str) -> DataFrame:
    label = recode("utilise_mobile_money", {YES: 1, NO: 0})
    return (
        load_households(spark, source)
        .withColumn("label", label)
        .drop("utilise_mobile_money")
    )


def store_mobile_money_scorer(
    spark: SparkSession, source: str, output: Output, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit and save the model and its preprocessing; return households tagged with their split."""
    df = materialise(
        with_train_test_subset(
            _load_labelled_households(spark, source), KEY, "label", seed=seed
        )
    )
    model = LogisticPipeline(MOBILE_MONEY_PREPROCESSING).fit(
        df.filter("subset = 'train'")
    )
    model.save(output, MOBILE_MONEY_SCORER)
    return df


def mobile_money_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train, evaluate and save a mobile-money model without data leakage; score all households."""
    store = Output(spark, output)
    df = store_mobile_money_scorer(spark, source, store, seed)
    model = LogisticModel.load(store, MOBILE_MONEY_SCORER)
    scored_df = model.transform(df).select(
        KEY, "label", "subset", "probability", "predicted"
    )
    scores = store.publish("mobile_money_model", scored_df)
    store.publish(
        "mobile_money_accuracy", accuracy_against_baseline(scores, "label", "predicted")
    )
    store.publish("mobile_money_coefficients", model.coefficient_table(spark))
    return scores


def mobile_money_grid_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    c_values: Sequence[float] = (0.001, 0.01, 0.1, 1.0, 10.0),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune the mobile-money model's inverse regularisation strength C by cross-validated AUC.

    The best model, refitted on all labelled households, is saved as ``mobile_money_tuned``.
    """
    cv = CrossValidation(
        _load_labelled_households(spark, source).dropna(subset="label"),
        KEY,
        MOBILE_MONEY_PREPROCESSING,
        seed,
    )
    cv_result = cv.logistic(c_values)
    fold_metrics = binary_classification_metrics(
        cv_result.scores, col("label") == 1, "probability", ["c", "fold"]
    )
    auc, fold = col("roc_auc"), col("fold")
    grid_metrics = summarise(
        fold_metrics,
        ["c"],
        n=expr("sum(tp + fp + fn + tn)"),
        fold_aucs=array(*(F.max(when(fold == fold_no, auc)) for fold_no in cv.folds)),
        auc_mean=avg(auc),
        auc_sd=standard_deviation(auc, ddof=0),
    )
    results = sorted(grid_metrics.collect(), key=lambda row: row.c)
    best_c = (
        max(results, key=lambda row: row.auc_mean or 0).c if results else min(c_values)
    )
    store = Output(spark, output)
    cv_result.refitted[best_c].save(store, "mobile_money_tuned")
    df = create_small_dataframe(spark, results, grid_metrics.schema.toDDL())
    return store.publish(
        "mobile_money_grid_search", df.withColumn("chosen", col("c") == best_c)
    )
