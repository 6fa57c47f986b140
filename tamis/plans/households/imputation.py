"""Imputation of missing survey values, and a benchmark of the imputation methods."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    isnull,
    lit,
    ln,
    when,
    zeroifnull,
)

from tamis.functions.aggregates import standard_deviation
from tamis.functions.columns import alias_columns, stack
from tamis.functions.draws import DEFAULT_SEED, uniform
from tamis.operators.duplicates import count_non_null_columns
from tamis.operators.features.design import fit_design
from tamis.operators.imputation.neighbours import NEIGHBOURS, with_knn_estimates
from tamis.operators.imputation.regression import (
    chained_predictions,
    multiple_imputations,
    pool_means,
)
from tamis.operators.imputation.simple import (
    fill_nulls,
    fit_mean,
    fit_medians,
    fit_mode,
    with_group_median,
)
from tamis.operators.lookup import join_lookup, summarise
from tamis.operators.models.least_squares import fit_least_squares_by
from tamis.operators.models.metrics import mean_absolute_error, root_mean_squared_error
from tamis.operators.quantiles import frequency_table, medians, quantile
from tamis.plans.households.cleaning import (
    AGE,
    EDUCATION,
    INCOME,
    KEY,
    SIZE,
    SPENDING,
    load_households,
)
from tamis.plans.households.nonresponse import INCOME_IMPUTATION_KEYS
from tamis.sources.tables import Output

INCOME_FACTORS = ("milieu", EDUCATION, "acces_internet")

# SQL expressions for the probability of masking an income: constant, or higher in urban areas.
MISSINGNESS_SCENARIOS = {"mcar": "0.20", "mar": "if(milieu = 'Urbain', 0.35, 0.10)"}

_METHODS = ("mean", "median", "group_median", "knn", "chained")


def household_simple_impute(spark: SparkSession, source: str) -> DataFrame:
    """Impute nulls with the group median, median, mean or mode, and add missing indicators."""
    households = load_households(spark, source)
    fill_values = {
        INCOME: col("peer_median"),
        SIZE: lit(fit_medians(households, [SIZE])[SIZE]).cast("double"),
        AGE: fit_mean(households, AGE),
        EDUCATION: fit_mode(households, EDUCATION),
    }
    flags = zip(
        fill_values,
        ("income_missing", "size_missing", "age_missing", "education_missing"),
    )
    return with_group_median(
        households, INCOME, INCOME_IMPUTATION_KEYS, "peer_median"
    ).select(
        KEY,
        *(fill_nulls(name, value).alias(name) for name, value in fill_values.items()),
        *(isnull(name).alias(flag) for name, flag in flags),
    )


def _estimate_incomes_by_knn(
    households: DataFrame,
    income_col: str,
    neighbours: int = NEIGHBOURS,
    pool: str | None = None,
) -> DataFrame:
    """Return households with null income, each with its neighbours' geometric mean income."""
    features = [ln(SPENDING), col(SIZE)]
    estimates = with_knn_estimates(
        households, KEY, ln(income_col), features, neighbours, pool
    )
    return estimates.withColumn("estimate", exp("estimate"))


def income_knn_impute(
    spark: SparkSession, source: str, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Impute missing incomes from the k nearest complete households by spending and size."""
    estimates = _estimate_incomes_by_knn(
        load_households(spark, source), INCOME, neighbours
    )
    return estimates.select(
        KEY, col("estimate").alias("imputed_income"), "n_neighbours"
    )


def household_chained_impute(
    spark: SparkSession, source: str, iterations: int = 10
) -> DataFrame:
    """Jointly impute missing income, spending and size using chained regressions."""
    households = load_households(spark, source)
    variables = {SIZE: col(SIZE), SPENDING: ln(SPENDING), INCOME: ln(INCOME)}
    predictions = chained_predictions(households, variables, INCOME_FACTORS, iterations)
    return households.select(
        KEY,
        coalesce(INCOME, exp(predictions[INCOME])).alias("income"),
        coalesce(SPENDING, exp(predictions[SPENDING])).alias("spending"),
        coalesce(SIZE, predictions[SIZE]).alias("household_size"),
        (len(variables) - count_non_null_columns(list(variables))).alias("n_imputed"),
    )


def income_multiple_imputation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    imputations: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate mean log income, pooling multiple imputations to capture imputation uncertainty.

    The imputed income columns are written to ``completed_incomes``.
    """
    store = Output(spark, output)
    households = load_households(spark, source)
    design = fit_design(households, {}, INCOME_FACTORS)
    draws = multiple_imputations(households, KEY, ln(INCOME), design, imputations, seed)
    columns = {
        f"income_{i}": coalesce(INCOME, exp(x)) for i, x in enumerate(draws, start=1)
    }
    df = households.select(
        KEY, isnull(INCOME).alias("was_missing"), *alias_columns(columns)
    )
    imputed_df = store.publish("completed_incomes", df)
    pooled_df = pool_means(
        imputed_df, [ln(name) for name in columns], col("was_missing")
    )
    return store.publish("income_multiple_imputation", pooled_df)


def _impute_masked_incomes(df: DataFrame) -> DataFrame:
    """Return rows where ``seen`` is null, with each method's estimate from the observed rows."""
    scenario_keys = ["scenario_no"]
    group_keys = ["scenario_no", *INCOME_IMPUTATION_KEYS]
    frequencies = frequency_table(df, "seen", scenario_keys)
    stats = summarise(
        frequencies, scenario_keys, by_mean=F.max("mean"), by_median=quantile(0.5)
    )
    group_medians = medians(
        df.dropna(subset=group_keys), "seen", "by_group_median", group_keys
    )
    design = fit_design(df, {SPENDING: ln(SPENDING), SIZE: col(SIZE)}, INCOME_FACTORS)
    models = fit_least_squares_by(df, ln("seen"), design, col("scenario_no"))
    coefficients = {
        scenario_no: model.coefficients for scenario_no, model in models.items()
    }
    predicted_log = design.predict_by(col("scenario_no"), coefficients)
    masked_df = _estimate_incomes_by_knn(df, "seen", pool="scenario_no").withColumns(
        {"by_knn": col("estimate"), "by_chained": exp(predicted_log)}
    )
    return join_lookup(
        join_lookup(masked_df, stats, scenario_keys), group_medians, group_keys
    )


def compare_imputations(benchmark: DataFrame) -> DataFrame:
    """Compute post-imputation income mean and SD, plus MAE and RMSE, per scenario and method."""
    actual = col("true_income")
    is_masked = col("hidden")
    estimate = col("estimate")
    methods = {name: col(f"by_{name}") for name in _METHODS} | {
        "deletion": None,
        "truth": actual,
    }
    imputed_income = when(is_masked, estimate).otherwise(actual)
    return summarise(
        benchmark.select("*", stack(list(methods.items()), "method", "estimate")),
        ["scenario", "method"],
        n=count(imputed_income),
        mean=avg(imputed_income),
        sd=standard_deviation(imputed_income),
        mae_hidden=mean_absolute_error(actual, when(is_masked, estimate)),
        rmse_hidden=root_mean_squared_error(actual, when(is_masked, estimate)),
    )


def imputation_benchmark(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    scenarios: Mapping[str, Column | str] = MISSINGNESS_SCENARIOS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Mask known incomes and compare five imputation methods against the true values.

    ``scenarios`` maps each scenario name to a per-household masking probability. Metrics per
    scenario and method are written to ``imputation_comparison``.
    """
    masks = []
    for scenario_no, (name, probability) in enumerate(scenarios.items()):
        probability = expr(probability) if isinstance(probability, str) else probability
        masks.append(
            (scenario_no, name, uniform(KEY, (seed, name)) < zeroifnull(probability))
        )
    complete_df = load_households(spark, source).dropna(subset=[INCOME, SPENDING, SIZE])
    is_observed = ~col("hidden")
    income = col(INCOME)
    df = complete_df.select(
        "*", stack(masks, "scenario_no", "scenario", "hidden")
    ).withColumns({"true_income": income, "seen": when(is_observed, income)})
    results = _impute_masked_incomes(df).unionByName(
        df.filter(is_observed), allowMissingColumns=True
    )
    columns = [
        "scenario",
        KEY,
        "true_income",
        "hidden",
        *(f"by_{name}" for name in _METHODS),
    ]
    store = Output(spark, output)
    benchmark = store.publish("imputation_benchmark", results.select(columns))
    store.publish("imputation_comparison", compare_imputations(benchmark))
    return benchmark
