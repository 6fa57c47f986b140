"""Income distribution: summary statistics, chart data and outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, log10

from tamis.functions.numeric import percent
from tamis.operators.charts import (
    box_statistics,
    density_curves,
    empirical_distribution,
    hexagonal_bins,
    histograms,
)
from tamis.operators.descriptive import describe
from tamis.operators.inference.correlation import correlation_matrix
from tamis.operators.outliers import FENCE_WIDTH, ROBUST_Z_LIMIT, flag_outliers
from tamis.operators.reshape import FACTOR_LEVEL, explode_by_factor
from tamis.plans.households.cleaning import (
    AGE,
    EDUCATION,
    INCOME,
    KEY,
    SIZE,
    SPENDING,
    load_households,
)


def load_incomes(spark: SparkSession, source: str, column: str = INCOME) -> DataFrame:
    """Load the household key and ``column`` (aliased as ``income``), dropping rows with nulls."""
    return (
        load_households(spark, source).select(KEY, col(column).alias("income")).dropna()
    )


def income_distribution_by_group(spark: SparkSession, source: str) -> DataFrame:
    """Compute descriptive statistics for income, overall and by household group."""
    long_df = explode_by_factor(
        load_households(spark, source), ["milieu", "region", EDUCATION], INCOME
    )
    return describe(long_df, INCOME, FACTOR_LEVEL, mad=True).select(
        *FACTOR_LEVEL,
        "n",
        "mean",
        "sd",
        percent("sd", "mean").alias("cv_pct"),
        "q1",
        "median",
        "q3",
        expr("q3 - q1 AS iqr"),
        "mad",
        "skewness",
        "excess_kurtosis",
    )


def income_histograms(
    spark: SparkSession, source: str, fixed_bins: int = 50
) -> DataFrame:
    """Compute income histogram counts and densities under three binning rules."""
    return histograms(load_households(spark, source), INCOME, fixed_bins)


def income_ecdf(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact empirical cumulative distribution function (ECDF) of income."""
    ecdf = empirical_distribution(load_households(spark, source), INCOME)
    return ecdf.withColumnRenamed("value", "income")


def income_density_curves(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the density and quartiles of log income per area, for violin plots."""
    curves = density_curves(load_households(spark, source), log10(INCOME), ["milieu"])
    return curves.withColumnRenamed("x", "log_income")


def income_box_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics for log income by education and area."""
    households = load_households(spark, source).dropna(subset=EDUCATION)
    return box_statistics(households, log10(INCOME), [EDUCATION, "milieu"])


def income_spending_hexbin(spark: SparkSession, source: str) -> DataFrame:
    """Compute hexbin counts of log income and log spending to avoid plotting every household."""
    bins = hexagonal_bins(
        load_households(spark, source), log10(INCOME), log10(SPENDING)
    )
    return bins.withColumnsRenamed({"x": "log_income", "y": "log_spending"})


def household_correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the Pearson and Spearman correlation matrices of the numeric survey columns."""
    return correlation_matrix(
        load_households(spark, source), [INCOME, SPENDING, SIZE, AGE]
    )


def income_outlier_flags(
    spark: SparkSession,
    source: str,
    column: str = INCOME,
    fence_width: float = FENCE_WIDTH,
    robust_z_limit: float = ROBUST_Z_LIMIT,
) -> DataFrame:
    """Flag income outliers by Tukey fences (raw and log scale) and robust z-score, and cap them."""
    return flag_outliers(
        load_incomes(spark, source, column), "income", fence_width, robust_z_limit
    )
