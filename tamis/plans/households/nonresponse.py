"""Survey nonresponse: missing-data patterns, rates and sensitivity analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, zeroifnull

from tamis.functions.columns import constant_array, recode
from tamis.operators.descriptive import describe_frequencies
from tamis.operators.imputation.simple import with_group_median
from tamis.operators.profiling import missing_patterns, missing_rates
from tamis.operators.quantiles import frequency_table, quantile
from tamis.operators.reshape import FACTOR_LEVEL, explode_by_factor, with_overall_group
from tamis.plans.households.cleaning import EDUCATION, INCOME, load_households
from tamis.sources.checkpoints import checkpoint_summary

# Grouping keys for imputation: households in the same group are assumed to have similar incomes.
INCOME_IMPUTATION_KEYS = ("milieu", EDUCATION)


def household_missing_patterns(spark: SparkSession, source: str) -> DataFrame:
    """Count households for each combination of missing columns."""
    patterns = missing_patterns(load_households(spark, source))
    return patterns.withColumnsRenamed({"n": "n_households", "pct": "pct_households"})


def nonresponse_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compare income nonresponse rates across groups to check whether missingness is random."""
    factors = ["milieu", EDUCATION, "region", "acces_internet", "sexe_chef"]
    return missing_rates(load_households(spark, source), INCOME, factors)


def nonresponse_sensitivity(spark: SparkSession, source: str) -> DataFrame:
    """Compare income statistics after dropping non-respondents or imputing by three methods.

    Households are scanned once and aggregated to counts per imputation group and income value,
    including nulls.
    """
    counts = checkpoint_summary(
        load_households(spark, source).groupBy(*INCOME_IMPUTATION_KEYS, INCOME).count()
    )
    frequencies = frequency_table(counts, INCOME, weight="count")
    mean, median = frequencies.select(F.max("mean"), quantile(0.5)).first()
    fill_values = {
        "deletion": None,
        "mean": mean,
        "median": median,
        "group_median": col("peer_median"),
    }
    with_medians = with_group_median(
        counts, INCOME, INCOME_IMPUTATION_KEYS, "peer_median", "count"
    )

    group_keys = ["method", *FACTOR_LEVEL]
    long_df = with_overall_group(
        explode_by_factor(with_medians, ["milieu"], INCOME, "peer_median", "count")
    )
    by_method = long_df.withColumn(
        "method", explode(constant_array(fill_values, "string"))
    )
    income = coalesce(INCOME, recode("method", fill_values))
    stats = describe_frequencies(
        frequency_table(by_method, income, group_keys, "count"), group_keys
    )
    all_stats = by_method.select(group_keys).distinct().join(stats, group_keys, "left")
    return all_stats.select(
        *group_keys, zeroifnull("n").alias("n"), "mean", "median", "sd"
    )
