"""Statistical comparisons of income and access to services across household groups."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, log10, try_divide

from tamis.functions.columns import stack
from tamis.functions.draws import DEFAULT_SEED
from tamis.operators.inference.associations import (
    screen_associations,
    stratified_mean_differences,
)
from tamis.operators.inference.bootstrap import RESAMPLES, median_difference_interval
from tamis.operators.inference.contrasts import Contrast
from tamis.operators.inference.counts import chi_square_tests
from tamis.operators.inference.multiplicity import adjust_p_values
from tamis.operators.inference.ranks import dunn_comparisons
from tamis.operators.inference.resampling import SampleAggregates, Statistic, bootstrap
from tamis.operators.profiling import level_frequencies
from tamis.operators.reshape import contingency_table
from tamis.plans.households.cleaning import (
    EDUCATION,
    INCOME,
    KEY,
    NO,
    RURAL,
    SPENDING,
    URBAN,
    YES,
    load_households,
)
from tamis.sources.tables import read_table, create_small_dataframe

HOUSEHOLD_FACTORS = ("region", "milieu", "sexe_chef", EDUCATION, "acces_electricite")
OUTCOMES = ("acces_internet", "utilise_mobile_money")
AREA_CONTRAST = Contrast("income_by_area", "milieu", URBAN, RURAL)


def category_frequencies(spark: SparkSession, source: str) -> DataFrame:
    """Compute value counts, shares and the mode for every raw categorical column."""
    return level_frequencies(
        read_table(spark, source, "menages"), [*HOUSEHOLD_FACTORS, *OUTCOMES]
    )


def education_internet_crosstab(spark: SparkSession, source: str) -> DataFrame:
    """Cross-tabulate education and internet access, stratified by area (a possible confounder)."""
    crosstab = contingency_table(
        load_households(spark, source), EDUCATION, "acces_internet", ["milieu"]
    )
    return crosstab.selectExpr(
        "milieu",
        EDUCATION,
        "acces_internet",
        "n",
        "n / n_row AS row_share",
        "n_row / n_table * n_column AS expected",
    )


def access_factor_tests(spark: SparkSession, source: str) -> DataFrame:
    """Run Holm-corrected chi-square tests of factors against internet access and mobile money."""
    pairs = [(i, *pair) for i, pair in enumerate(product(OUTCOMES, HOUSEHOLD_FACTORS))]
    long_df = load_households(spark, source).select(
        stack([(i, col(a), col(b)) for i, a, b in pairs], "test_no", "answer", "level")
    )
    pairs_df = create_small_dataframe(
        spark, pairs, "test_no int, outcome string, factor string"
    )
    results = chi_square_tests(long_df, "level", "answer", ["test_no"])
    all_results = (
        pairs_df.join(results, "test_no", "left").fillna(0, ["n"]).drop("test_no")
    )
    return adjust_p_values(all_results, "p_value").drop("p_bonferroni", "p_bh")


def regional_income_dunn_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Compare income between every pair of regions using Dunn's rank test."""
    return dunn_comparisons(load_households(spark, source), INCOME, "region")


def median_gap_bootstrap(
    spark: SparkSession,
    source: str,
    resamples: int = RESAMPLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the urban-rural difference in median income."""
    households = load_households(spark, source)
    return median_difference_interval(
        households, INCOME, AREA_CONTRAST, resamples, seed=seed
    ).select(
        col("n_a").alias("n_urban"),
        col("n_b").alias("n_rural"),
        col("gap").alias("median_gap"),
        lit(resamples).alias("n_resamples"),
        "ci_low",
        "ci_high",
    )


def spending_rate(households: SampleAggregates) -> Column:
    """Return total spending as a share of total income."""
    return try_divide(households.sum(SPENDING), households.sum(INCOME))


def spending_rate_bootstrap(
    spark: SparkSession,
    source: str,
    resamples: int = RESAMPLES,
    seed: int = DEFAULT_SEED,
    statistic: Statistic = spending_rate,
    name: str = "spending_rate",
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each area's ratio of total spending to total income.

    Pass ``statistic`` to bootstrap another metric over households with known income and spending.
    """
    households = load_households(spark, source).dropna(subset=[INCOME, SPENDING])
    intervals = bootstrap(
        households, {name: statistic}, ["milieu"], resamples, seed=seed
    )
    return intervals.drop("statistic").withColumnRenamed("estimate", name)


def survey_association_screen(
    spark: SparkSession, source: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Run a suitable association test on each pair of variables, correcting for multiple testing.

    Income and spending are log-transformed. By default, all columns except the ID are screened.
    """
    households = load_households(spark, source).drop(KEY)
    transformed_df = households.withColumns(
        {name: log10(name) for name in (INCOME, SPENDING)}
    )
    return screen_associations(transformed_df, columns or transformed_df.columns)


def internet_income_confounding(
    spark: SparkSession,
    source: str,
    measure: str = f"log10({INCOME})",
    column: str = "acces_internet",
    groups: Sequence[str] = (YES, NO),
    factors: Sequence[str] = ("milieu", EDUCATION, "region"),
) -> DataFrame:
    """Check for confounding by comparing income by internet access within each stratum.

    ``measure`` is a SQL expression whose mean is compared between the two ``groups`` of ``column``.
    """
    contrast = Contrast("confounding", column, *groups)
    differences = stratified_mean_differences(
        load_households(spark, source), expr(measure), contrast, factors
    )
    return differences.withColumnsRenamed({"n_a": "n_with", "n_b": "n_without"})
