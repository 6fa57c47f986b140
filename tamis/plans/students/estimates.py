"""Point estimates and uncertainty for means, rates, medians and trend lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_if, lit

from tamis.functions.aggregates import standard_deviation
from tamis.functions.draws import DEFAULT_SEED
from tamis.operators.inference.bootstrap import RESAMPLES, median_bca_intervals
from tamis.operators.inference.contrasts import Contrast
from tamis.operators.inference.correlation import (
    COLUMN_PAIR,
    correlation_tests,
    paired_values,
    fit_trend_lines,
)
from tamis.operators.inference.intervals import (
    CONFIDENCE,
    with_mean_interval,
    with_rate_intervals,
)
from tamis.operators.inference.resampling import (
    Statistic,
    TwoGroupStatistic,
    bootstrap_contrast,
)
from tamis.operators.lookup import summarise
from tamis.operators.reshape import FACTOR_LEVEL, explode_by_factor, with_overall_group
from tamis.plans.students.results import (
    COURSEWORK,
    EXAM,
    HOURS,
    NO,
    PROGRAMME,
    YES,
    parse_yes_no,
    load_students,
)

MARK_STATISTICS: Mapping[str, Statistic] = {
    "total": lambda students: students.sum(EXAM),
    "mean": lambda students: students.mean(EXAM),
    "sd": lambda students: students.sd(EXAM),
    "iqr": lambda students: students.quantile(EXAM, 0.75)
    - students.quantile(EXAM, 0.25),
    "correlation": lambda students: students.correlation(EXAM, HOURS),
}


def programme_confidence_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the mean exam mark and admission rate with 95% CIs, overall and per programme."""
    students = load_students(spark, source).withColumn("passed", parse_yes_no("admis"))
    groups = explode_by_factor(students, [PROGRAMME], EXAM, "passed")
    group_stats = summarise(
        with_overall_group(groups),
        FACTOR_LEVEL,
        n_marks=count(EXAM),
        mean=avg(EXAM),
        sd=standard_deviation(EXAM),
        n_decided=count("passed"),
        n_passed=count_if("passed"),
    )
    stats_with_ci = with_mean_interval(group_stats, "n_marks", "mean", "sd")
    return with_rate_intervals(stats_with_ci, "n_decided", "n_passed").select(
        *FACTOR_LEVEL,
        *("n_marks", "mean", "std_error", "mean_low", "mean_high"),
        *("n_decided", "rate", "wilson_low", "wilson_high", "wald_low", "wald_high"),
    )


def study_hours_bca_bootstrap(
    spark: SparkSession,
    source: str,
    resamples: int = RESAMPLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute 95% BCa bootstrap intervals for median study hours, overall and per programme."""
    groups = explode_by_factor(load_students(spark, source), [PROGRAMME], HOURS)
    return median_bca_intervals(groups, HOURS, FACTOR_LEVEL, resamples, seed=seed)


def caller_statistic_bootstrap(
    spark: SparkSession,
    source: str,
    statistics: Mapping[str, Statistic] = MARK_STATISTICS,
    comparisons: Mapping[str, TwoGroupStatistic] | None = None,
    column: str = "tutorat",
    groups: Sequence[str] = (YES, NO),
    resamples: int = RESAMPLES,
    confidence: float = CONFIDENCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute bootstrap intervals of user-defined statistics for two groups and their difference.

    ``statistics`` take one group and ``comparisons`` take both; see
    ``operators.inference.resampling``. Only students with non-null exam marks and study hours
    whose ``column`` value is one of the two ``groups`` are included.
    """
    students = load_students(spark, source).dropna(subset=[EXAM, HOURS])
    contrast = Contrast(column, column, *groups)
    return bootstrap_contrast(
        students, contrast, statistics, comparisons, resamples, confidence, seed
    ).select(
        *("statistic", "scope", "n", "estimate"),
        lit(resamples).alias("n_resamples"),
        *("ci_low", "ci_high"),
    )


def student_pair_trend_lines(spark: SparkSession, source: str) -> DataFrame:
    """Fit a trend line to each pair of measures within each programme and tutoring group."""
    students = load_students(spark, source).dropna(subset="tutorat")
    group_cols = [PROGRAMME, "tutorat"]
    points = paired_values(
        students, combinations([HOURS, COURSEWORK, EXAM], 2), group_cols
    )
    return fit_trend_lines(points, "x", "y", [*group_cols, *COLUMN_PAIR])


def study_hours_correlation_tests(spark: SparkSession, source: str) -> DataFrame:
    """Run Pearson, Spearman and Kendall correlation tests between study hours and exam mark."""
    return correlation_tests(load_students(spark, source), HOURS, EXAM)
