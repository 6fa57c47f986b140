"""Hypothesis tests for differences in marks and admission by tutoring, sex or programme."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, rint

from tamis.operators.inference.contrasts import Contrast, contrast_values
from tamis.operators.inference.counts import two_by_two_tests
from tamis.operators.inference.means import (
    one_way_anova,
    paired_t_test,
    tukey_comparisons,
    two_sample_tests,
    welch_comparisons,
)
from tamis.operators.inference.normality import shapiro_wilk
from tamis.operators.inference.ranks import (
    kruskal_wallis,
    mann_whitney,
    signed_rank_test,
)
from tamis.operators.lookup import join_lookup, summarise
from tamis.operators.reshape import FACTOR_LEVEL, explode_by_factor, with_overall_group
from tamis.plans.households.cleaning import INCOME, load_households
from tamis.plans.households.inequality import AREA_CONTRAST
from tamis.plans.students.results import (
    COURSEWORK,
    EXAM,
    NO,
    PROGRAMME,
    YES,
    parse_yes_no,
    load_students,
)


def exam_normality_test(spark: SparkSession, source: str) -> DataFrame:
    """Run the Shapiro-Wilk normality test on exam marks within each tutoring group."""
    return shapiro_wilk(
        load_students(spark, source).dropna(subset="tutorat"), EXAM, ["tutorat"]
    )


def two_group_mean_tests(spark: SparkSession, source: str) -> DataFrame:
    """Compare mean exam marks by tutoring and by sex, with effect size and equal-variance check."""
    contrasts = [
        Contrast("tutorat", "tutorat", YES, NO),
        Contrast("sexe", "sexe", "F", "M"),
    ]
    results = two_sample_tests(load_students(spark, source), EXAM, contrasts)
    return results.withColumnRenamed("contrast", "factor")


def two_group_rank_tests(spark: SparkSession, source: str) -> DataFrame:
    """Compare marks by tutoring, and incomes by area, without assuming normality (Mann-Whitney)."""
    tutoring_contrast = Contrast("mark_by_tutoring", "tutorat", YES, NO)
    marks = contrast_values(load_students(spark, source), EXAM, [tutoring_contrast])
    incomes = contrast_values(load_households(spark, source), INCOME, [AREA_CONTRAST])
    results = mann_whitney(marks.union(incomes), [tutoring_contrast, AREA_CONTRAST])
    return results.withColumnRenamed("contrast", "comparison")


def paired_mark_tests(spark: SparkSession, source: str) -> DataFrame:
    """Compare exam and coursework marks with a paired t-test and a Wilcoxon signed-rank test."""
    students = load_students(spark, source)
    # Round so that floating-point error does not break ties between equal differences.
    mark_diff = rint((col(EXAM) - col(COURSEWORK)) * 1e6) / 1e6
    return join_lookup(
        paired_t_test(students, mark_diff), signed_rank_test(students, mark_diff), []
    )


def programme_anova_kruskal(spark: SparkSession, source: str) -> DataFrame:
    """Test whether exam marks differ between programmes using ANOVA and Kruskal-Wallis."""
    students = load_students(spark, source)
    kruskal_result = kruskal_wallis(students, EXAM, PROGRAMME)
    return join_lookup(one_way_anova(students, EXAM, PROGRAMME), kruskal_result, [])


def programme_tukey_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Compare mean exam marks for every pair of programmes using Tukey's HSD test."""
    return tukey_comparisons(load_students(spark, source), EXAM, PROGRAMME)


def programme_welch_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Run Welch's t-test on every pair of programmes, with three multiple-testing corrections."""
    return welch_comparisons(load_students(spark, source), EXAM, PROGRAMME)


def tutoring_admission_tests(spark: SparkSession, source: str) -> DataFrame:
    """Run Fisher and chi-square tests of admission by tutoring, overall and per programme."""
    students = load_students(spark, source).withColumns(
        {"tutored": parse_yes_no("tutorat"), "passed": parse_yes_no("admis")}
    )
    groups = explode_by_factor(students, [PROGRAMME], "tutored", "passed").dropna()
    tutored = col("tutored")
    passed = col("passed")
    cell_counts = {
        "tutored_passed": count_if(tutored & passed),
        "tutored_failed": count_if(tutored & ~passed),
        "other_passed": count_if(~tutored & passed),
        "other_failed": count_if(~tutored & ~passed),
    }
    contingency_tables = summarise(
        with_overall_group(groups), FACTOR_LEVEL, **cell_counts
    )
    return two_by_two_tests(contingency_tables, list(cell_counts), FACTOR_LEVEL)
