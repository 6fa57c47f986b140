"""Comparing means: t tests, analysis of variance and post-hoc comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from tamis.functions.aggregates import sum_or_zero
from tamis.functions.columns import ColumnOrName
from tamis.functions.distributions import (
    f_tail,
    studentised_range_quantile,
    studentised_range_tail,
    t_critical,
    t_two_sided,
)
from tamis.operators.descriptive import compute_moments
from tamis.operators.inference.contrasts import (
    CONTRAST_SIDE,
    Contrast,
    build_group_pairs,
    contrast_values,
    pivot_contrast_sides,
)
from tamis.operators.inference.intervals import CONFIDENCE
from tamis.operators.inference.multiplicity import (
    SIGNIFICANCE,
    adjust_p_values,
    significant,
)
from tamis.operators.lookup import join_lookup, summarise, with_group_statistics
from tamis.operators.quantiles import medians
from tamis.sources.checkpoints import checkpoint_summary


def with_welch_test(moments_df: DataFrame) -> DataFrame:
    """Add Welch's t test to rows holding two groups' moments; each group needs n >= 2."""
    stats_df = moments_df.selectExpr(
        "*",
        "try_divide(squares_a / n_a, n_a - 1) AS _var_a",
        "try_divide(squares_b / n_b, n_b - 1) AS _var_b",
        "mean_a - mean_b AS difference",
        "sqrt(_var_a + _var_b) AS welch_error",
        "try_divide(difference, welch_error) AS welch_t",
        """try_divide(pow(_var_a + _var_b, 2),
                      try_divide(_var_a * _var_a, n_a - 1) + try_divide(_var_b * _var_b, n_b - 1))
           AS welch_df""",
    )
    return stats_df.withColumn("welch_p", t_two_sided("welch_t", "welch_df"))


def two_sample_tests(
    df: DataFrame,
    value: ColumnOrName,
    contrasts: Sequence[Contrast],
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Compute Welch's test and interval, Student's test, Cohen's d and Levene's test per contrast.

    Levene's test is median-centred. If either group has fewer than two values, only the counts
    are populated.
    """
    values_df = contrast_values(df, value, contrasts)
    with_median_df = join_lookup(
        values_df, medians(values_df, "value", "median", CONTRAST_SIDE), CONTRAST_SIDE
    )
    deviations_df = compute_moments(
        with_median_df, expr("abs(value - median)"), CONTRAST_SIDE
    ).selectExpr(*CONTRAST_SIDE, "mean AS spread", "squares AS spread_squares")
    moments_df = compute_moments(values_df, "value", CONTRAST_SIDE).drop(
        "minimum", "maximum"
    )
    pivoted_df = pivot_contrast_sides(
        moments_df.join(deviations_df, list(CONTRAST_SIDE)), contrasts
    )
    tests_df = with_welch_test(pivoted_df).selectExpr(
        "*",
        "if(n_a > 1 AND n_b > 1, n_a + n_b - 2, NULL) AS _dof",
        "try_divide(double(n_a) * n_b, n_a + n_b) AS _size",
        "try_divide(difference, sqrt((squares_a + squares_b) / _dof)) AS cohen_d",
        "cohen_d * sqrt(_size) AS student_t",
        """try_divide(_size * pow(spread_a - spread_b, 2) * _dof,
                      spread_squares_a + spread_squares_b) AS levene_f""",
    )
    margin = t_critical("welch_df", confidence) * col("welch_error")
    return tests_df.withColumn("_margin", margin).select(
        "contrast",
        "n_a",
        "n_b",
        expr("if(_dof > 0, difference, NULL) AS difference"),
        "welch_t",
        "welch_df",
        "welch_p",
        expr("difference - _margin AS ci_low"),
        expr("difference + _margin AS ci_high"),
        "student_t",
        t_two_sided("student_t", "_dof").alias("student_p"),
        "cohen_d",
        "levene_f",
        f_tail("levene_f", lit(1), "_dof").alias("levene_p"),
    )


def paired_t_test(df: DataFrame, difference: ColumnOrName) -> DataFrame:
    """Return one row with the mean paired difference, its effect size and a t test against 0."""
    stats_df = compute_moments(df, difference).selectExpr(
        "n",
        "mean AS mean_gain",
        "try_divide(mean, sqrt(try_divide(squares, n - 1))) AS paired_d",
        "paired_d * sqrt(n) AS t_stat",
    )
    return stats_df.withColumn("t_p", t_two_sided("t_stat", col("n") - 1))


def one_way_anova(
    df: DataFrame,
    value: ColumnOrName,
    group: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute sums of squares, eta squared and the F test across groups for each ``by`` key.

    With a single group or distinct value, only the counts are populated. The F test also
    requires non-zero within-group variance.
    """
    return anova_of_groups(
        checkpoint_summary(compute_moments(df, value, [*by, group], weight)), by
    )


def anova_of_groups(moments_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``one_way_anova`` statistics from materialised per-group moments."""
    is_comparable = expr("count(*) > 1 AND min(minimum) < max(maximum)")
    sums_df = summarise(
        with_group_statistics(
            moments_df, by, _grand_mean=expr("sum(n * mean) / sum(n)")
        ),
        by,
        n=sum_or_zero("n"),
        n_groups=count("*").cast("int"),
        ss_between=when(is_comparable, expr("sum(n * pow(mean - _grand_mean, 2))")),
        ss_within=when(is_comparable, F.sum("squares")),
    )
    stats_df = sums_df.selectExpr(
        "*",
        "try_divide(ss_between, ss_between + ss_within) AS eta_squared",
        "try_divide(ss_between * (n - n_groups), ss_within * (n_groups - 1)) AS f_stat",
    )
    n, n_groups = col("n"), col("n_groups")
    return stats_df.withColumn("f_p", f_tail("f_stat", n_groups - 1, n - n_groups))


def welch_comparisons(df: DataFrame, value: ColumnOrName, group: str) -> DataFrame:
    """Run pairwise Welch's tests with three p-value corrections; ``significant`` uses Holm's."""
    tests_df = with_welch_test(
        build_group_pairs(compute_moments(df, value, [group]), group)
    ).select(
        f"{group}_a",
        f"{group}_b",
        "difference",
        col("welch_t").alias("t_stat"),
        col("welch_df").alias("dof"),
        col("welch_p").alias("p_value"),
    )
    return adjust_p_values(tests_df, "p_value").withColumn(
        "significant", significant("p_holm")
    )


def tukey_comparisons(
    df: DataFrame, value: ColumnOrName, group: str, alpha: float = SIGNIFICANCE
) -> DataFrame:
    """Run Tukey's HSD test on every pair of groups; ``difference`` is ``mean_b - mean_a``."""
    moments_df = checkpoint_summary(compute_moments(df, value, [group]))
    pooled_df = moments_df.selectExpr(
        "count(*) AS _groups",
        "if(sum(squares) > 0, sum(n) - count(*), NULL) AS _dof",
        "sum(squares) AS _squares",
    )
    differences_df = join_lookup(
        build_group_pairs(moments_df, group), pooled_df, []
    ).selectExpr(
        "*",
        "mean_b - mean_a AS difference",
        "sqrt(_squares / _dof / 2 * (1 / n_a + 1 / n_b)) AS _error",
        "try_divide(abs(difference), _error) AS q_stat",
    )
    tests_df = differences_df.withColumns(
        {
            "p_adjusted": studentised_range_tail("q_stat", "_groups", "_dof"),
            "_critical": studentised_range_quantile(lit(1 - alpha), "_groups", "_dof"),
        }
    )
    return tests_df.select(
        f"{group}_a",
        f"{group}_b",
        "n_a",
        "n_b",
        "difference",
        "q_stat",
        "p_adjusted",
        expr("difference - _critical * _error AS ci_low"),
        expr("difference + _critical * _error AS ci_high"),
        significant("p_adjusted", alpha).alias("significant"),
    )
