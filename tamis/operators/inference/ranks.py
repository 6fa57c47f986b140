"""Rank tests computed from value counts, so ties add no cost and raw rows are never sorted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sqrt, try_divide, when, zeroifnull

from tamis.functions.aggregates import sum_or_zero
from tamis.functions.columns import ColumnOrName, as_column
from tamis.functions.distributions import chi2_tail, normal_two_sided
from tamis.functions.numeric import clip
from tamis.operators.inference.contrasts import (
    Contrast,
    build_group_pairs,
    pivot_contrast_sides,
)
from tamis.operators.inference.multiplicity import adjust_p_values
from tamis.operators.lookup import join_lookup, summarise
from tamis.operators.ordering import running_totals
from tamis.operators.quantiles import count_values
from tamis.sources.checkpoints import checkpoint_summary


def joint_ranks(
    df: DataFrame,
    value: ColumnOrName,
    group: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return each value's count ``n`` per group and its average ``rank`` among ``n_total`` rows."""
    counts_df = count_values(df, value, [*by, group], weight)
    n = col("n")
    running_count = col("n_running")
    tie_window = Window.partitionBy(*by, "value")
    rank = (
        F.min(running_count - n + 1).over(tie_window)
        + F.max(running_count).over(tie_window)
    ) / 2
    return running_totals(counts_df, ["value"], {"n": n}, by).withColumn("rank", rank)


def rank_sums(
    df: DataFrame,
    value: ColumnOrName,
    group: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return each group's ``n``, centred rank sum (``excess``) and sum of squares (``squares``).

    Ranks are centred on the overall mean rank. Their sum of squares gives the tie-corrected
    variance that every rank test needs.
    """
    n = col("n")
    centred_rank = expr("rank - (n_total + 1) / 2")
    return summarise(
        joint_ranks(df, value, group, by, weight),
        [*by, group],
        n=F.sum(n),
        excess=F.sum(n * centred_rank),
        squares=F.sum(n * centred_rank * centred_rank),
    )


def mann_whitney(values_df: DataFrame, contrasts: Sequence[Contrast]) -> DataFrame:
    """Run a two-sided, continuity-corrected Mann-Whitney U test on ``contrast_values`` output."""
    pivoted_df = pivot_contrast_sides(
        rank_sums(values_df, "value", "side", ["contrast"]), contrasts
    )
    n_pairs = expr("double(n_a) * n_b")
    n = expr("double(n_a + n_b)")
    centred_u = col("excess_a")
    variance = try_divide(n_pairs * expr("squares_a + squares_b"), n * (n - 1))
    stats_df = pivoted_df.select(
        "contrast",
        "n_a",
        "n_b",
        (zeroifnull(centred_u) + n_pairs / 2).alias("u"),
        try_divide(F.abs(centred_u) - 0.5, sqrt(variance)).alias("z"),
    )
    return stats_df.withColumn("p_value", normal_two_sided(clip("z", lower=0.0)))


def kruskal_wallis(
    df: DataFrame,
    value: ColumnOrName,
    group: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the Kruskal-Wallis ``h_stat`` and ``h_p`` for each ``by`` key.

    Both are null if there is only one group or one distinct value.
    """
    h_stat = expr("try_divide((sum(n) - 1) * sum(excess * excess / n), sum(squares))")
    dof = count("*") - 1
    rank_sums_df = rank_sums(df, value, group, by, weight)
    tests_df = summarise(rank_sums_df, by, h_stat=when(dof > 0, h_stat), _dof=dof)
    return tests_df.select(*by, "h_stat", chi2_tail("h_stat", "_dof").alias("h_p"))


def dunn_comparisons(df: DataFrame, value: ColumnOrName, group: str) -> DataFrame:
    """Run Dunn's test on every pair of groups using pooled ranks, with Holm's correction."""
    rank_sums_df = checkpoint_summary(rank_sums(df, value, group))
    pooled_df = rank_sums_df.selectExpr(
        "(sum(n) + 1) / 2 AS _middle",
        "try_divide(sum(squares), sum(n) - 1) AS _variance",
    )
    mean_rank_diff = expr("excess_a / n_a - excess_b / n_b")
    variance = col("_variance")
    stats_df = join_lookup(
        build_group_pairs(rank_sums_df, group), pooled_df, []
    ).select(
        f"{group}_a",
        f"{group}_b",
        "n_a",
        "n_b",
        expr("_middle + excess_a / n_a AS mean_rank_a"),
        expr("_middle + excess_b / n_b AS mean_rank_b"),
        try_divide(mean_rank_diff, sqrt(variance * expr("1 / n_a + 1 / n_b"))).alias(
            "z"
        ),
    )
    tests_df = stats_df.withColumn("p_value", normal_two_sided("z"))
    return adjust_p_values(tests_df, "p_value").drop("p_bonferroni", "p_bh")


def signed_rank_test(df: DataFrame, difference: ColumnOrName) -> DataFrame:
    """Run the Wilcoxon signed-rank test on paired differences and return one row.

    Zero differences are dropped and no continuity correction is applied.
    """
    difference = as_column(difference)
    n = col("n")
    rank = col("rank")
    is_positive = col("_rose")
    signed_df = df.filter(difference != 0).withColumn("_rose", difference > 0)
    w_plus, w_minus = (
        sum_or_zero(when(condition, n * rank))
        for condition in (is_positive, ~is_positive)
    )
    stats_df = summarise(
        joint_ranks(signed_df, F.abs(difference), "_rose"),
        n_nonzero=sum_or_zero(n),
        w_plus=w_plus,
        w_minus=w_minus,
        z=(w_plus - w_minus) / sqrt(F.sum(n * rank * rank)),
    )
    return stats_df.withColumn("w_p", normal_two_sided("z"))
