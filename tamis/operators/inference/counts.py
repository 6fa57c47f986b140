"""Tests of independence between categorical columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count_distinct,
    exp,
    expr,
    factorial,
    floor,
    greatest,
    least,
    lit,
    ln,
    log1p,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from tamis.functions.columns import total
from tamis.functions.distributions import chi2_tail
from tamis.functions.numeric import polynomial
from tamis.operators.lookup import join_lookup, summarise, with_group_statistics
from tamis.operators.reshape import expand_ranges
from tamis.sources.checkpoints import checkpoint_summary

# Minimum expected cell count for the chi-square approximation to be reliable.
MIN_EXPECTED = 5

# Stirling series coefficients for ln(x!) in odd powers of 1 / x, used when x! overflows a long.
_STIRLING_SERIES = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680)
_LARGEST_FACTORIAL = 20

# Relative tolerance for treating two contingency tables as equally likely.
_LIKELIHOOD_TOLERANCE = 1e-7


def _corrected_chi2(
    observed: Column, row_total: Column, col_total: Column, n: Column
) -> Column:
    """Compute the Yates-corrected chi-square statistic of a 2x2 table from any one cell.

    All four cells have the same absolute deviation from their expected counts.
    """
    row_total = row_total.cast("double")
    deviation = greatest(
        F.abs(observed - try_divide(row_total * col_total, n)) - 0.5, lit(0.0)
    )
    return try_divide(
        deviation * deviation * n**3,
        row_total * (n - row_total) * col_total * (n - col_total),
    )


def chi_square_tests(
    df: DataFrame,
    row_var: str,
    col_var: str,
    by: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Compute Pearson's chi-square test and Cramér's V for each ``by`` group.

    Yates's correction is applied at one degree of freedom. Empty cells are not materialised;
    they contribute the sum of their expected counts. If either variable has only one level, all
    statistics except ``n`` are null. ``weight`` names an optional frequency weight column.
    """
    observed, row_total, col_total, n = map(col, ("_cell", "_row", "_column", "n"))
    complete_rows = df.dropna(subset=[row_var, col_var])
    count = F.sum(weight) if weight else F.count("*")
    cells = checkpoint_summary(
        summarise(complete_rows, [*by, row_var, col_var], _cell=count)
    )
    col_margins = with_group_statistics(
        summarise(cells, [*by, col_var], _column=F.sum(observed)),
        by,
        n=F.sum(col_total),
        _columns=F.count("*"),
    )
    with_row_totals = with_group_statistics(cells, [*by, row_var], _row=F.sum(observed))
    expected = row_total / n * col_total
    empty_cell_products = n.cast("decimal(18)") * n - F.sum(
        row_total.cast("decimal(18)") * col_total
    )
    sums = summarise(
        join_lookup(with_row_totals, col_margins, [*by, col_var]),
        [*by, "n", "_columns"],
        _rows=count_distinct(row_var),
        _plain=F.sum((observed - expected) ** 2 / expected)
        + empty_cell_products.cast("double") / n,
        _corrected=F.max(_corrected_chi2(observed, row_total, col_total, n)),
        _least=F.min(row_total).cast("double") * F.min(col_total) / n,
    )
    statistics = sums.selectExpr(
        "*",
        "nullif(int((_rows - 1) * (_columns - 1)), 0) AS dof",
        "CASE WHEN dof = 1 THEN _corrected WHEN dof > 1 THEN _plain END AS chi2",
        "if(dof > 0, _least, NULL) AS min_expected",
    )
    return statistics.select(
        *by,
        "n",
        "dof",
        "chi2",
        chi2_tail("chi2", "dof").alias("p_value"),
        expr("sqrt(try_divide(chi2, n * (least(_rows, _columns) - 1))) AS cramers_v"),
        "min_expected",
        (col("min_expected") >= MIN_EXPECTED).alias("expected_ok"),
    )


def _log_hypergeometric_weight(
    top_left: Column, row_total: Column, col_total: Column, n: Column
) -> Column:
    """Return a 2x2 table's unnormalised log probability given its top-left count and margins.

    Each factorial is taken relative to its cell's expected count to avoid catastrophic cancellation.
    """

    def compute_log_term(x: Column, expected: Column) -> Column:
        deviation = x - expected
        exact = ln(factorial(x.cast("int"))) - x * ln(expected) + expected
        series = ln(2 * math.pi * x) / 2 + polynomial(x**-2, _STIRLING_SERIES) / x
        asymptotic = x * log1p(deviation / expected) - deviation + series
        offset = log1p(2 * math.pi * expected) / 2
        return offset - when(x <= _LARGEST_FACTORIAL, exact).otherwise(asymptotic)

    counts = array(
        top_left,
        row_total - top_left,
        col_total - top_left,
        n - row_total - col_total + top_left,
    )
    expected = array(
        *(
            a * b / n
            for a in (row_total, n - row_total)
            for b in (col_total, n - col_total)
        )
    )
    return aggregate(
        zip_with(counts, expected, compute_log_term), lit(0.0), lambda acc, x: acc + x
    )


def _fisher_p(margins: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute Fisher's exact p-value as a distributed sum of hypergeometric terms.

    This scales to arbitrarily large counts. By Bernstein's inequality, terms more than ``radius``
    from the mean underflow to 0, so they are skipped.
    """
    top_left, row_total, col_total, n = map(col, ("_corner", "_row", "_column", "_n"))
    mean = row_total * col_total / n
    radius = 500 + 39 * sqrt(mean * (n - row_total) * (n - col_total) / n / (n - 1))
    log_weight = _log_hypergeometric_weight(top_left, row_total, col_total, n)
    observed = margins.filter(
        (least(row_total, col_total) > 0) & (greatest(row_total, col_total) < n)
    ).select(*by, row_total, col_total, n, log_weight.alias("_observed"))
    tables = expand_ranges(
        observed,
        floor(greatest(mean - radius, row_total + col_total - n, lit(0))),
        ceil(least(mean + radius, row_total, col_total)),
        "_corner",
    ).withColumn("_weight", log_weight)
    is_as_extreme = col("_weight") <= col("_observed") + _LIKELIHOOD_TOLERANCE
    weight = exp("_weight")
    return summarise(
        tables, by, _fisher=F.sum(weight * is_as_extreme.cast("int")) / F.sum(weight)
    )


def two_by_two_tests(
    tables: DataFrame, count_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add the odds ratio, Fisher's two-sided exact test and the Yates-corrected chi-square test.

    ``count_cols`` names the four cell counts in row-major order; ``by`` identifies each table.
    """
    a, b, c, d = (col(name).cast("double") for name in count_cols)
    totals = {"_corner": a, "_row": a + b, "_column": a + c, "_n": total([a, b, c, d])}
    margins = checkpoint_summary(tables.withColumns(totals))
    results = join_lookup(margins, _fisher_p(margins, by), by).withColumn(
        "chi2", _corrected_chi2(*map(col, totals))
    )
    return results.select(
        *tables.columns,
        try_divide(a * d, b * c).alias("odds_ratio"),
        least("_fisher", lit(1.0)).alias("fisher_p"),
        "chi2",
        chi2_tail("chi2", lit(1)).alias("chi2_p"),
        sqrt(try_divide("chi2", "_n")).alias("cramers_v"),
    )
