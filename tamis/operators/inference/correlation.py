"""Linear and rank correlation, and least-squares trend lines."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tamis.functions.aggregates import pearson_correlation, has_variation
from tamis.functions.columns import stack
from tamis.functions.distributions import normal_two_sided, t_two_sided
from tamis.functions.numeric import finite_or_null, is_finite
from tamis.operators.lookup import join_lookup, summarise
from tamis.operators.ordering import with_row_numbers, running_totals
from tamis.operators.quantiles import count_values
from tamis.sources.checkpoints import checkpoint_summary
from tamis.sources.tables import create_small_dataframe

COLUMN_PAIR = ("x_column", "y_column")


def paired_values(
    df: DataFrame, pairs: Iterable[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``x`` and ``y`` values per ``COLUMN_PAIR``, keeping rows where both are finite."""
    rows = [(x, y, col(x).cast("double"), col(y).cast("double")) for x, y in pairs]
    values = df.select(*by, stack(rows, *COLUMN_PAIR, "x", "y"))
    return values.filter(is_finite("x") & is_finite("y"))


def fit_trend_lines(
    points: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the least-squares line of ``y`` on ``x`` and their correlation. Expects no nulls."""
    slope = when(has_variation(y), try_divide(covar_pop(x, y), var_pop(x))).otherwise(
        0.0
    )
    slope = when(has_variation(x), slope)
    return summarise(
        points,
        by,
        n=count("*"),
        mean_x=avg(x),
        mean_y=avg(y),
        slope=slope,
        intercept=avg(y) - slope * avg(x),
        r=pearson_correlation(x, y),
    )


def _with_pairwise_ranks(df: DataFrame) -> DataFrame:
    """Add ``a_by_b`` for each column pair: the average rank of ``a`` where ``b`` is non-null."""
    names = df.columns
    long_df = df.select("*", posexplode(array(*names)).alias("_column", "_value"))
    count_exprs = {f"n_{name}": count(name) for name in names}
    counts = summarise(
        long_df.dropna(subset="_value"), ["_column", "_value"], **count_exprs
    )
    cumulative_counts = running_totals(
        counts, ["_value"], {n: n for n in count_exprs}, ["_column"]
    )
    ranks = [col(f"{n}_running") - (col(n) - 1) / 2 for n in count_exprs]
    for i, a in enumerate(names):
        rank_lookup = cumulative_counts.filter(col("_column") == i).select(
            "_value", *ranks
        )
        df = join_lookup(df, rank_lookup.toDF(a, *(f"{a}_by_{b}" for b in names)), [a])
    return df


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n``, ``pearson`` and ``spearman`` for every (``column_a``, ``column_b``) pair.

    Each pair uses all rows where both columns are finite, with ranks recomputed on those rows.
    """
    names = {f"v{i}": name for i, name in enumerate(columns)}
    values = df.select(*(finite_or_null(name).cast("double") for name in columns)).toDF(
        *names
    )
    pairs = list(enumerate(combinations_with_replacement(names, 2)))
    rows = [(i, *map(col, (a, b, f"{a}_by_{b}", f"{b}_by_{a}"))) for i, (a, b) in pairs]
    points = _with_pairwise_ranks(values).select(
        stack(rows, "pair", "x", "y", "rank_x", "rank_y")
    )
    upper_triangle = summarise(
        points.dropna(),
        ["pair"],
        n=count("*"),
        pearson=pearson_correlation("x", "y"),
        spearman=pearson_correlation("rank_x", "rank_y"),
    )
    entries = create_small_dataframe(
        df.sparkSession,
        sorted(
            {
                (i, names[x], names[y])
                for i, (a, b) in pairs
                for x, y in ((a, b), (b, a))
            }
        ),
        "pair int, column_a string, column_b string",
    )
    return entries.join(upper_triangle, "pair", "left").drop("pair").fillna(0, ["n"])


def _concordance(
    cells: DataFrame, levels: DataFrame, n_levels: int, axis: str
) -> DataFrame:
    """Count concordant minus discordant pairs (``surplus``) without enumerating the pairs.

    Any two distinct levels of ``axis`` first differ at exactly one bit of their dense ranks. For
    each bit, rows are grouped by the higher-order prefix, and running totals along the other
    axis count the preceding rows with the opposite bit value.
    """
    other_axis = "y" if axis == "x" else "x"
    dense_ranks = with_row_numbers(levels.toDF(axis), [axis]).select(
        axis, expr("position - 1 AS _dense")
    )
    bits = sequence(lit(0), lit((n_levels - 1).bit_length() - 1))
    cells_by_bit = (
        join_lookup(cells, dense_ranks, [axis])
        .withColumn("_bit", explode(bits))
        .selectExpr(
            "*",
            "shiftright(_dense, _bit + 1) AS _stem",
            "getbit(_dense, _bit) AS _upper",
        )
    )
    n = col("n")
    bit_value = col("_upper")
    prefix_cols = ["_bit", "_stem"]
    counts = summarise(
        cells_by_bit,
        [*prefix_cols, other_axis],
        high=F.sum(n * bit_value),
        low=F.sum(n * (1 - bit_value)),
    )
    return running_totals(
        counts, [other_axis], {"high": "high", "low": "low"}, prefix_cols
    ).selectExpr(
        "sum(double(high) * (low_running - low) - double(low) * (high_running - high)) AS surplus"
    )


def _kendall_scales(x: Row, y: Row) -> tuple[float, float]:
    """Return the tau-b denominator and the tie-corrected standard deviation of its numerator."""
    n = x.n
    n_ordered_pairs = n * (n - 1)
    variance = (
        (
            n_ordered_pairs * (2 * n + 5)
            - 2 * (x.triples + y.triples)
            - 9 * (x.pairs + y.pairs)
        )
        / 18
        + x.pairs * y.pairs / (2 * n_ordered_pairs)
        + x.triples * y.triples / (9 * n_ordered_pairs * (n - 2))
    )
    return math.sqrt(
        (n_ordered_pairs - x.pairs) * (n_ordered_pairs - y.pairs)
    ) / 2, math.sqrt(variance)


def kendall_test(points: DataFrame) -> DataFrame:
    """Compute Kendall's tau-b between ``x`` and ``y``.

    Returns one row with ``n``, ``coefficient`` and ``p_value``.
    """
    cells = checkpoint_summary(summarise(points, ["x", "y"], n=count("*")))
    long_df = cells.unpivot("n", ["x", "y"], "axis", "value")
    margins = count_values(long_df, "value", ["axis"], "n")
    tie_stats = summarise(
        margins,
        ["axis"],
        n=F.sum("n"),
        levels=count("*"),
        pairs=expr("sum(n * (n - 1D))"),
        triples=expr("sum(n * (n - 1D) * (n - 2))"),
    ).collect()
    smaller_axis = min(
        tie_stats, key=lambda row: row.levels, default=Row(n=0, levels=0)
    )
    if smaller_axis.n < 3 or smaller_axis.levels < 2:
        schema = "n bigint, coefficient double, p_value double"
        return create_small_dataframe(
            points.sparkSession, [(smaller_axis.n, None, None)], schema
        )
    denominator, sd = _kendall_scales(*tie_stats)
    levels = margins.filter(col("axis") == smaller_axis.axis).select("value")
    kendall_score = col("surplus")
    return _concordance(cells, levels, smaller_axis.levels, smaller_axis.axis).select(
        lit(smaller_axis.n).cast("bigint").alias("n"),
        (kendall_score / denominator).alias("coefficient"),
        normal_two_sided(kendall_score / sd).alias("p_value"),
    )


def correlation_p_value(r: Column, n: Column) -> Column:
    """Return the two-sided t-test p-value for a correlation of ``n`` pairs, or 0 if it is perfect."""
    t = r * sqrt(try_divide(n - 2, (1 - r) * (1 + r)))
    return when(F.abs(r) == 1, 0.0).otherwise(t_two_sided(t, n - 2))


def correlation_tests(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return the 'pearson', 'spearman' and 'kendall' coefficients of two columns, with p-values."""
    points = paired_values(df, [(x, y)]).select("x", "y")
    n, r = col("n"), col("coefficient")
    methods = [
        (method, n, when(n > 2, col(method))) for method in ("pearson", "spearman")
    ]
    entry = correlation_matrix(points, ["x", "y"]).filter("column_a < column_b")
    pearson_spearman = entry.select(stack(methods, "method", "n", "coefficient"))
    kendall = kendall_test(points).select(lit("kendall"), "*")
    return pearson_spearman.withColumn("p_value", correlation_p_value(r, n)).union(
        kendall
    )
