"""Pairwise association tests and confounding checks for differences in means."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    max_by,
    min_by,
    when,
)
from pyspark.sql.types import NumericType

from tamis.functions.aggregates import pearson_correlation
from tamis.functions.columns import ColumnOrName, as_column, quoted, stack
from tamis.functions.numeric import finite_or_null
from tamis.operators.descriptive import compute_moments
from tamis.operators.inference.contrasts import Contrast
from tamis.operators.inference.correlation import correlation_p_value
from tamis.operators.inference.counts import chi_square_tests, two_by_two_tests
from tamis.operators.inference.means import anova_of_groups, with_welch_test
from tamis.operators.inference.multiplicity import adjust_p_values
from tamis.operators.lookup import join_lookup, summarise, with_group_statistics
from tamis.operators.reshape import FACTOR_LEVEL
from tamis.sources.checkpoints import checkpoint_summary
from tamis.sources.tables import create_small_dataframe

# Differences within this tolerance are treated as zero when checking for sign reversal.
NEGLIGIBLE_GAP = 1e-9

_PAIR = ["pair"]
_RESULT = ("pair", "n", "test_name", "statistic", "effect_size", "p_value")


def _test_numeric_pairs(values: DataFrame) -> DataFrame:
    n = count("*")
    correlations = summarise(
        values, _PAIR, n=n, r=when(n > 2, pearson_correlation("x", "y"))
    )
    p_value = correlation_p_value(col("r"), col("n"))
    return correlations.select("pair", "n", lit("pearson"), "r", "r", p_value)


def _test_categorical_pairs(values: DataFrame) -> DataFrame:
    cells = checkpoint_summary(values.groupBy("pair", "x", "y").count())
    chi2_results = checkpoint_summary(
        chi_square_tests(cells, "x", "y", _PAIR, weight="count")
    )
    sparse_cells = join_lookup(
        cells,
        chi2_results.filter("dof = 1 AND NOT expected_ok").select("pair"),
        _PAIR,
        "semi",
    )
    with_first_levels = with_group_statistics(
        sparse_cells, _PAIR, first_x=F.min("x"), first_y=F.min("y")
    )
    cell_index = expr("2 * int(x > first_x) + int(y > first_y)")
    counts = {
        f"n_{i}": F.sum((cell_index == i).cast("int") * col("count")) for i in range(4)
    }
    fisher_results = two_by_two_tests(
        summarise(with_first_levels, _PAIR, **counts), list(counts), _PAIR
    )
    return chi2_results.join(
        fisher_results.select("pair", "fisher_p"), "pair", "left"
    ).selectExpr(
        "pair",
        "n",
        "if(fisher_p IS NULL, 'chi2', 'fisher')",
        "chi2",
        "cramers_v",
        "coalesce(fisher_p, p_value)",
    )


def _test_mixed_pairs(values: DataFrame) -> DataFrame:
    moments = checkpoint_summary(compute_moments(values, "x", ["pair", "y"]))
    aggregates = {
        f"{stat}_{side}": aggregate(stat, "y")
        for stat in ("n", "mean", "squares")
        for side, aggregate in (("a", min_by), ("b", max_by))
    }
    welch_results = with_welch_test(summarise(moments, _PAIR, **aggregates))
    results = anova_of_groups(moments, _PAIR).join(welch_results, "pair")
    return results.selectExpr(
        "pair",
        "n",
        "if(n_groups = 2, 'welch', 'anova')",
        "if(n_groups = 2, welch_t, f_stat)",
        """CASE WHEN n_groups != 2 THEN eta_squared WHEN n_a > 1 AND n_b > 1
                THEN try_divide(difference, sqrt((squares_a + squares_b) / (n - 2))) END""",
        "if(n_groups = 2, welch_p, f_p)",
    )


# (test name for pairs with no rows, test function), indexed by the pair's numeric column count.
_TESTS = (
    ("chi2", _test_categorical_pairs),
    ("anova", _test_mixed_pairs),
    ("pearson", _test_numeric_pairs),
)


def screen_associations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Test each column pair for association on its complete rows, choosing the test by data type.

    Numeric pairs use 'pearson'. Categorical pairs use 'chi2' with Cramér's V, or the 'fisher'
    p-value for a sparse 2x2 table. Mixed pairs use 'welch' with Cohen's d for two levels, and
    'anova' with eta squared otherwise. ``p_holm`` and ``p_bh`` adjust for multiple comparisons
    across all tests. The input is scanned once for each of the three pair types.
    """
    if len(columns) < 2:
        raise ValueError("at least two columns are needed")
    is_numeric = {
        name: isinstance(df.schema[name].dataType, NumericType) for name in columns
    }

    def cast_column(name: str) -> Column:
        value = col(quoted(name))
        return (
            finite_or_null(value.cast("double"))
            if is_numeric[name]
            else value.cast("string")
        )

    pair_metadata, results = [], []
    pairs = list(enumerate(combinations(columns, 2)))
    for n_numeric, (default_name, run_test) in enumerate(_TESTS):
        matching_pairs = [
            (i, pair)
            for i, pair in pairs
            if sum(map(is_numeric.get, pair)) == n_numeric
        ]
        pair_metadata += [(i, *pair, default_name) for i, pair in matching_pairs]
        if rows := [
            (i, *map(cast_column, sorted(pair, key=is_numeric.get)[::-1]))
            for i, pair in matching_pairs
        ]:
            values = df.select(stack(rows, "pair", "x", "y")).dropna()
            results.append(run_test(values).toDF(*_RESULT))
    schema = "pair int, column_a string, column_b string, default_name string"
    tests = create_small_dataframe(df.sparkSession, pair_metadata, schema).join(
        reduce(DataFrame.union, results), "pair", "left"
    )
    named_tests = tests.withColumn("test_name", coalesce("test_name", "default_name"))
    adjusted = adjust_p_values(named_tests.fillna(0, ["n"]), "p_value")
    return adjusted.drop("pair", "default_name", "p_bonferroni")


def stratified_mean_differences(
    df: DataFrame, measure: ColumnOrName, contrast: Contrast, factors: Sequence[str]
) -> DataFrame:
    """Compute the difference in group means (``gap``) per non-null factor level in one scan.

    ``crude_gap`` is the difference over a factor's pooled rows, and ``adjusted_gap`` is the mean
    of its per-level differences weighted by row count. ``is_reversed`` flags a difference whose
    sign is opposite to the crude difference, as in Simpson's paradox.
    """
    levels = stack(
        [(name, col(name).cast("string")) for name in factors], *FACTOR_LEVEL
    )
    value = finite_or_null(as_column(measure).cast("double"))
    long_df = df.select(
        levels, contrast.side.alias("side"), value.alias("value")
    ).dropna()
    aggregates = {
        f"{name}_{side}": aggregate(when(col("side") == side, col("value")))
        for name, aggregate in (("n", count), ("sum", F.sum))
        for side in "ab"
    }
    strata = summarise(long_df, FACTOR_LEVEL, **aggregates)
    differences = with_group_statistics(
        checkpoint_summary(
            strata.withColumn(
                "gap", expr("try_divide(sum_a, n_a) - try_divide(sum_b, n_b)")
            )
        ),
        ["factor"],
        crude_gap=expr(
            "try_divide(sum(sum_a), sum(n_a)) - try_divide(sum(sum_b), sum(n_b))"
        ),
        adjusted_gap=expr(
            "sum(gap * (n_a + n_b)) / sum(if(gap IS NULL, NULL, n_a + n_b))"
        ),
    )
    diff = col("gap")
    crude_diff = col("crude_gap")
    is_reversed = (diff * crude_diff < 0) & (
        least(F.abs(diff), F.abs(crude_diff)) > NEGLIGIBLE_GAP
    )
    return differences.drop("sum_a", "sum_b").withColumn(
        "is_reversed", is_reversed.eqNullSafe(True)
    )
