"""Multiple testing corrections for p-values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, try_divide, when

from tamis.operators.ordering import running_extremes, running_totals

SIGNIFICANCE = 0.05


def significant(p_value: str, alpha: float = SIGNIFICANCE) -> Column:
    """Return whether the p-value is below ``alpha``, or false if it is null."""
    return coalesce(col(p_value) < alpha, lit(False))


def adjust_p_values(tests_df: DataFrame, p_value: str) -> DataFrame:
    """Add ``p_bonferroni``, ``p_holm`` and ``p_bh`` (Benjamini-Hochberg).

    Rows with a null p-value are excluded from the test family and get null adjusted values.
    """
    p = col(p_value)
    rank = col("_tests_running")
    n_tests = col("_tests_total")
    ranked_df = running_totals(
        tests_df, [p_value], {"_tests": p.isNotNull().cast("int")}
    )
    stepwise_df = running_extremes(
        ranked_df,
        "_tests_running",
        rising=p * (n_tests - rank + 1),
        falling=p * try_divide(n_tests, rank),
    )
    adjusted_cols = {
        "p_bonferroni": p * n_tests,
        "p_holm": "max_so_far",
        "p_bh": "min_to_come",
    }
    return stepwise_df.select(
        *tests_df.columns,
        *(
            when(p.isNotNull(), least(value, lit(1.0))).alias(name)
            for name, value in adjusted_cols.items()
        ),
    )
