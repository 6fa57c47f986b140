"""Confidence intervals for a mean and for a proportion."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hypot, lit, sqrt, try_divide

from tamis.functions.distributions import t_critical
from tamis.functions.numeric import clip

CONFIDENCE = 0.95


def normal_critical(confidence: float = CONFIDENCE) -> float:
    """Return the two-sided critical value of the standard normal distribution."""
    return NormalDist().inv_cdf((1 + confidence) / 2)


def with_mean_interval(
    df: DataFrame, n: str, mean: str, sd: str, confidence: float = CONFIDENCE
) -> DataFrame:
    """Add ``std_error`` and the Student's t interval bounds ``mean_low`` and ``mean_high``."""
    std_error = try_divide(sd, sqrt(n))
    sample_mean = col(mean)
    margin = col("_margin")
    return (
        df.withColumn("_margin", t_critical(col(n) - 1, confidence) * std_error)
        .withColumns(
            {
                "std_error": std_error,
                "mean_low": sample_mean - margin,
                "mean_high": sample_mean + margin,
            }
        )
        .drop("_margin")
    )


def with_rate_intervals(
    df: DataFrame, n: str, successes: str, confidence: float = CONFIDENCE
) -> DataFrame:
    """Add ``rate`` with its Wilson score and Wald intervals, both clipped to [0, 1]."""
    rate = try_divide(successes, n)
    z2_over_n = try_divide(lit(normal_critical(confidence) ** 2), n)
    wald_margin = sqrt(z2_over_n * rate * (1 - rate))
    wilson_term = hypot(wald_margin, z2_over_n / 2)
    bounds = {
        "wilson_low": (rate + z2_over_n / 2 - wilson_term) / (1 + z2_over_n),
        "wilson_high": (rate + z2_over_n / 2 + wilson_term) / (1 + z2_over_n),
        "wald_low": rate - wald_margin,
        "wald_high": rate + wald_margin,
    }
    clipped_bounds = {name: clip(bound, 0.0, 1.0) for name, bound in bounds.items()}
    return df.withColumns({"rate": rate, **clipped_bounds})
