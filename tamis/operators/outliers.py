"""Outlier detection. Outliers are flagged, never removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, ln, try_divide

from tamis.functions.columns import ColumnOrName, as_column, stack
from tamis.functions.numeric import clip
from tamis.operators.quantiles import QUARTILES, count_values, medians, quantiles
from tamis.sources.checkpoints import checkpoint_summary

# Conventional values for Tukey's IQR multiplier, the robust z-score threshold, the factor that
# scales the MAD to the standard deviation of normal data, and the fraction winsorised per tail.
FENCE_WIDTH = 1.5
ROBUST_Z_LIMIT = 3.5
MAD_TO_SD = 1.4826
CAP_SHARE = 0.01

# Widens the fences where rounding error must not flag a value that lies exactly on one.
FENCE_TOLERANCE = 1e-9


def tukey_fences(
    q1: Column, q3: Column, width: float = FENCE_WIDTH, slack: float = 0.0
) -> tuple[Column, Column]:
    """Return Tukey's lower and upper fences."""
    margin = width * (q3 - q1)
    return q1 - margin - slack, q3 + margin + slack


def is_mad_outlier(
    value: Column, median: Column, mad: Column, limit: float = ROBUST_Z_LIMIT
) -> Column:
    """Flag absolute robust z-scores above the limit, or any non-median value if the MAD is 0."""
    return F.abs(value - median) > limit * MAD_TO_SD * mad


def flag_outliers(
    df: DataFrame,
    value: ColumnOrName,
    fence_width: float = FENCE_WIDTH,
    robust_z_limit: float = ROBUST_Z_LIMIT,
    tail_share: float = CAP_SHARE,
) -> DataFrame:
    """Add raw and log-scale Tukey flags, a robust z-score, a MAD flag and the winsorised value.

    The thresholds are computed in one scan; flagging is then a projection, with no shuffle.
    """
    value = as_column(value).cast("double")
    counts_df = checkpoint_summary(count_values(df, value))
    scales = {"raw": col("value"), "log": ln("value")}
    probabilities = {**QUARTILES, "floor": tail_share, "ceiling": 1 - tail_share}
    scaled_df = counts_df.select("n", stack(list(scales.items()), "scale", "scaled"))
    quantile_rows = quantiles(
        scaled_df, "scaled", probabilities, ["scale"], "n"
    ).collect()
    thresholds = {row.scale: row.asDict() for row in quantile_rows}
    raw, log = (
        {
            name: lit(thresholds.get(scale, {}).get(name)).cast("double")
            for name in probabilities
        }
        for scale in scales
    )
    median = raw["median"]
    mad_row = medians(
        counts_df, F.abs(col("value") - median), "mad", weight="n"
    ).first()
    mad = lit(mad_row.mad).cast("double")
    return df.withColumns(
        {
            "tukey_outlier": ~value.between(
                *tukey_fences(raw["q1"], raw["q3"], fence_width)
            ),
            "tukey_log_outlier": ~ln(value).between(
                *tukey_fences(log["q1"], log["q3"], fence_width)
            ),
            "robust_z": try_divide(value - median, MAD_TO_SD * mad),
            "mad_outlier": is_mad_outlier(value, median, mad, robust_z_limit),
            "winsorised": clip(value, raw["floor"], raw["ceiling"]),
        }
    )
