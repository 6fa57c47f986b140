"""Summary tables for exploratory charts, computed over all rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    rint,
    sequence,
    when,
)

from tamis.functions.aggregates import sum_or_zero
from tamis.functions.columns import ColumnOrName, as_column, stack
from tamis.operators.descriptive import describe_frequencies
from tamis.operators.lookup import join_lookup, summarise, with_group_statistics
from tamis.operators.outliers import FENCE_TOLERANCE, tukey_fences
from tamis.operators.quantiles import (
    QUARTILES,
    frequency_table,
    quantile_aggregates,
    quantile,
)

# Values are aggregated to their bin mean, with this many bins per bandwidth. The density error is
# under 0.02 % of the kernel's peak. Past the cutoff (in bandwidths) a kernel is below 1e-17 of it.
_BINS_PER_BANDWIDTH = 32
_KERNEL_CUTOFF = 9


def _bin_counts(n: int, span: float, iqr: float, fixed_bins: int) -> dict[str, int]:
    return {
        "fixed": fixed_bins,
        "sturges": math.ceil(math.log2(n) + 1),
        "fd": math.ceil(span / (2 * iqr / n ** (1 / 3))) if iqr else 1,
    }


def histograms(df: DataFrame, value: ColumnOrName, fixed_bins: int = 50) -> DataFrame:
    """Return the non-empty equal-width bins for three binning rules: 'fixed', 'sturges' and 'fd'.

    'fd' is the Freedman-Diaconis rule. A constant column gets one bin of width 1.
    """
    frequencies = frequency_table(df, value)
    n_values, low, high, iqr = frequencies.select(
        sum_or_zero("n"),
        F.min("value"),
        F.max("value"),
        quantile(0.75) - quantile(0.25),
    ).first()
    if low == high:
        low, span, bins_by_rule = (low or 0.0) - 0.5, 1.0, _bin_counts(1, 1.0, 0.0, 1)
    else:
        span, bins_by_rule = high - low, _bin_counts(
            n_values, high - low, iqr, fixed_bins
        )

    n_bins, bin_no = col("n_bins"), col("bin_no")
    rules = [(rule, lit(count).cast("bigint")) for rule, count in bins_by_rule.items()]
    binned = frequencies.select(
        "value", "n", stack(rules, "bin_rule", "n_bins")
    ).withColumn(
        "bin_no", least(floor((col("value") - low) * n_bins / span), n_bins - 1)
    )
    return summarise(binned, ["bin_rule", "bin_no", "n_bins"], n=F.sum("n")).select(
        "bin_rule",
        "bin_no",
        "n_bins",
        (low + bin_no * span / n_bins).alias("lower_edge"),
        (low + (bin_no + 1) * span / n_bins).alias("upper_edge"),
        "n",
        (col("n") / (n_values * span / n_bins)).alias("density"),
    )


def empirical_distribution(
    df: DataFrame, value: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ECDF: count ``n``, ``n_at_most`` and ``cumulative_share`` per distinct value."""
    return frequency_table(df, value, by).select(
        *by,
        "value",
        "n",
        col("n_running").alias("n_at_most"),
        expr("n_running / n_total AS cumulative_share"),
    )


def density_curves(
    df: DataFrame, value: ColumnOrName, by: Sequence[str] = (), n_points: int = 100
) -> DataFrame:
    """Compute a Gaussian kernel density estimate at evenly spaced ``x``, and quartiles, per group.

    The bandwidth follows Scott's rule. Groups with a single distinct value produce no rows.
    """
    frequencies = frequency_table(df, value, by)
    curve_params = describe_frequencies(frequencies, by).select(
        *by,
        "minimum",
        *QUARTILES,
        expr("sd * pow(n, -0.2D) AS bandwidth"),
        (expr("maximum - minimum") / (n_points - 1)).alias("step"),
    )
    group_cols = [*curve_params.columns, "n_total"]
    n, offset, bandwidth, step = map(col, ("n", "_offset", "bandwidth", "step"))
    binned = (
        join_lookup(frequencies, curve_params, by)
        .filter(bandwidth > 0)
        .withColumn("_offset", expr("value - minimum"))
        .withColumn("_bin", floor(offset / bandwidth * _BINS_PER_BANDWIDTH))
    )
    bin_means = summarise(
        binned, [*group_cols, "_bin"], n=F.sum(n), _offset=F.sum(n * offset) / F.sum(n)
    )

    # Expand the lowest bin to every grid point, so that points with no nearby data still get a row.
    radius = (
        when(col("_bin") == 0, step * n_points).otherwise(0)
        + _KERNEL_CUTOFF * bandwidth
    )
    first_point = greatest(floor((offset - radius) / step), lit(0)).cast("int")
    last_point = least(ceil((offset + radius) / step), lit(n_points - 1)).cast("int")
    exploded = bin_means.withColumn(
        "point_no", explode(sequence(first_point, last_point))
    )
    kernel = expr(
        "exp(-pow((point_no * step - _offset) / bandwidth, 2) / 2) / sqrt(2 * pi())"
    )
    return summarise(
        exploded, [*group_cols, "point_no"], _mass=F.sum(n * kernel)
    ).select(
        *by,
        "point_no",
        expr("minimum + point_no * step AS x"),
        "bandwidth",
        expr("_mass / (n_total * bandwidth) AS density"),
        *QUARTILES,
    )


def box_statistics(
    df: DataFrame, value: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count beyond each whisker, per group."""
    frequencies = frequency_table(df, value, by)
    x, n, q1, q3 = map(col, ("value", "n", "q1", "q3"))
    low, high = tukey_fences(q1, q3, slack=FENCE_TOLERANCE)
    inlier = when(x.between(low, high), x)
    return summarise(
        with_group_statistics(frequencies, by, **quantile_aggregates(QUARTILES)),
        by,
        n=F.sum(n),
        **{name: F.max(name) for name in QUARTILES},
        whisker_low=F.min(least(inlier, q1)),
        whisker_high=F.max(greatest(inlier, q3)),
        n_below=sum_or_zero(when(x < low, n)),
        n_above=sum_or_zero(when(x > high, n)),
    )


def _nearest_hexagon(
    u: Column, v: Column, n_columns: int, n_rows: int
) -> dict[str, Column]:
    """Return doubled coordinates of the nearest hexagon centre: a grid corner or cell midpoint."""
    corner = rint(u), rint(v)
    midpoint = (
        least(floor(u), lit(n_columns - 1)) + 0.5,
        least(floor(v), lit(n_rows - 1)) + 0.5,
    )
    corner_dist, midpoint_dist = (
        (u - a) ** 2 + 3 * (v - b) ** 2 for a, b in (corner, midpoint)
    )
    return {
        name: (
            2
            * when(corner_dist < midpoint_dist, corner_coord).otherwise(midpoint_coord)
        ).cast("int")
        for name, corner_coord, midpoint_coord in zip(
            ("cell_u", "cell_v"), corner, midpoint
        )
    }


def hexagonal_bins(
    df: DataFrame, x: ColumnOrName, y: ColumnOrName, n_columns: int = 35
) -> DataFrame:
    """Count rows per hexagonal bin over the observed ranges; ``x`` and ``y`` are cell centres.

    The hexagonal grid is two rectangular grids offset by half a cell. ``cell_u`` and ``cell_v``
    are in half-cell units, so they are even in one grid and odd in the other.
    """
    n_rows = int(n_columns / math.sqrt(3))
    points = df.select(as_column(x).alias("x"), as_column(y).alias("y")).dropna()
    extent = points.selectExpr(
        "min(x)", "max(x) - min(x)", "min(y)", "max(y) - min(y)"
    ).first()
    x_low, x_span, y_low, y_span = (float(bound or 0) for bound in extent)
    scaled = points.select(
        ((col("x") - x_low) / (x_span or 1) * n_columns).alias("u"),
        ((col("y") - y_low) / (y_span or 1) * n_rows).alias("v"),
    )
    cells = scaled.withColumns(_nearest_hexagon(col("u"), col("v"), n_columns, n_rows))
    return summarise(cells, ["cell_u", "cell_v"], n=F.count("*")).select(
        "cell_u",
        "cell_v",
        (x_low + col("cell_u") / (2 * n_columns) * x_span).alias("x"),
        (y_low + col("cell_v") / (2 * n_rows) * y_span).alias("y"),
        "n",
    )
