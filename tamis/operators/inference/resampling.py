"""Bootstrap confidence intervals for user-defined statistics.

A statistic is a function that takes one or two ``SampleAggregates`` and returns a column:

    interquartile_range = lambda s: s.quantile("mark", 0.75) - s.quantile("mark", 0.25)
    ratio_of_means = lambda a, b: a.mean("mark") / b.mean("mark")

Each resample draws n whole rows with replacement from a group of size n, but is never
materialised. Duplicate rows are collapsed into counts, which are sorted and split into blocks.
The seed determines how many of a resample's draws fall before any position, so each block derives
its draw count independently, distributes the draws over its rows, and returns its partial sums
and the requested order statistics that fall within it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tamis.functions.columns import alias_columns, stack
from tamis.functions.draws import DEFAULT_SEED, random_bits
from tamis.functions.numeric import clip, finite_or_null
from tamis.operators.batches import as_matrix
from tamis.operators.inference.bootstrap import RESAMPLES
from tamis.operators.inference.contrasts import Contrast
from tamis.operators.inference.intervals import CONFIDENCE
from tamis.operators.lookup import summarise
from tamis.operators.ordering import running_totals
from tamis.sources.tables import create_small_dataframe

DIFFERENCE_SCOPE = "gap"

# Maximum number of distinct rows per block.
BLOCK_ROWS = 2048

# Below this average count per distinct row, sampling rows is faster than multinomial sampling.
_LOW_MULTIPLICITY_THRESHOLD = 8
_RESAMPLE_BATCH_SIZE = 32

# A centred sum of products within this fraction of the raw sum is rounding error, treated as 0.
_ROUNDING_TOLERANCE = 1e-13


@dataclass
class _RequiredAggregates:
    """The sum expressions and quantile levels required by a set of statistics."""

    sums: list[str] = field(default_factory=list)
    levels: list[float] = field(default_factory=list)
    ordered_by: str | None = None


def _get_or_add_index(items: list, item: object) -> int:
    if item not in items:
        items.append(item)
    return items.index(item)


class SampleAggregates:
    """Aggregates of a group or one of its resamples. Values are row-level SQL expressions."""

    def __init__(self, required_aggs: _RequiredAggregates, figures: str):
        self._needs = required_aggs
        self._figures = col(figures)

    @property
    def n(self) -> Column:
        """The number of rows."""
        return self._figures["n"]

    def sum(self, value: str) -> Column:
        """Return the sum of ``value``."""
        return self._figures[f"sum_{_get_or_add_index(self._needs.sums, value)}"]

    def mean(self, value: str) -> Column:
        """Return the mean of ``value``."""
        return self.sum(value) / self.n

    def covariance(self, x: str, y: str) -> Column:
        """Return the sample covariance (divisor n - 1), or null for a single row."""
        product_sum = self.sum(f"double({x}) * ({y})")
        centred_sum = product_sum - self.sum(x) * self.mean(y)
        is_rounding_error = F.abs(centred_sum) <= _ROUNDING_TOLERANCE * F.abs(
            product_sum
        )
        return try_divide(
            when(is_rounding_error, 0.0).otherwise(centred_sum), self.n - 1
        )

    def sd(self, value: str) -> Column:
        """Return the sample standard deviation (divisor n - 1)."""
        return sqrt(self.covariance(value, value))

    def correlation(self, x: str, y: str) -> Column:
        """Return the Pearson correlation, or null if either expression is constant."""
        return clip(
            try_divide(self.covariance(x, y), self.sd(x) * self.sd(y)), -1.0, 1.0
        )

    def quantile(self, value: str, p: float) -> Column:
        """Return an exact, interpolated quantile.

        All quantiles in one bootstrap must use the same ``value``.
        """
        if self._needs.ordered_by not in (None, value):
            raise ValueError("quantiles of different values need a bootstrap each")
        self._needs.ordered_by = value
        index = 2 * _get_or_add_index(self._needs.levels, p)
        low = self._figures[f"ranked_{index}"]
        high = self._figures[f"ranked_{index + 1}"]
        return low + (high - low) * (p * (self.n - 1.0) % 1)


Statistic = Callable[[SampleAggregates], Column]
TwoGroupStatistic = Callable[[SampleAggregates, SampleAggregates], Column]


def _count_draws_before(position: int, n: int, resamples: int, seed: int) -> np.ndarray:
    """Count how many of each resample's ``n`` draws fall before ``position``, using bisection.

    Each range seeds its own RNG for the binomial split, so results are consistent across callers.
    """
    low, high = 0, n
    draws_before = np.zeros(resamples, np.int64)
    draws_in_range = np.full(resamples, n)
    while low < position < high:
        mid = (low + high) // 2
        rng = np.random.default_rng((seed, low, high))
        left_draws = rng.binomial(draws_in_range, (mid - low) / (high - low))
        if position < mid:
            high, draws_in_range = mid, left_draws
        else:
            low = mid
            draws_before = draws_before + left_draws
            draws_in_range = draws_in_range - left_draws
    return draws_before if position == low else draws_before + draws_in_range


def _iter_draw_counts(
    draw_totals: np.ndarray, copies: np.ndarray, seed: tuple
) -> Iterator[np.ndarray]:
    """Yield counts per distinct row: first for the original data, then for batches of resamples."""
    yield copies[None]
    rng = np.random.default_rng(seed)
    n_rows = copies.sum()
    is_low_multiplicity = n_rows < _LOW_MULTIPLICITY_THRESHOLD * len(copies)
    row_indices = (
        np.repeat(np.arange(len(copies)), copies) if is_low_multiplicity else None
    )
    for start in range(0, len(draw_totals), _RESAMPLE_BATCH_SIZE):
        batch = draw_totals[start : start + _RESAMPLE_BATCH_SIZE]
        if is_low_multiplicity:
            flat_indices = np.repeat(np.arange(len(batch)) * len(copies), batch)
            flat_indices += row_indices[rng.integers(n_rows, size=len(flat_indices))]
            yield np.bincount(flat_indices, minlength=len(batch) * len(copies)).reshape(
                len(batch), -1
            )
        else:
            yield rng.multinomial(batch, copies / n_rows)


def _resample_block(
    block: pa.Table, required_aggs: _RequiredAggregates, resamples: int
) -> dict[str, pa.Array]:
    """Compute a block's partial sums and order statistics for the original data and resamples."""
    block = block.sort_by("_copies_running")
    copies = block["_copies"].to_numpy()
    values = block["_ordered"].to_numpy()
    end = block["_copies_running"][-1].as_py()
    n = block["_copies_total"][0].as_py()
    start = end - int(copies.sum())
    seed = block["_seed"][0].as_py() % 2**64
    draw_starts, draw_ends = (
        np.append(pos, _count_draws_before(pos, n, resamples, seed))
        for pos in (start, end)
    )
    ranks = np.array(
        [
            round_fn(p * (n - 1.0))
            for p in required_aggs.levels
            for round_fn in (np.floor, np.ceil)
        ]
    )
    local_ranks = ranks - draw_starts[:, None]
    outside_block = (local_ranks < 0) | (ranks >= draw_ends[:, None])

    sum_cols = [f"sum_{i}" for i in range(len(required_aggs.sums))]
    terms = as_matrix(block, sum_cols).reshape(len(copies), len(sum_cols))
    partial_sums = []
    order_stats = np.zeros(local_ranks.shape)
    n_processed = 0
    for draw_counts in _iter_draw_counts(
        (draw_ends - draw_starts)[1:], copies, (seed, start, end, 1)
    ):
        partial_sums.append(draw_counts @ terms)
        for row, rank_idx in np.argwhere(
            ~outside_block[n_processed : n_processed + len(draw_counts)]
        ):
            value_idx = np.searchsorted(
                draw_counts[row].cumsum(),
                local_ranks[n_processed + row, rank_idx],
                "right",
            )
            order_stats[n_processed + row, rank_idx] = values[value_idx]
        n_processed += len(draw_counts)
    return (
        {"resample": np.arange(n_processed), "n": np.full(n_processed, n)}
        | dict(zip(sum_cols, np.vstack(partial_sums).T))
        | {
            f"ranked_{i}": pa.array(x, mask=outside_block[:, i])
            for i, x in enumerate(order_stats.T)
        }
    )


def _compute_replicates(
    df: DataFrame,
    by: Sequence[str],
    required_aggs: _RequiredAggregates,
    resamples: int,
    seed: int,
) -> DataFrame:
    """Compute aggregates (``figures``) per group and ``resample``; 0 is the original data."""
    value_exprs = {"_ordered": required_aggs.ordered_by or "0"}
    value_exprs |= {f"sum_{i}": expr for i, expr in enumerate(required_aggs.sums)}
    numeric_cols = {
        name: finite_or_null(F.expr(expr).cast("double"))
        for name, expr in value_exprs.items()
    }
    valid_df = df.select(*by, *alias_columns(numeric_cols)).dropna(
        subset=list(value_exprs)
    )
    counts_df = summarise(valid_df, valid_df.columns, _copies=count("*"))
    cumulative_df = running_totals(
        counts_df, list(value_exprs), {"_copies": "_copies", "_row": lit(1)}, by
    )
    blocks_df = cumulative_df.withColumns(
        {
            "_block": F.expr(f"(_row_running - 1) DIV {BLOCK_ROWS}"),
            "_seed": random_bits(struct(*by, "_copies_total"), seed),
        }
    )

    def resample(block: pa.Table) -> pa.Table:
        group_keys = {name: pa.repeat(block[name][0], resamples + 1) for name in by}
        return pa.table(group_keys | _resample_block(block, required_aggs, resamples))

    merge_aggs = {name: F.sum(name) for name in list(value_exprs)[1:]}
    merge_aggs |= {
        f"ranked_{i}": F.max(f"ranked_{i}")
        for i in range(2 * len(required_aggs.levels))
    }
    bigint_cols = (lit(None).cast("bigint").alias(name) for name in ("resample", "n"))
    schema_df = df.select(
        *by, *bigint_cols, *(lit(0.0).alias(name) for name in merge_aggs)
    )
    # Blocks are small but compute-heavy, so set the partition count to prevent AQE coalescing.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped_blocks = blocks_df.repartition(n_partitions, *by, "_block").groupBy(
        *by, "_block"
    )
    partial_aggs_df = grouped_blocks.applyInArrow(
        resample, schema_df.schema.toNullable()
    )
    aggregates = struct(F.max("n").alias("n"), *alias_columns(merge_aggs))
    return summarise(partial_aggs_df, [*by, "resample"], figures=aggregates)


def _percentile_intervals(
    values: DataFrame, by: Sequence[str], confidence: float
) -> DataFrame:
    if not 0 < confidence < 1:
        raise ValueError("the confidence must lie between 0 and 1")
    is_original = col("resample") == 0
    value = finite_or_null("value")
    intervals_df = summarise(
        values,
        by,
        n=F.max("n"),
        estimate=F.max(when(is_original, value)),
        ci_low=percentile(when(~is_original, value), (1 - confidence) / 2),
        ci_high=percentile(when(~is_original, value), (1 + confidence) / 2),
    )
    has_estimate = isnotnull("estimate")
    return intervals_df.withColumns(
        {bound: when(has_estimate, col(bound)) for bound in ("ci_low", "ci_high")}
    )


def bootstrap(
    df: DataFrame,
    statistics: Mapping[str, Statistic],
    by: Sequence[str] = (),
    resamples: int = RESAMPLES,
    confidence: float = CONFIDENCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``n``, the exact point estimate and a percentile interval per group and ``statistic``.

    Rows with a missing or infinite required value are excluded, as are resamples in which the
    statistic is undefined. The interval is null if the estimate is undefined.
    """
    required_aggs = _RequiredAggregates()
    sample = SampleAggregates(required_aggs, "figures")
    stat_cols = [
        (name, statistic(sample).cast("double"))
        for name, statistic in statistics.items()
    ]
    values_df = _compute_replicates(df, by, required_aggs, resamples, seed).select(
        *by, "resample", "figures.n", stack(stat_cols, "statistic", "value")
    )
    return _percentile_intervals(values_df, [*by, "statistic"], confidence)


def bootstrap_contrast(
    df: DataFrame,
    contrast: Contrast,
    statistics: Mapping[str, Statistic],
    comparisons: Mapping[str, TwoGroupStatistic] | None = None,
    resamples: int = RESAMPLES,
    confidence: float = CONFIDENCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute ``bootstrap`` intervals for two independently resampled groups.

    Each entry in ``statistics`` produces three rows: one ``scope`` per group, plus 'gap' for the
    first minus the second. Each entry in ``comparisons`` takes both groups and produces only the
    'gap' row.
    """
    required_aggs = _RequiredAggregates()
    a = SampleAggregates(required_aggs, "a")
    b = SampleAggregates(required_aggs, "b")
    n_a, n_b = zeroifnull(a.n), zeroifnull(b.n)
    row_specs = [
        (name, DIFFERENCE_SCOPE, n_a + n_b, compare(a, b))
        for name, compare in (comparisons or {}).items()
    ]
    for name, statistic in statistics.items():
        row_specs += [
            (name, contrast.a, n_a, statistic(a)),
            (name, contrast.b, n_b, statistic(b)),
        ]
        row_specs += [(name, DIFFERENCE_SCOPE, n_a + n_b, statistic(a) - statistic(b))]

    labelled_df = df.withColumn("_side", contrast.side).dropna(subset="_side")
    placeholder_df = create_small_dataframe(df.sparkSession, [(0,)], "resample bigint")
    replicates_df = _compute_replicates(
        labelled_df, ["_side"], required_aggs, resamples, seed
    )
    pivot_aggs = {
        side: F.max(when(col("_side") == side, col("figures"))) for side in "ab"
    }
    pivoted_df = summarise(
        replicates_df.unionByName(placeholder_df, True), ["resample"], **pivot_aggs
    )
    rows = [(*labels, value.cast("double")) for *labels, value in row_specs]
    values_df = pivoted_df.select(
        "resample", stack(rows, "statistic", "scope", "n", "value")
    )
    return _percentile_intervals(values_df, ["statistic", "scope"], confidence)
