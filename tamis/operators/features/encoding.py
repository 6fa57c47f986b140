"""One-hot and target encoding for categorical columns."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    expr,
    lit,
    try_divide,
    when,
)

from tamis.functions.columns import constant_array, stack
from tamis.functions.draws import DEFAULT_SEED, random_index
from tamis.operators.lookup import join_lookup, summarise
from tamis.operators.sampling import FOLDS
from tamis.sources.checkpoints import checkpoint_summary

# Above this cardinality, use target encoding instead of one-hot encoding.
MAX_LEVELS = 5000


@dataclass(frozen=True)
class Indicators:
    """A fitted one-hot encoding for a column. Values not in ``levels`` encode as all zeros.

    Nulls are replaced with ``fill`` if set. Otherwise, null may be included as the last level.
    """

    column: str
    levels: Sequence[str | None]
    fill: str | None = None

    @property
    def names(self) -> list[str]:
        """The indicator names in order, such as ``region=North``."""
        return [
            f"{self.column} is null" if level is None else f"{self.column}={level}"
            for level in self.levels
        ]

    @property
    def index(self) -> Column:
        """The 1-based index of the active indicator, or 0 if none is active."""
        value = coalesce(col(self.column).cast("string"), lit(self.fill))
        position = array_position(constant_array(self.levels, "string"), value)
        return coalesce(position, lit(len(self.levels) * (None in self.levels))).cast(
            "int"
        )

    @property
    def vector(self) -> Column:
        """The one-hot vector, sliced from a constant array of zeros with a single 1."""
        width = len(self.levels)
        template = constant_array([0] * width + [1] + [0] * width, "int")
        return F.slice(template, width + 2 - self.index, width)


def count_levels(
    df: DataFrame,
    columns: Sequence[str],
    fold_col: str | None = None,
    n_folds: int = 1,
    max_levels: int = MAX_LEVELS,
) -> dict[str, dict[int, Counter]]:
    """Count rows by column, fold and level, including null. The fold is 0 without ``fold_col``."""
    if not columns:
        return {}
    long_df = df.select(
        (col(fold_col) if fold_col else lit(0)).alias("fold"),
        stack(
            [(i, col(name).cast("string")) for i, name in enumerate(columns)],
            "no",
            "level",
        ),
    )
    return collect_level_counts(
        long_df.groupBy("no", "fold", "level").count(), columns, n_folds, max_levels
    )


def collect_level_counts(
    counts_df: DataFrame,
    columns: Sequence[str],
    n_folds: int,
    max_levels: int = MAX_LEVELS,
) -> dict[str, dict[int, Counter]]:
    """Collect (column index, fold, level, count) rows; raise if a column exceeds ``max_levels``."""
    counts = {name: defaultdict(Counter) for name in columns}
    for col_idx, fold, level, n in counts_df.take(
        max_levels * len(columns) * n_folds + 1
    ):
        counts[columns[col_idx]][fold][level] = n
    for name, by_fold in counts.items():
        if len(set().union(*by_fold.values())) > max_levels:
            raise ValueError(f"{name} has more than {max_levels} levels")
    return counts


def fit_one_hot_encodings(
    df: DataFrame,
    columns: Sequence[str],
    drop_first: bool = True,
    max_levels: int = MAX_LEVELS,
) -> list[Indicators]:
    """Fit a one-hot encoding per column, with levels sorted by code point and null last.

    By default, the first level is dropped and serves as the reference.
    """
    encodings = []
    for name, counts in count_levels(df, columns, max_levels=max_levels).items():
        levels = sorted(counts[0], key=lambda level: (level is None, level))
        encodings.append(Indicators(name, levels[1:] if drop_first else levels))
    return encodings


def with_target_encoding(
    df: DataFrame,
    key: str,
    column: str,
    target: str,
    n_folds: int = FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a random ``fold`` per key, plus each level's ``frequency`` and ``target_rate``.

    The rate is the level's out-of-fold target mean, which avoids target leakage. A level with no
    rows in the other folds falls back to the global out-of-fold mean. The input is scanned twice.
    """
    fold = col("fold")
    target_sums = col("_hits")
    target_counts = col("_seen")
    with_fold_df = df.withColumn("fold", random_index(key, (seed, "fold"), n_folds))
    out_of_fold_targets = [when(fold != i, col(target)) for i in range(n_folds)]
    level_stats_df = checkpoint_summary(
        summarise(
            with_fold_df,
            [column],
            _rows=count("*"),
            _hits=array(*map(F.sum, out_of_fold_targets)),
            _seen=array(*map(count, out_of_fold_targets)),
        )
    )
    global_stats_df = summarise(
        level_stats_df,
        _all_rows=F.sum("_rows"),
        _rates=array(
            *(
                try_divide(F.sum(target_sums[i]), F.sum(target_counts[i]))
                for i in range(n_folds)
            )
        ),
    )
    rate = coalesce(
        try_divide(target_sums[fold], target_counts[fold]), col("_rates")[fold]
    )
    return join_lookup(
        join_lookup(with_fold_df, level_stats_df, [column]), global_stats_df, []
    ).select(
        *with_fold_df.columns,
        expr("_rows / _all_rows AS frequency"),
        rate.alias("target_rate"),
    )
