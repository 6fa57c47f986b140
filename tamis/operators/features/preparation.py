"""A preprocessing pipeline that converts columns to model features, fitted on training data only.

A fitted pipeline is a list of JSON-serialisable steps holding numeric parameters and category
levels. Applying it is a projection, so it works on both batch and streaming DataFrames.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, field
from functools import cached_property
from typing import get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, isnull, lit

from tamis.functions.columns import constant_array, stack
from tamis.functions.numeric import ordinal_encode
from tamis.operators.features.design import Design
from tamis.operators.features.encoding import Indicators, collect_level_counts
from tamis.operators.features.power import YeoJohnson, fit_yeo_johnson_by
from tamis.operators.features.scaling import Scaler, centre_and_spread
from tamis.operators.imputation.simple import fill_nulls
from tamis.operators.lookup import join_lookup, summarise
from tamis.operators.quantiles import frequency_table, quantile
from tamis.sources.checkpoints import checkpoint_summary


@dataclass(frozen=True)
class Recipe:
    """The preprocessing to apply to each column.

    ``plain`` columns are mean-imputed and standardised. ``skewed`` columns are median-imputed,
    Yeo-Johnson transformed and standardised, with a missing indicator if the training data has
    nulls. ``ordered`` columns are mode-imputed, ordinal encoded and standardised. ``nominal``
    columns are mode-imputed and one-hot encoded, with a single indicator for binary columns.
    """

    plain: Sequence[str] = ()
    skewed: Sequence[str] = ()
    ordered: Mapping[str, Sequence[str]] = field(default_factory=dict)
    nominal: Sequence[str] = ()


@dataclass(frozen=True)
class Standardised:
    """Standardises a numeric column, imputing nulls with the mean."""

    column: str
    centre: float | None
    spread: float | None

    def term(self) -> tuple[str, Column]:
        """Return the feature name and column expression."""
        return self.column, fill_nulls(
            Scaler(self.centre, self.spread).apply(self.column), 0.0
        )


@dataclass(frozen=True)
class Symmetrised:
    """Median-imputes and transforms a skewed column. ``power`` holds the ``YeoJohnson`` fields."""

    column: str
    median: float
    power: Sequence[float]

    def term(self) -> tuple[str, Column]:
        """Return the feature name and column expression."""
        return self.column, YeoJohnson(*self.power).apply(
            fill_nulls(self.column, self.median)
        )


@dataclass(frozen=True)
class WasMissing:
    """Adds a standardised null indicator. It is binary, so a power transform would do nothing."""

    column: str
    share: float

    def term(self) -> tuple[str, Column]:
        """Return the feature name and column expression."""
        scaler = Scaler(self.share, math.sqrt(self.share * (1 - self.share)))
        return f"{self.column} is null", scaler.apply(isnull(self.column).cast("int"))


@dataclass(frozen=True)
class Coded:
    """Ordinal-encodes and standardises a column, imputing nulls with the mode's code."""

    column: str
    order: Sequence[str]
    mode: int
    centre: float
    spread: float

    def term(self) -> tuple[str, Column]:
        """Return the feature name and column expression."""
        code = fill_nulls(ordinal_encode(self.column, self.order), self.mode)
        return self.column, Scaler(self.centre, self.spread).apply(code)


Step = Standardised | Symmetrised | WasMissing | Coded | Indicators

_STEP_TYPES = {step_type.__name__: step_type for step_type in get_args(Step)}


@dataclass(frozen=True)
class Preparation:
    """The preprocessing steps fitted on one training set."""

    steps: Sequence[Step] = ()

    @cached_property
    def design(self) -> Design:
        """The preprocessed features, applicable to any DataFrame with the input columns."""
        factors = [step for step in self.steps if isinstance(step, Indicators)]
        return Design(
            dict(step.term() for step in self.steps if step not in factors), factors
        )

    def to_json(self) -> str:
        """Serialise the steps to JSON."""
        return json.dumps([(type(step).__name__, asdict(step)) for step in self.steps])

    @classmethod
    def from_json(cls, text: str) -> Preparation:
        """Deserialise a preprocessor from the output of ``to_json``."""
        return cls(
            [_STEP_TYPES[type_name](**fields) for type_name, fields in json.loads(text)]
        )


def _mode(counts: Mapping[str | None, int]) -> str | None:
    candidates = [(-n, level) for level, n in counts.items() if level is not None]
    return min(candidates)[1] if candidates else None


def _fit_categorical_steps(
    spec: Recipe, counts: Mapping[str, Counter]
) -> Iterator[Step]:
    for name, order in spec.ordered.items():
        mode = _mode({level: n for level, n in counts[name].items() if level in order})
        if mode is not None:
            code_counts = [
                (order.index(x if x in order else mode), n)
                for x, n in counts[name].items()
            ]
            n_rows = counts[name].total()
            mean = sum(code * n for code, n in code_counts) / n_rows
            sd = math.sqrt(
                math.fsum(n * (code - mean) ** 2 for code, n in code_counts) / n_rows
            )
            yield Coded(name, order, order.index(mode), mean, sd)
    for name in spec.nominal:
        levels = sorted(level for level in counts[name] if level is not None)
        yield Indicators(
            name, levels[1:] if len(levels) == 2 else levels, _mode(counts[name])
        )


def _explode_training_sets(df: DataFrame, held_out_folds: Sequence[int]) -> DataFrame:
    """Replicate each row per training set it belongs to, with the held-out fold in ``_without``."""
    exploded_df = df.withColumn(
        "_without", explode(constant_array(held_out_folds, "int"))
    )
    return exploded_df.filter("fold != _without")


def _count_values_by_fold(
    df: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Count rows by fold, ``_column`` and ``_level`` or ``_value`` in a single scan."""
    entries = [
        (False, i, col(name).cast("string"), None)
        for i, name in enumerate(categorical_cols)
    ]
    entries += [
        (True, i, None, col(name).cast("double")) for i, name in enumerate(numeric_cols)
    ]
    long_df = df.select(
        "fold", stack(entries, "_is_number", "_column", "_level", "_value")
    )
    return checkpoint_summary(long_df.groupBy(long_df.columns).count())


def _fit_skewed_steps(
    value_counts_df: DataFrame, columns: Sequence[str], held_out_folds: Sequence[int]
) -> Iterator[tuple[int, Step]]:
    """Yield (held-out fold, fitted step) pairs for the skewed columns.

    Values are pre-aggregated by fold, so only the counts are replicated for each training set.
    """
    group_cols = ["_without", "_column"]
    counts_df = _explode_training_sets(
        value_counts_df.filter("_is_number").drop("_level"), held_out_folds
    )
    freq_df = frequency_table(counts_df, "_value", group_cols, "count")
    with_median_df = join_lookup(
        counts_df, summarise(freq_df, group_cols, _median=quantile(0.5)), group_cols
    )
    transforms = fit_yeo_johnson_by(
        with_median_df, coalesce("_value", "_median"), group_cols, "count"
    )
    null_rate_expr = expr("sum(count * int(_value IS NULL)) / sum(count)")
    stats_df = summarise(
        with_median_df.dropna(subset="_median"),
        [*group_cols, "_median"],
        _gaps=null_rate_expr,
    )
    for fold, col_idx, median, null_rate in sorted(stats_df.collect()):
        yield fold, Symmetrised(
            columns[col_idx], median, astuple(transforms[fold, col_idx])
        )
        if null_rate:
            yield fold, WasMissing(columns[col_idx], null_rate)


def fit_fold_preprocessors(
    df: DataFrame, spec: Recipe, held_out_folds: Sequence[int]
) -> dict[int, Preparation]:
    """Fit a preprocessor for each held-out fold, using the rows from every other ``fold``.

    All training sets share one scan, plus a second if there are ``plain`` columns. No steps are
    fitted for an empty training set.
    """
    steps = {fold: [] for fold in held_out_folds}
    categorical_cols = [*spec.ordered, *spec.nominal]
    if spec.plain:
        training_sets = _explode_training_sets(df, held_out_folds).groupBy("_without")
        for fold, *scalers in training_sets.agg(
            *map(centre_and_spread, spec.plain)
        ).collect():
            steps[fold] += [
                Standardised(name, *scaler) for name, scaler in zip(spec.plain, scalers)
            ]
    level_counts = {}
    if categorical_cols or spec.skewed:
        value_counts_df = _count_values_by_fold(df, categorical_cols, spec.skewed)
        level_counts_df = value_counts_df.filter("NOT _is_number").select(
            "_column", "fold", "_level", "count"
        )
        level_counts = collect_level_counts(
            level_counts_df, categorical_cols, len(held_out_folds)
        )
        for fold, step in (
            _fit_skewed_steps(value_counts_df, spec.skewed, held_out_folds)
            if spec.skewed
            else ()
        ):
            steps[fold].append(step)
    for fold in held_out_folds:
        train_counts = {
            name: sum(
                (n for other_fold, n in by_fold.items() if other_fold != fold),
                Counter(),
            )
            for name, by_fold in level_counts.items()
        }
        steps[fold] += _fit_categorical_steps(spec, train_counts)
    return {fold: Preparation(fitted_steps) for fold, fitted_steps in steps.items()}


def fit_preprocessor(train_df: DataFrame, spec: Recipe) -> Preparation:
    """Fit a preprocessor on all rows by assigning them to one fold and holding out an empty one."""
    return fit_fold_preprocessors(train_df.withColumn("fold", lit(0)), spec, [1])[1]
