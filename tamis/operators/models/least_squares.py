"""Single-pass ordinary least squares using tall-skinny QR (TSQR).

Each task reduces its rows to a small triangular factor by QR decomposition, and the factors are
merged the same way. Unlike the normal equations, this preserves precision and reveals collinearity.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tamis.functions.distributions import t_critical, t_two_sided
from tamis.operators.batches import tree_reduce_batches
from tamis.operators.features.design import Design
from tamis.operators.inference.intervals import CONFIDENCE
from tamis.sources.tables import create_small_dataframe

# Singular values below this fraction of the largest are treated as rounding error.
_RANK_TOLERANCE = 1e-11


class CompressedDesign(NamedTuple):
    """An R factor, ``rows``, with the same Gram matrix as the ``n`` original rows."""

    n: int
    rows: np.ndarray


@dataclass(frozen=True)
class LinearFit:
    """A least-squares solution, with minimum scaled norm if the design is rank deficient.

    The coefficients' covariance is the residual variance times
    ``covariance_root @ covariance_root.T``.
    """

    n: int
    rank: int
    coefficients: np.ndarray
    covariance_root: np.ndarray
    residual_squares: float
    total_squares: float

    @property
    def supports_inference(self) -> bool:
        """Whether the solution is unique and has positive residual variance."""
        return (
            self.rank == len(self.coefficients) < self.n and self.residual_squares > 0
        )


def compress_design(
    df: DataFrame,
    design: Design,
    target: Column | None = None,
    part: Column | None = None,
) -> dict[int, CompressedDesign]:
    """Compute the R factor of the design matrix, with ``target`` as the last column if given.

    Return one factor per value of ``part``, a small integer grouping key that defaults to 0.
    """
    columns, layout = design.pack()
    columns.append((lit(0) if part is None else part).alias("part"))
    if target is not None:
        columns.append(target.cast("double").alias("target"))

    def factorise(batch: pa.RecordBatch) -> dict:
        matrix, group_ids = layout.matrix(batch), batch.column("part").to_numpy()
        if "target" in batch.column_names:
            matrix = np.column_stack([matrix, batch.column("target").to_numpy()])
        groups = {
            int(group_id): matrix[group_ids == group_id]
            for group_id in np.unique(group_ids)
        }
        return {
            group_id: (len(rows), np.linalg.qr(rows, "r"))
            for group_id, rows in groups.items()
        }

    def merge_factors(left: dict, right: dict) -> dict:
        merged = {**left, **right}
        for group_id in left.keys() & right.keys():
            (n_a, a), (n_b, b) = left[group_id], right[group_id]
            merged[group_id] = (n_a + n_b, np.linalg.qr(np.vstack([a, b]), "r"))
        return merged

    factors = tree_reduce_batches(df.select(*columns), factorise, merge_factors) or {}
    return {
        group_id: CompressedDesign(*factors[group_id]) for group_id in sorted(factors)
    }


def solve_least_squares(
    predictors: np.ndarray, target: np.ndarray, n: int = 0
) -> LinearFit:
    """Solve least squares by SVD, given a compressed design representing ``n`` observations.

    The first column of ``predictors`` must be the intercept.
    """
    norms = np.linalg.norm(predictors, axis=0)
    norms[norms == 0] = 1
    u, singular_values, vt = np.linalg.svd(predictors / norms, full_matrices=False)
    rank = int(np.sum(singular_values > _RANK_TOLERANCE * singular_values[0]))
    inverse = vt[:rank].T / singular_values[:rank] / norms[:, None]
    coefficients = inverse @ (u[:, :rank].T @ target)

    def sum_squares(residuals: np.ndarray) -> float:
        is_negligible = np.linalg.norm(residuals) <= _RANK_TOLERANCE * np.linalg.norm(
            target
        )
        return 0.0 if is_negligible else float(residuals @ residuals)

    unit_intercept = predictors[:, 0] / norms[0]
    return LinearFit(
        n=n,
        rank=rank,
        coefficients=coefficients,
        covariance_root=inverse @ vt[:rank],
        residual_squares=sum_squares(target - predictors @ coefficients),
        total_squares=sum_squares(target - unit_intercept * (unit_intercept @ target)),
    )


def fit_least_squares_by(
    df: DataFrame, target: Column, design: Design, part: Column | None
) -> dict[int, LinearFit]:
    """Fit one OLS model per value of ``part``, using rows with a non-null target."""
    groups = compress_design(df.filter(target.isNotNull()), design, target, part)
    return {
        group_id: solve_least_squares(rows[:, :-1], rows[:, -1], n)
        for group_id, (n, rows) in groups.items()
    }


def fit_least_squares(
    df: DataFrame, target: Column, design: Design
) -> LinearFit | None:
    """Fit an OLS model on rows with a non-null target. Return None if there are no such rows."""
    return fit_least_squares_by(df, target, design, None).get(0)


def coefficient_table(
    spark: SparkSession,
    design: Design,
    fit: LinearFit | None,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return each term's coefficient, standard error, t-test and confidence interval.

    Each row also includes the model's R-squared. All statistics except ``n`` are null if the fit
    does not support inference.
    """
    n = fit.n if fit else 0
    rows = [(term, None, None, None, n, None, None) for term in design.names]
    if fit and fit.supports_inference:
        dof = n - fit.rank
        std_errors = np.sqrt(fit.residual_squares / dof) * np.linalg.norm(
            fit.covariance_root, axis=1
        )
        unexplained_ratio = fit.residual_squares / fit.total_squares
        model_stats = (
            dof,
            n,
            1 - unexplained_ratio,
            1 - unexplained_ratio * (n - 1) / dof,
        )
        rows = [
            (*term, *model_stats)
            for term in zip(design.names, fit.coefficients, std_errors)
        ]
    schema = """term string, coefficient double, std_error double, dof bigint, n bigint,
                r2 double, adjusted_r2 double"""
    coefficient = col("coefficient")
    std_error = col("std_error")
    margin = col("margin")
    terms_df = create_small_dataframe(spark, rows, schema).withColumns(
        {
            "t_stat": coefficient / std_error,
            "margin": t_critical("dof", confidence) * std_error,
        }
    )
    return terms_df.select(
        "term",
        coefficient,
        std_error,
        "t_stat",
        t_two_sided("t_stat", "dof").alias("p_value"),
        (coefficient - margin).alias("ci_low"),
        (coefficient + margin).alias("ci_high"),
        "n",
        "r2",
        "adjusted_r2",
    )
