"""Principal component analysis of standardised columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tamis.functions.columns import alias_columns
from tamis.functions.numeric import linear_combination, percent
from tamis.operators.features.design import Design
from tamis.operators.features.scaling import standardise
from tamis.operators.models.least_squares import compress_design
from tamis.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class PrincipalAxes:
    """A fitted PCA model, with components ordered by decreasing explained variance.

    Each row of ``loadings`` is a unit vector whose largest-magnitude entry is positive.
    Fitting on fewer than two rows yields no components.
    """

    variables: Mapping[str, Column]
    variances: np.ndarray
    loadings: np.ndarray

    def project(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and the principal component scores ``pc1``, ``pc2`` and so on."""
        scaled_df, components = (
            df.select(*keep_cols, *alias_columns(self.variables)),
            self.loadings,
        )
        if not len(components):
            scaled_df, components = scaled_df.limit(0), np.eye(len(self.variables))
        scores = (
            linear_combination(self.variables, component) for component in components
        )
        return scaled_df.select(
            *keep_cols,
            *(x.alias(f"pc{axis}") for axis, x in enumerate(scores, start=1)),
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a row per component and variable, with Kaiser and 80% variance retention flags."""
        cumulative = np.concatenate([[0.0], np.cumsum(self.variances)])
        rows = [
            (axis + 1, name, variance, cumulative[axis], cumulative[axis + 1], loading)
            for axis, (variance, component) in enumerate(
                zip(self.variances, self.loadings)
            )
            for name, loading in zip(self.variables, component)
        ]
        schema = """axis int, variable string, eigenvalue double, earlier double, so_far double,
                    loading double"""
        total_variance = lit(float(cumulative[-1]))
        return create_small_dataframe(spark, rows, schema).select(
            "axis",
            "variable",
            "eigenvalue",
            percent("eigenvalue", total_variance).alias("pct_variance"),
            percent("so_far", total_variance).alias("cumulative_pct"),
            expr("eigenvalue > 1 AS keep_kaiser"),
            (percent("earlier", total_variance) < 80).alias("keep_80"),
            "loading",
            expr("loading * sqrt(eigenvalue) AS correlation"),
        )


def fit_principal_axes(df: DataFrame, features: Mapping[str, Column]) -> PrincipalAxes:
    """Standardise the named non-null features and fit PCA, using two scans."""
    variables, n_rows = standardise(df, features)
    if n_rows < 2:
        return PrincipalAxes(variables, np.empty(0), np.empty((0, len(features))))
    # The first column is the intercept, so the R factor below its first row is already centred.
    _, singular_values, components = np.linalg.svd(
        compress_design(df, Design(variables))[0].rows[1:, 1:]
    )
    variances = np.pad(
        singular_values**2 / (n_rows - 1), (0, len(features) - len(singular_values))
    )
    largest_loadings = np.take_along_axis(
        components, np.abs(components).argmax(axis=1)[:, None], axis=1
    )
    return PrincipalAxes(variables, variances, components * np.sign(largest_loadings))
