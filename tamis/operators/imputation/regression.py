"""Linear regression imputation: chained equations and multiple imputation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, lit, zeroifnull

from tamis.functions.aggregates import variance
from tamis.functions.columns import stack, total
from tamis.functions.draws import DEFAULT_SEED, standard_normal
from tamis.operators.features.design import Design, fit_design
from tamis.operators.lookup import summarise, with_group_statistics
from tamis.operators.models.least_squares import (
    CompressedDesign,
    compress_design,
    fit_least_squares,
    solve_least_squares,
)
from tamis.sources.checkpoints import checkpoint_summary

MAX_CHAINED_VARIABLES = 10


def _fit_chained_equations(
    groups: Mapping[int, CompressedDesign], n_variables: int, n_iterations: int
) -> list[dict]:
    """Return each variable's imputation coefficients, keyed by the patterns where it is missing.

    A missingness pattern is a bitmask: bit ``v`` is set if variable ``v`` (design term ``v + 1``)
    is missing.
    """
    variables = range(n_variables)
    missing_masks = [[mask for mask in groups if mask >> v & 1] for v in variables]
    observed_masks = [[mask for mask in groups if not mask >> v & 1] for v in variables]
    imputable = [v for v in variables if observed_masks[v] and missing_masks[v]]

    # transforms[mask] is the linear map from a row with that pattern to its imputed row.
    transforms = {mask: np.eye(group.rows.shape[1]) for mask, group in groups.items()}
    for v in imputable:
        observed = np.vstack([groups[mask].rows for mask in observed_masks[v]])
        for mask in missing_masks[v]:
            transforms[mask][0, v + 1] = (
                observed[:, 0] @ observed[:, v + 1] / (observed[:, 0] @ observed[:, 0])
            )

    imputable.sort(key=lambda v: sum(groups[mask].n for mask in missing_masks[v]))
    for v in imputable * n_iterations:
        observed = np.vstack(
            [groups[mask].rows @ transforms[mask] for mask in observed_masks[v]]
        )
        predictors = np.delete(np.arange(observed.shape[1]), v + 1)
        coefficients = solve_least_squares(
            observed[:, predictors], observed[:, v + 1]
        ).coefficients
        for mask in missing_masks[v]:
            transforms[mask][:, v + 1] = transforms[mask][:, predictors] @ coefficients
    return [
        {
            mask: transforms[mask][:, v + 1]
            for mask in missing_masks[v]
            if v in imputable
        }
        for v in variables
    ]


def chained_predictions(
    df: DataFrame,
    variables: Mapping[str, Column],
    factors: Sequence[str],
    n_iterations: int = 10,
    max_variables: int = MAX_CHAINED_VARIABLES,
) -> dict[str, Column]:
    """Return an expression per variable that predicts its missing values by chained equations.

    Missing values are initialised to the mean. Each iteration regresses every variable on the
    factors and the current values of the other variables, then updates its imputed values.
    Variables with the fewest missing values are processed first.

    Within a missingness pattern, imputed values are linear functions of the observed ones, so one
    scan compresses each pattern's rows to a small matrix and all iterations run on those matrices.
    The number of patterns can double with each variable, so exceeding ``max_variables`` raises
    ``ValueError``.
    """
    if len(variables) > max_variables:
        raise ValueError(
            f"{len(variables)} variables exceed max_variables={max_variables}"
        )
    mask = total(
        [x.isNull().cast("int") * 2**bit for bit, x in enumerate(variables.values())]
    )
    design = fit_design(
        df, {name: zeroifnull(x) for name, x in variables.items()}, factors
    )
    models = _fit_chained_equations(
        compress_design(df, design, part=mask), len(variables), n_iterations
    )
    return {
        name: design.predict_by(mask, coefficients)
        for name, coefficients in zip(variables, models)
    }


def multiple_imputations(
    df: DataFrame,
    key: str,
    value: Column,
    design: Design,
    n_imputations: int = 5,
    seed: int = DEFAULT_SEED,
) -> list[Column]:
    """Return ``n_imputations`` posterior predictive draws for imputing ``value``.

    Each samples the residual variance and coefficients from their posterior, then adds row noise.
    """
    fit = fit_least_squares(df, value, design)
    if fit is None:
        return [lit(None).cast("double")] * n_imputations
    rng = np.random.default_rng(seed)
    dof = fit.n - fit.rank
    draws = []
    for i in range(n_imputations):
        sd = float(np.sqrt(fit.residual_squares / rng.chisquare(dof))) if dof else 0.0
        perturbation = (
            sd * fit.covariance_root @ rng.standard_normal(len(fit.coefficients))
        )
        noise = sd * standard_normal(key, (seed, i))
        draws.append(design.predict(fit.coefficients + perturbation) + noise)
    return draws


def pool_means(
    df: DataFrame, imputed_cols: Sequence[Column], was_missing: Column
) -> DataFrame:
    """Compute the mean of each imputed column and pool the estimates using Rubin's rules."""
    numbered = list(enumerate(imputed_cols, start=1))
    long_df = df.select(
        was_missing.alias("missing"), stack(numbered, "imputation_no", "value")
    )
    estimates = summarise(
        long_df,
        ["imputation_no"],
        n=count("*"),
        n_imputed=count_if(col("missing") & isnotnull("value")),
        estimate=avg("value"),
        within_variance=variance("value") / count("*"),
    )
    imputation_ids = df.sparkSession.range(1, len(imputed_cols) + 1, numPartitions=1)
    all_estimates = imputation_ids.selectExpr("int(id) AS imputation_no").join(
        estimates, "imputation_no", "left"
    )
    between_variance = variance("estimate")
    return with_group_statistics(
        checkpoint_summary(all_estimates.fillna(0, ["n", "n_imputed"])),
        pooled_estimate=avg("estimate"),
        between_variance=between_variance,
        total_variance=avg("within_variance")
        + (1 + 1 / len(imputed_cols)) * between_variance,
    )
