"""Measure how much data leakage from feature selection inflates cross-validation accuracy."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_position,
    col,
    count,
    lit,
    transform,
    zeroifnull,
    zip_with,
)

from tamis.functions.aggregates import share_where
from tamis.functions.columns import constant_array
from tamis.functions.draws import DEFAULT_SEED
from tamis.functions.numeric import finite_or_null
from tamis.operators.features.encoding import fit_one_hot_encodings
from tamis.operators.features.selection import fit_feature_selection, select_features
from tamis.operators.sampling import FOLDS, stratified_split
from tamis.session import run_concurrently
from tamis.sources.checkpoints import materialise
from tamis.sources.tables import create_small_dataframe

PROTOCOLS = ("selected_before_folds", "selected_inside_folds")


def _fit_classifier(
    train_df: DataFrame, features_col: str, feature_indices: Sequence[int]
) -> Column:
    """Fit a multinomial logistic regression and return an expression that predicts ``_class``.

    Only the selected features are used, with null and non-finite values imputed as 0.
    """
    n_rows = train_df.count()
    if not n_rows or not feature_indices:
        return lit(None)
    selected = select_features(features_col, feature_indices).cast("array<double>")
    features = transform(selected, lambda value: zeroifnull(finite_or_null(value)))
    regression = LogisticRegression(
        labelCol="_class",
        family="multinomial",
        regParam=1 / n_rows,
        standardization=False,
        tol=1e-4,
    )
    model = regression.fit(
        train_df.select("_class", array_to_vector(features).alias("features"))
    )

    def compute_margin(weights: Column) -> Column:
        terms = zip_with(weights, array_append(features, 1.0), lambda w, x: w * x)
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    coefficients = np.column_stack(
        [model.coefficientMatrix.toArray(), model.interceptVector.toArray()]
    )
    margins = transform(
        constant_array(coefficients.tolist(), "array<double>"), compute_margin
    )
    return array_position(margins, array_max(margins)) - 1


def selection_accuracies(
    df: DataFrame,
    key: str,
    features_col: str,
    label_col: str,
    top_k: int,
    n_folds: int = FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each fold's size ``n`` and ``accuracy`` under both feature selection ``PROTOCOLS``.

    Selecting features before splitting leaks validation rows into the selection; selecting within
    each fold does not. Rows with a null key, label or feature array are dropped.
    """
    labelled_df = df.select(key, features_col, label_col).dropna()
    (label_encoding,) = fit_one_hot_encodings(
        labelled_df, [label_col], drop_first=False
    )
    split_df = stratified_split(
        labelled_df, key, [label_col], test_share=0, folds=n_folds, seed=seed
    )
    encoded_df = materialise(
        split_df.select(
            features_col, "fold", (label_encoding.index - 1).alias("_class")
        )
    )
    global_indices = fit_feature_selection(encoded_df, features_col, "_class", top_k)

    def score_fold(trial: tuple[str, int]) -> tuple:
        protocol, fold = trial
        train_df = encoded_df.filter(col("fold") != fold)
        validation_df = encoded_df.filter(col("fold") == fold)
        has_leakage = protocol == "selected_before_folds"
        feature_indices = (
            global_indices
            if has_leakage
            else fit_feature_selection(train_df, features_col, "_class", top_k)
        )
        is_correct = _fit_classifier(train_df, features_col, feature_indices) == col(
            "_class"
        )
        return (
            *trial,
            *validation_df.select(count("*"), share_where(is_correct)).first(),
        )

    scores = run_concurrently(
        df.sparkSession, score_fold, list(product(PROTOCOLS, range(n_folds)))
    )
    schema = "protocol string, fold int, n bigint, accuracy double"
    return create_small_dataframe(df.sparkSession, scores, schema)
