"""Univariate feature selection for classification, using the ANOVA F statistic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc_nulls_last,
    get,
    isnotnull,
    posexplode,
)

from tamis.functions.numeric import finite_or_null
from tamis.operators.inference.means import one_way_anova
from tamis.operators.ordering import with_row_numbers


def score_features(
    df: DataFrame, features_col: str, label_col: str, keep: int
) -> DataFrame:
    """Rank the features in an array column by F statistic and flag the top ``keep`` as selected."""
    exploded_df = df.filter(isnotnull(label_col)).select(
        label_col, posexplode(features_col).alias("feature_no", "_value")
    )
    anova_df = one_way_anova(
        exploded_df, finite_or_null("_value"), label_col, ["feature_no"]
    )
    rank = col("position")
    return with_row_numbers(anova_df, [desc_nulls_last("f_stat"), "feature_no"]).select(
        "feature_no",
        "n",
        "f_stat",
        col("f_p").alias("p_value"),
        rank.cast("int").alias("feature_rank"),
        ((rank <= keep) & isnotnull("f_stat")).alias("selected"),
    )


def fit_feature_selection(
    train_df: DataFrame, features_col: str, label_col: str, keep: int
) -> list[int]:
    """Return the selected feature indices in ascending order. Fit on training data only."""
    selected_df = (
        score_features(train_df, features_col, label_col, keep)
        .filter("selected")
        .select("feature_no")
    )
    return sorted(row.feature_no for row in selected_df.collect())


def select_features(features_col: str, indices: Sequence[int]) -> Column:
    """Select features from an array column by index. Out-of-range indices return null."""
    return array(*(get(features_col, index) for index in indices))
