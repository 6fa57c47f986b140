"""Household-level feature engineering for models and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, ln

from tamis.functions.columns import alias_columns
from tamis.functions.numeric import bucketize, ordinal_encode
from tamis.operators.features.encoding import MAX_LEVELS, fit_one_hot_encodings
from tamis.operators.features.power import fit_yeo_johnson
from tamis.operators.features.scaling import fit_scalers, bin_by_quantile
from tamis.plans.households.cleaning import (
    AGE,
    EDUCATION,
    EDUCATION_LEVELS,
    INCOME,
    KEY,
    SIZE,
    SPENDING,
    URBAN,
    YES,
    load_households,
)
from tamis.plans.households.income import load_incomes

# Age bin edges and labels. Each bin includes its upper edge, despite its label.
AGE_EDGES = (0, 30, 45, 60, 120)
AGE_BANDS = ("<30", "30-44", "45-59", "60+")

LIVING_STANDARDS = ("bas", "moyen", "élevé")


def household_derived_features(spark: SparkSession, source: str) -> DataFrame:
    """Derive ratio, log, age band, interaction and missing-indicator features per household."""
    income, spending = col(INCOME), col(SPENDING)
    is_urban_with_internet = (col("milieu") == URBAN) & col(
        "acces_internet"
    ).eqNullSafe(YES)
    features = {
        "epargne": income - spending,
        "revenu_par_personne": income / col(SIZE),
        "taux_depense": spending / income,
        "taux_epargne": 1 - spending / income,
        "log_revenu": ln(income),
        "log_depenses": ln(spending),
        "tranche_age": bucketize(AGE, AGE_EDGES, AGE_BANDS),
        "urbain_x_internet": is_urban_with_internet.cast("int"),
        "revenu_manquant": income.isNull().cast("int"),
    }
    return load_households(spark, source).select(KEY, *alias_columns(features))


def living_standard_terciles(spark: SparkSession, source: str) -> DataFrame:
    """Bin households into three living standards by per capita income tercile."""
    per_capita_income = (col(INCOME) / col(SIZE)).alias("revenu_par_tete")
    df = load_households(spark, source).select(KEY, per_capita_income)
    living_standard = bin_by_quantile(df, "revenu_par_tete", LIVING_STANDARDS)
    return df.withColumn("niveau_vie", living_standard)


def household_category_encoding(
    spark: SparkSession, source: str, max_levels: int = MAX_LEVELS
) -> DataFrame:
    """One-hot encode area and region, and ordinal encode education.

    Each array column lists its indicator names, in order, under the ``names`` metadata key. Columns
    with more than ``max_levels`` levels are rejected, since every row stores one value per level.
    """
    households = load_households(spark, source)
    one_hot_columns = (
        encoding.vector.alias(
            f"{encoding.column}_indicators", metadata={"names": encoding.names}
        )
        for encoding in fit_one_hot_encodings(
            households, ["milieu", "region"], max_levels=max_levels
        )
    )
    education = ordinal_encode(EDUCATION, EDUCATION_LEVELS).alias("education_ord")
    return households.select(KEY, *one_hot_columns, education)


def income_scalers(spark: SparkSession, source: str) -> DataFrame:
    """Apply standard, min-max and robust scaling to income."""
    incomes = load_incomes(spark, source)
    scalers = fit_scalers(incomes, "income")
    return incomes.withColumns(
        {name: scaler.apply("income") for name, scaler in scalers.items()}
    )


def income_power_transform(spark: SparkSession, source: str) -> DataFrame:
    """Reduce income skewness with a fitted Yeo-Johnson transform, then standardise the result."""
    incomes = load_incomes(spark, source)
    transformer = fit_yeo_johnson(incomes, "income")
    return incomes.withColumns(
        {
            "exponent": lit(transformer.exponent),
            "transformed": transformer.apply("income"),
        }
    )
