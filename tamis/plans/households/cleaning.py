"""Household survey cleaning. It is only a projection, so every analysis applies it on read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, isnotnull

from tamis.functions.columns import alias_columns
from tamis.functions.numeric import positive_or_null, nullify_codes, nullify_unlisted
from tamis.sources.tables import Output, read_table

KEY = "id_menage"
SIZE = "taille_menage"
AGE = "age_chef"
EDUCATION = "education_chef"
INCOME = "revenu_mensuel_fcfa"
SPENDING = "depenses_mensuelles_fcfa"
SERVICE_COLUMNS = ("acces_electricite", "acces_internet", "utilise_mobile_money")

# Questionnaire codes: education levels from lowest to highest, the valid answers to a yes/no
# question, the two area types, and the sentinel household size for "does not know".
EDUCATION_LEVELS = ("Aucun", "Coranique", "Primaire", "Secondaire", "Supérieur")
YES, NO = "Oui", "Non"
URBAN, RURAL = "Urbain", "Rural"
UNKNOWN_SIZE_CODE = 99


def _cleaning_expressions() -> dict[str, Column]:
    return {
        SIZE: positive_or_null(nullify_codes(SIZE, [UNKNOWN_SIZE_CODE])),
        EDUCATION: nullify_unlisted(EDUCATION, EDUCATION_LEVELS),
        **{name: positive_or_null(name) for name in (AGE, INCOME, SPENDING)},
        **{name: nullify_unlisted(name, [YES, NO]) for name in SERVICE_COLUMNS},
    }


def clean_households(raw_df: DataFrame) -> DataFrame:
    """Set sentinel codes and invalid answers to null, in batch or streaming. No row is dropped."""
    return raw_df.withColumns(_cleaning_expressions())


def load_households(spark: SparkSession, source: str) -> DataFrame:
    """Read and clean the household table."""
    return clean_households(read_table(spark, source, "menages"))


def household_clean(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned households, with an audit log counting the nullified values per column."""
    raw_df = read_table(spark, source, "menages")
    cleaned_cols = _cleaning_expressions()
    nullified_flags = {
        f"{name}_voided": isnotnull(name) & expr.isNull()
        for name, expr in cleaned_cols.items()
    }
    flagged_df = raw_df.select("*", *alias_columns(nullified_flags)).withColumns(
        cleaned_cols
    )
    audit_metrics = {flag: count_if(flag) for flag in nullified_flags}
    store = Output(spark, output)
    return store.publish_with_journal(
        "household_clean", flagged_df, audit_metrics, raw_df.columns
    )
