"""Column-level profiling of the raw tables, before cleaning."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from tamis.operators.imputation.triage import (
    RARE_MISSING_THRESHOLD,
    apply_actions,
    choose_actions,
    compute_missing_stats,
)
from tamis.operators.profiling import (
    SPARSE_THRESHOLD,
    profile_columns,
    summarise_numeric_columns,
    summarise_text_columns,
)
from tamis.plans.households.cleaning import clean_households
from tamis.session import run_concurrently
from tamis.sources.tables import Output, read_table, create_small_dataframe

DATA_SETS = ("ventes", "meteo", "menages", "etudiants", "clients_mobile")


def _read_tables(
    spark: SparkSession, source: str, tables: Sequence[str]
) -> dict[str, DataFrame]:
    return {table: read_table(spark, source, table) for table in tables}


def raw_column_profile(
    spark: SparkSession,
    source: str,
    tables: Sequence[str] = (*DATA_SETS, "regions_ref"),
) -> DataFrame:
    """Profile every column: type, missing values, distinct values and a sample value."""
    return profile_columns(_read_tables(spark, source, tables))


def missing_data_triage(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tables: Sequence[str] = ("clients_mobile", "etudiants", "menages"),
    sparse_threshold: float = SPARSE_THRESHOLD,
    rare_threshold: float = RARE_MISSING_THRESHOLD,
    keep: Collection[str] = (),
) -> DataFrame:
    """Handle missing values according to each column's null rate and report the actions taken.

    Drop sparse columns, drop rows with nulls in mostly complete columns, and flag other nulls.
    Each result is written to ``TABLE_reduced``. Columns listed in ``keep`` are never dropped.
    Households are cleaned first so that their sentinel values count as missing.
    """
    store = Output(spark, output)

    def triage_table(table: str) -> list[tuple]:
        raw_df = read_table(spark, source, table)
        df = clean_households(raw_df) if table == "menages" else raw_df
        before = compute_missing_stats(df)
        actions = choose_actions(before, sparse_threshold, rare_threshold, keep)
        after = compute_missing_stats(
            store.publish(f"{table}_reduced", apply_actions(df, actions))
        )
        dropped_stats = (max(stats.n_rows for stats in after.values()), None, None)
        return [
            (table, c, actions[c], *before[c], *after.get(c, dropped_stats))
            for c in df.columns
        ]

    schema = """table_name string, column_name string, action string,
        n_rows bigint, n_missing bigint, mean_before double,
        n_rows_after bigint, n_missing_after bigint, mean_after double"""
    return create_small_dataframe(
        spark, sum(run_concurrently(spark, triage_table, tables), []), schema
    )


def numeric_column_summary(
    spark: SparkSession, source: str, tables: Sequence[str] = DATA_SETS
) -> DataFrame:
    """Summarise every numeric column to help detect invalid values and skewness."""
    return summarise_numeric_columns(_read_tables(spark, source, tables))


def text_column_summary(
    spark: SparkSession, source: str, tables: Sequence[str] = DATA_SETS
) -> DataFrame:
    """Compute the count, distinct count and mode of every string column."""
    return summarise_text_columns(_read_tables(spark, source, tables))
