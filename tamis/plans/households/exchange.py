"""Ingestion of the field teams' files and export of extracts for analysts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, isnull, lit, when

from tamis.functions.aggregates import sum_or_zero
from tamis.functions.columns import stack
from tamis.functions.numeric import ordinal_encode
from tamis.operators.duplicates import count_duplicates_by_table
from tamis.operators.lookup import summarise
from tamis.plans.households.cleaning import (
    EDUCATION,
    EDUCATION_LEVELS,
    INCOME,
    KEY,
    SIZE,
    load_households,
)
from tamis.sources.delimited import Dialect, import_files
from tamis.sources.files import get_data_size
from tamis.sources.formats import FILE_FORMATS, export
from tamis.sources.tables import Output, read_table, create_small_dataframe

# Format of the field teams' files: schema, French number and date formats, and null markers.
FIELD_COLUMNS = {
    "id": "string",
    "region": "string",
    "revenu": "double",
    "date_enquete": "date",
    "taille": "int",
}
FIELD_DIALECT = Dialect(
    separator=";",
    decimal_mark=",",
    grouping_marks=" \N{NO-BREAK SPACE}",
    date_layouts=("d/m/y",),
    missing=("", "NSP", "ND", "-"),
    missing_in={"taille": ("99",)},
)


def survey_csv_import(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    dialect: Dialect = FIELD_DIALECT,
) -> DataFrame:
    """Import the field teams' CSV files, with mixed encodings and title lines, as one typed table.

    Files without a header and lines with the wrong number of fields are quarantined and counted.
    """
    files_df = read_table(spark, source, "fichiers_enquete")
    import_result = import_files(
        files_df, "id_fichier", "contenu", FIELD_COLUMNS, dialect
    )
    return import_result.publish(Output(spark, output), "survey_csv_import")


def household_format_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the cleaned households as CSV, JSON and Parquet, and validate each round trip."""
    store = Output(spark, output)
    clean_df = load_households(spark, source)
    paths = {name: store.path(f"households_{name}") for name in FILE_FORMATS}
    round_trip_dfs = {
        name: export(clean_df, path, name) for name, path in paths.items()
    }
    counts_df = count_duplicates_by_table({"original": clean_df, **round_trip_dfs})
    unpivot_expr = stack([(name, col(name)) for name in paths], "file_format", "copies")
    unpivoted_df = counts_df.select(KEY, INCOME, "original", unpivot_expr)
    copies = col("copies")
    metrics_df = summarise(
        unpivoted_df,
        ["file_format"],
        n_rows=F.sum(copies),
        n_income_missing=sum_or_zero(when(isnull(INCOME), copies)),
        income_total=sum_or_zero(copies * col(INCOME)),
        n_differing=count_distinct(when(copies != col("original"), col(KEY))),
    )
    sizes = [(name, get_data_size(spark, path)) for name, path in paths.items()]
    sizes_df = create_small_dataframe(
        spark, sizes, "file_format string, size_bytes bigint"
    )
    report_df = metrics_df.join(sizes_df, "file_format", "right").fillna(0)
    return store.publish("household_format_export", report_df)


def household_text_filter(
    spark: SparkSession,
    source: str,
    condition: str = "milieu = 'Rural' AND taille_menage > 15",
    columns: Sequence[str] = (KEY, "region", SIZE, INCOME, "secondary_or_more"),
) -> DataFrame:
    """Filter households by a SQL condition, which defaults to large rural households."""
    has_secondary = ordinal_encode(
        EDUCATION, EDUCATION_LEVELS
    ) >= EDUCATION_LEVELS.index("Secondaire")
    households_df = load_households(spark, source)
    flagged_df = households_df.withColumn(
        "secondary_or_more", coalesce(has_secondary, lit(False))
    )
    return flagged_df.filter(condition).select(*columns)
