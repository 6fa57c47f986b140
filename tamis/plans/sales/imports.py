"""Ingest large CSV exports from legacy point-of-sale systems."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tamis.functions.text import extract_number
from tamis.plans.sales.cleaning import DATE_FORMATS
from tamis.sources.delimited import Dialect, FieldType, read_csv
from tamis.sources.tables import Output

TILL_DIALECT = Dialect(
    separator=";",
    decimal_mark=",",
    grouping_marks=" \N{NO-BREAK SPACE}",
    date_layouts=DATE_FORMATS,
    missing=("", "ND", "NSP", "-"),
    padded=False,
    exponents=True,
)
TILL_COLUMNS = {
    "id_transaction": "string",
    "date_vente": "date",
    "region": "string",
    "produit": "string",
    "prix_unitaire": extract_number,
    "quantite": "double",
}


def import_till_csv(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    columns: Mapping[str, FieldType] = TILL_COLUMNS,
    dialect: Dialect = TILL_DIALECT,
    encoding: str = "ISO-8859-1",
    title_lines: int = 2,
) -> DataFrame:
    """Import a folder of French-locale CSV exports of any size into the ``till_csv_import`` table.

    Lines with the wrong number of fields are quarantined in ``till_csv_import_rejects`` and counted
    in ``till_csv_import_journal``. A rerun overwrites all three tables.
    """
    import_result = read_csv(spark, folder, columns, dialect, encoding, title_lines)
    return import_result.publish(Output(spark, output), "till_csv_import")
