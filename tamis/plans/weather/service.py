"""Ingestion of weather station API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamis.sources.nested import import_json_arrays
from tamis.sources.tables import Output, read_table

RECORD_SCHEMA = """
    id bigint,
    station struct<nom: string, coord: struct<lat: double, lon: double>>,
    mesures struct<temp: double>"""


def station_json_flatten(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flatten nested JSON API responses into one typed table of station readings.

    Malformed responses are quarantined and counted. Values are not cleaned.
    """
    responses = (
        read_table(spark, source, "reponses_api")
        .select("id_reponse", "corps")
        .distinct()
    )
    import_result = import_json_arrays(responses, "id_reponse", "corps", RECORD_SCHEMA)
    return import_result.publish(Output(spark, output), "station_json_flatten")
