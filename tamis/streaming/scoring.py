"""Streaming model scoring for household survey responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamis.operators.models.logistic import LogisticModel
from tamis.plans.households.cleaning import KEY, clean_households
from tamis.plans.households.models import MOBILE_MONEY_SCORER, store_mobile_money_scorer
from tamis.sources.tables import FILES_PER_BATCH, Output, stream_table
from tamis.streaming.runs import run_available_now


def stream_household_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Apply the saved mobile-money model to raw household rows as they arrive.

    Uses the model that ``mobile_money_model`` saves in the same output folder, training it first if
    it is missing. The file sink's commit log ensures exactly-once output, even across restarts.
    """
    store = Output(spark, output)
    if not store.has(MOBILE_MONEY_SCORER):
        store_mobile_money_scorer(spark, source, store)
    model = LogisticModel.load(store, MOBILE_MONEY_SCORER)
    sink_path = store.path("stream_household_scoring")
    households = clean_households(
        stream_table(spark, source, "menages", files_per_batch)
    )
    scores = model.transform(households).select(KEY, "probability", "predicted")
    writer = scores.writeStream.format("parquet").option("path", sink_path)
    run_available_now(writer, store, "stream_household_scoring")
    return spark.read.schema(scores.schema).parquet(sink_path)
