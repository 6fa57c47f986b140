"""Streaming aggregations over the point-of-sale export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from tamis.functions.aggregates import sum_or_zero
from tamis.functions.numeric import clip
from tamis.operators.duplicates import hash_row
from tamis.operators.lookup import summarise
from tamis.plans.sales.cleaning import (
    drop_ingestion_metadata,
    valid_quantity,
    with_types,
)
from tamis.session import using_settings
from tamis.sources.tables import FILES_PER_BATCH, Output, stream_table
from tamis.streaming.runs import LARGE_STATE_SETTINGS, SnapshotTable, run_available_now

_DAILY_KEYS = ["date_vente", "region"]
_REVENUE_SCHEMA = """
    date_vente date, region string, n_transactions bigint, n_valued bigint, takings double"""


def stream_quantity_total(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a running total of the quantities sold, reading the export in micro-batches."""
    totals = summarise(
        drop_ingestion_metadata(stream_table(spark, source, "ventes", files_per_batch)),
        n_rows=count("*"),
        n_quantities=count("quantite"),
        total_quantity=sum_or_zero(clip("quantite", lower=0.0)),
    )
    store = Output(spark, output)
    snapshots = SnapshotTable(store, "stream_quantity_total", totals.schema.toDDL())
    writer = totals.writeStream.outputMode("complete").foreachBatch(snapshots.write)
    run_available_now(writer, store, "stream_quantity_total")
    # Summing the single-row snapshot gives zeros when no file has arrived yet.
    return summarise(
        snapshots.latest(), **{name: sum_or_zero(name) for name in totals.columns}
    )


def _deduplicate_sales(raw_df: DataFrame) -> DataFrame:
    """Deduplicate the stream, returning the hash, date, region and revenue of each sale.

    Duplicates can arrive arbitrarily late, so there is no watermark and every sale's hash stays in
    the state store. Only the returned columns are shuffled.
    """
    payload = drop_ingestion_metadata(raw_df)
    sales = with_types(payload.withColumn("sale", hash_row(payload.columns)))
    revenue = col("prix_unitaire") * valid_quantity()
    return sales.select("sale", *_DAILY_KEYS, revenue.alias("takings")).dropDuplicates(
        ["sale"]
    )


def stream_daily_takings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain daily revenue per region, handling duplicate imports and late-arriving rows.

    Sales excluded for a missing date or region are counted in ``daily_takings_left_out``.
    """
    store = Output(spark, output)
    snapshots = SnapshotTable(store, "stream_daily_takings", _REVENUE_SCHEMA)

    def update_daily_totals(batch_df: DataFrame, batch_id: int) -> None:
        measures = {
            "n_transactions": count("*"),
            "n_valued": count("takings"),
            "takings": sum_or_zero("takings"),
        }
        batch_totals = summarise(batch_df, _DAILY_KEYS, **measures)
        combined = batch_totals.unionByName(snapshots.latest(before=batch_id))
        snapshots.write(
            summarise(
                combined, _DAILY_KEYS, **{name: F.sum(name) for name in measures}
            ),
            batch_id,
        )

    sales = _deduplicate_sales(stream_table(spark, source, "ventes", files_per_batch))
    writer = sales.writeStream.outputMode("append").foreachBatch(update_daily_totals)
    with using_settings(spark, LARGE_STATE_SETTINGS):
        run_available_now(writer, store, "stream_daily_takings")

    daily_totals = snapshots.latest()
    reason = when(isnull("date_vente"), "no_date").when(isnull("region"), "no_region")
    excluded = daily_totals.withColumn("reason", reason).dropna(subset="reason")
    counts = summarise(excluded, ["reason"], n=F.sum("n_transactions"))
    store.publish("daily_takings_left_out", counts)
    return daily_totals.dropna(subset=_DAILY_KEYS)
