"""Sales ledger: the latest raw record for each transaction, maintained by monthly upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, to_date, xxhash64
from pyspark.sql.types import StructType

from tamis.functions.numeric import nan_to_null
from tamis.operators.duplicates import count_non_null_columns
from tamis.session import using_settings
from tamis.sources.checkpoints import materialise
from tamis.sources.merged import UpsertTable
from tamis.sources.schemas import SCHEMAS, enforce_schema
from tamis.sources.tables import Output, read_with_file_schema

# One open writer per month lets each task skip the sort before a partitioned write.
_CONCURRENT_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def delivery_month() -> Column:
    """Return the row's ingestion month as a string, e.g. '2025-03'."""
    return to_date("recu_le").cast("string").substr(1, 7)


def open_ledger(spark: SparkSession, folder: str) -> UpsertTable:
    """Open the ledger. Upserts prefer latest ingestion, then fewest nulls, then highest values."""
    key, *value_columns, ingested_at = StructType.fromDDL(SCHEMAS["ventes"]).names
    precedence = [
        col(ingested_at),
        count_non_null_columns(value_columns),
        *map(col, value_columns),
    ]
    return UpsertTable(spark, folder, SCHEMAS["ventes"], key, precedence)


def merge_delivery(ledger: UpsertTable, batch_id: str, delivery: DataFrame) -> None:
    """Enforce the declared schema on one delivery and upsert it into the ledger."""
    ledger.merge(
        batch_id,
        enforce_schema(delivery, "ventes").withColumn(
            "quantite", nan_to_null("quantite")
        ),
    )


def compute_delivery_digests(raw: DataFrame) -> dict[str, str]:
    """Return an order-independent digest of the rows in each delivery, sorted by month."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*raw.columns, *map(isnull, raw.columns)).cast("decimal(20)")
    checksums = raw.groupBy(delivery_month()).agg(count("*"), F.sum(row_hash)).collect()
    return {
        month: f"{n_rows}_rows_{int(hash_sum) % 2**64:016x}"
        for month, n_rows, hash_sum in sorted(checksums)
    }


def till_monthly_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert each monthly export into a table holding the latest record for each transaction.

    A delivery is identified by its month and the digest of its rows, so reruns are idempotent:
    they skip deliveries that are already merged and resume from the first incomplete one.
    """
    out = Output(spark, output)
    raw = read_with_file_schema(spark, source, "ventes")
    ledger = open_ledger(spark, out.path("till_ledger"))
    batch_ids = {
        month: f"{month}_{digest}"
        for month, digest in compute_delivery_digests(raw).items()
    }
    if pending_months := [
        month for month, batch_id in batch_ids.items() if batch_id not in ledger.batches
    ]:
        pending_df = raw.withColumn("month", delivery_month()).filter(
            col("month").isin(pending_months)
        )
        with using_settings(spark, _CONCURRENT_WRITE_SETTINGS):
            staged_df = materialise(pending_df, partition_by="month")
        for month in pending_months:
            delivery = staged_df.filter(col("month") == month).drop("month")
            merge_delivery(ledger, batch_ids[month], delivery)
    out.publish("till_ledger_history", ledger.history())
    return ledger.read()
