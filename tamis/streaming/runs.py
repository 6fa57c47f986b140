"""Run streaming queries over the available data and store small results as snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tamis.sources.files import child, list_complete_subfolders
from tamis.sources.tables import Output, create_small_dataframe

# Keep state in RocksDB on executor disks instead of on the heap, and checkpoint only the changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_now(writer: DataStreamWriter, output: Output, name: str) -> None:
    """Process all data that has arrived since the named stream's last checkpoint, then stop."""
    checkpoint_path = output.path(f"{name}_checkpoint")
    query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()


class SnapshotTable:
    """A small table stored as one full snapshot per micro-batch.

    Readers never see a partial snapshot, and a replayed batch overwrites its own snapshot.
    """

    def __init__(self, output: Output, name: str, schema: str):
        self.spark = output.spark
        self.folder = output.path(name)
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the snapshot for a micro-batch."""
        df.write.mode("overwrite").parquet(child(self.folder, f"{batch_id:012d}"))

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest complete snapshot, optionally before a batch ID; empty if none exists."""
        names = list_complete_subfolders(self.spark, self.folder)
        versions = [name for name in names if before is None or int(name) < before]
        if not versions:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            child(self.folder, versions[-1])
        )
