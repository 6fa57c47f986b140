"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tamis.sources.files import create_temporary_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Up to this row count, a single task is faster than a shuffle.
SMALL_ROWS = 100_000


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    current_folder = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or current_folder
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tamis-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if current_folder is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the checkpoint folder, deleted when the application exits."""
    return create_temporary_folder(spark, get_checkpoint_folder(spark))


def materialise(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialise a row-level table as Parquet, which is cheaper to reread than a checkpoint."""
    spark = frame.sparkSession
    folder = create_scratch_folder(spark)
    frame.write.parquet(folder, mode="append", partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(folder)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a reliable checkpoint, preserving its partitioning."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def measure(frame: DataFrame, *aggregates: Column) -> tuple[Any, ...]:
    """Checkpoint the DataFrame and return it, followed by aggregates observed in the same pass."""
    observation = Observation()
    names = [f"measure_{i}" for i in range(len(aggregates))]
    metrics = [aggregate.alias(name) for aggregate, name in zip(aggregates, names)]
    checkpointed = checkpoint(frame.observe(observation, *metrics))
    values = observation.get
    return checkpointed, *(values[name] for name in names)


def is_small(n_rows: int) -> bool:
    """Return whether the row count is small enough to be best processed in a single task."""
    return n_rows <= SMALL_ROWS


def checkpoint_summary(frame: DataFrame) -> DataFrame:
    """Checkpoint a summary table; if small, coalesce to one partition to avoid later shuffles."""
    checkpointed, n_rows = measure(frame, count("*"))
    return checkpointed.coalesce(1) if is_small(n_rows) else checkpointed
