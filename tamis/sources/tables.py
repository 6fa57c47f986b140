"""Read raw tables and write result tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, to_csv
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tamis.functions.columns import case_when, alias_columns
from tamis.sources.checkpoints import create_scratch_folder
from tamis.sources.files import DataFile, child, list_data_files, exists, is_complete
from tamis.sources.formats import RAW_CSV_OPTIONS
from tamis.sources.schemas import SCHEMAS

FILES_PER_BATCH = 1000

# Set to true if quoted fields in raw CSV files contain newlines. This makes files unsplittable.
MULTI_LINE_SETTING = "spark.tamis.csv.multiLine"


def _detect_format(
    spark: SparkSession, folder: str, table: str
) -> tuple[str, dict[str, str]]:
    csv_options = {
        **RAW_CSV_OPTIONS,
        "multiLine": spark.conf.get(MULTI_LINE_SETTING, "false"),
    }
    for file_format, options in (("parquet", {}), ("csv", csv_options)):
        if exists(spark, child(folder, f"{table}.{file_format}")):
            return file_format, options
    raise FileNotFoundError(f"{folder} holds neither {table}.parquet nor {table}.csv")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``TABLE.parquet``, falling back to ``TABLE.csv``; each may be a file or a folder.

    A malformed CSV line fails the read. ``import_table`` returns it as a reject instead.
    """
    file_format, options = _detect_format(spark, folder, table)
    path = child(folder, f"{table}.{file_format}")
    return spark.read.load(path, file_format, SCHEMAS[table], **options)


def import_table(spark: SparkSession, folder: str, table: str) -> ImportResult:
    """Read a raw table, returning CSV lines with a wrong field count or a bad value as rejects."""
    file_format, options = _detect_format(spark, folder, table)
    if file_format != "csv":
        empty_rejects = create_small_dataframe(spark, [], "line string, reason string")
        return ImportResult(read_table(spark, folder, table), empty_rejects)
    schema = StructType.fromDDL(SCHEMAS[table])
    string_schema = ", ".join(f"{name} string" for name in [*schema.names, "_line"])
    permissive = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_line",
        "columnPruning": "false",
    }
    raw_df = spark.read.load(
        child(folder, f"{table}.csv"), "csv", string_schema, **options | permissive
    )
    casts = {field.name: col(field.name).try_cast(field.dataType) for field in schema}
    cast_errors = [
        (isnotnull(name) & value.isNull(), f"bad_{name}")
        for name, value in casts.items()
    ]
    reason = case_when([(isnotnull("_line"), "field_count"), *cast_errors])
    line = coalesce("_line", to_csv(F.struct(*schema.names), {"escape": '"'}))
    rejects = raw_df.select(line.alias("line"), reason.alias("reason")).dropna(
        subset="reason"
    )
    return ImportResult(
        raw_df.where(reason.isNull()).select(*alias_columns(casts)), rejects
    )


def list_table_files(spark: SparkSession, folder: str, table: str) -> list[DataFile]:
    """List the data files of a raw table."""
    file_format, _ = _detect_format(spark, folder, table)
    return list_data_files(spark, child(folder, f"{table}.{file_format}"))


def read_with_file_schema(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw table for validation, using the merged schema of its Parquet files, if any."""
    path = child(folder, f"{table}.parquet")
    if exists(spark, path):
        return spark.read.parquet(path, mergeSchema=True)
    return read_table(spark, folder, table)


def stream_table(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a raw table as a file stream."""
    file_format, options = _detect_format(spark, folder, table)
    # A file stream requires a folder or a glob; the glob also matches a single file.
    pattern = child(folder, f"{{{table}.{file_format}}}")
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark skips files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    return reader.load(pattern, file_format, SCHEMAS[table], **options)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, e.g. fitted parameters, without a Python task."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(1)


class Output:
    """The output folder for a job's tables. Defaults to a temporary shared folder.

    Each table has its own subfolder, which a rerun overwrites. Table names have no extension,
    so they never collide with a raw table.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark)

    def path(self, *names: str) -> str:
        """Return the path of the named table, model or stream."""
        return child(self.folder, *names)

    def has(self, name: str) -> bool:
        """Return whether the named table has been completely written."""
        return is_complete(self.spark, self.path(name))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def publish_with_journal(
        self,
        name: str,
        df: DataFrame,
        metrics: dict[str, Column],
        columns: Sequence[str] = ("*",),
    ) -> DataFrame:
        """Write ``columns`` as a table, and metrics from the same pass as ``NAME_journal``."""
        observation = Observation()
        stored_df = self.publish(
            name, df.observe(observation, *alias_columns(metrics)).select(*columns)
        )
        values = observation.get
        entries = [(metric, values[metric]) for metric in metrics]
        self.publish(
            f"{name}_journal",
            create_small_dataframe(self.spark, entries, "entry string, n bigint"),
        )
        return stored_df


class ImportResult(NamedTuple):
    """The typed rows of an import and its rejected records, each with a ``reason``."""

    rows: DataFrame
    rejects: DataFrame

    def publish(self, output: Output, name: str) -> DataFrame:
        """Write ``NAME_rejects``, their count per reason as ``NAME_journal``, and the rows."""
        rejects = output.publish(f"{name}_rejects", self.rejects)
        output.publish(
            f"{name}_journal", rejects.groupBy("reason").count().toDF("entry", "n")
        )
        return output.publish(name, self.rows)
