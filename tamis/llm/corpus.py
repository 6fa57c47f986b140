"""Corpus table schemas and helpers for processing text in size-bounded Arrow chunks."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tamis.sources.files import child

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

# Approximate bytes of text a task processes at a time. A longer text starts a new chunk.
CHUNK_BYTES = 2 * 2**20

# Estimated per-row overhead, excluding the text.
_ROW_BYTES = 64

RowWeights = Callable[[pa.RecordBatch], np.ndarray]


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(child(folder, f"{table}.parquet"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_counts(df: DataFrame, *target_sizes: int) -> list[int]:
    """Return a partition count per target size in bytes, at least the shuffle partition count."""
    n_bytes = df.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    return [
        max(get_shuffle_partitions(df), math.ceil(n_bytes / size))
        for size in target_sizes
    ]


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the id as a bigint and the sanitized, non-null text."""
    return df.select(col(id_column).cast("bigint"), sanitize_text().alias("text"))


def row_key() -> Column:
    """Hash the id and text into a key that distinguishes rows even with null or duplicate ids."""
    id_text = coalesce(col("doc_id").cast("string"), lit(""))
    return unhex(md5(concat_ws(":", id_text, sanitize_text())))


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += 4 * column.value_lengths().fill_null(0).to_numpy()
        elif pa.types.is_string(column.type):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def chunks(
    batches: Iterable[pa.RecordBatch], size_func: RowWeights = _estimate_row_bytes
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``CHUNK_BYTES``, counting strings and lists by default."""
    for batch in batches:
        if batch.num_rows:
            chunk_ids = np.cumsum(size_func(batch)) // CHUNK_BYTES
            boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), batch.num_rows]
            yield from (
                batch.slice(start, end - start) for start, end in pairwise(boundaries)
            )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    size_func: RowWeights = _estimate_row_bytes,
) -> DataFrame:
    """Apply ``func`` to each chunk to produce any number of rows matching ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, size_func):
            yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)
