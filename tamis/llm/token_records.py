"""Token ids stored as length-delimited binary records, with an offset index for random access.

A folder contains ``records/part-NNNNNN.bin`` files, ordered by ``doc_id``, and the Parquet table
``index``. Each record has the following little-endian layout:

    8 bytes   the length of the payload
    4 bytes   the masked CRC-32 of those 8 bytes
    payload   the token ids as uint16, or uint32 for a large vocabulary
    4 bytes   the masked CRC-32 of the payload

Each file is written to a temporary path and renamed once complete, and the index is committed last.
Task retries are therefore idempotent, and a folder with an index is complete.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tamis.llm.corpus import chunks, select_id_and_text, get_shuffle_partitions
from tamis.llm.ragged import lengths_to_offsets, pack, to_list_array
from tamis.llm.tokenizer import TextEncoder, make_encoder_provider
from tamis.operators.lookup import join_lookup
from tamis.sources.files import child, exists, qualify_path

_HEADER_BYTES, _FOOTER_BYTES = 12, 4

# Added to the rotated checksum, so that data with embedded checksums is still protected.
_MASK_DELTA = 0xA282EAD8

_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "id_bytes": pa.int32(),
        "start_in_file": pa.int64(),
    }
)


def masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32 of the data, rotated right by 15 bits and offset by a constant."""
    crc = zlib.crc32(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def encode_record(payload: bytes) -> bytes:
    """Frame the payload with its length and checksums."""
    length = struct.pack("<Q", len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def decode_record(record: bytes) -> bytes:
    """Return a record's payload; raise ``ValueError`` on a length or checksum mismatch."""
    payload = record[_HEADER_BYTES:-_FOOTER_BYTES]
    if encode_record(payload) != record:
        raise ValueError(
            "corrupt token record: its length or a checksum does not match"
        )
    return payload


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), os.path.normpath(uri.removeprefix("file:"))
    return fs.FileSystem.from_uri(uri)


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: TextEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a single file and yield its index entries."""
    chunk_iter = chunks(batches)
    if (first_chunk := next(chunk_iter, None)) is None:
        return
    id_type = np.dtype("<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4")
    filesystem, path = _resolve_filesystem(folder)
    filename = f"part-{TaskContext.get().partitionId():06d}.bin"
    temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
    filesystem.create_dir(path)
    tokens_written = 0
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chain([first_chunk], chunk_iter):
            ids, offsets = encoder.encode(chunk["text"])
            ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            records = [
                encode_record(ids[start:end].tobytes())
                for start, end in pairwise(offsets)
            ]
            entries = {
                "doc_id": chunk["doc_id"],
                "file": [filename] * len(records),
                "offset": stream.tell()
                + lengths_to_offsets(list(map(len, records)))[:-1],
                "n_tokens": np.diff(offsets),
                "id_bytes": [id_type.itemsize] * len(records),
                "start_in_file": tokens_written + offsets[:-1],
            }
            stream.write(b"".join(records))
            tokens_written += len(ids)
            yield pa.RecordBatch.from_pydict(entries, _INDEX_SCHEMA)
    filesystem.move(temp_path, f"{path}/{filename}")


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    n_files: int | None = None,
) -> None:
    """Encode every row with a ``tokenizers`` file, append ``end_id``, and write it as one record.

    Records are sorted by ``doc_id`` (nulls first), then by text. A null or empty text produces only
    ``end_id``, and empty input produces an empty index. At most ``n_files`` files are written, by
    default one per shuffle partition. Raises ``FileExistsError`` rather than overwriting existing
    records. The folder must be accessible from all executors through ``pyarrow.fs``.
    """
    spark = docs.sparkSession
    records_dir = qualify_path(spark, child(folder, "records"))
    if exists(spark, records_dir):
        raise FileExistsError(f"{folder} already holds token records")
    get_encoder = make_encoder_provider(spark, tokenizer_path)
    partitioned = select_id_and_text(docs).repartitionByRange(
        n_files or get_shuffle_partitions(docs), "doc_id"
    )
    index = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        lambda batches: _write_file(batches, records_dir, get_encoder(), end_id),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    index.write.parquet(child(folder, "index"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's doc_id, file, byte offset, n_tokens, id_bytes and ``start``.

    ``start`` is the record's global token offset across all files.
    """
    index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        child(folder, "index")
    )
    file_totals = index.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    file_start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    joined = join_lookup(
        index, file_totals.select("file", file_start.alias("earlier")), ["file"]
    )
    start = col("earlier") + col("start_in_file")
    return joined.withColumn("start", start).drop("earlier", "start_in_file")


def _read_entries(entries: pa.RecordBatch, folder: str) -> np.ndarray:
    """Return the entries' concatenated token ids, reading each file once in offset order."""
    filesystem, path = _resolve_filesystem(folder)
    ordered = sorted(
        enumerate(entries.to_pylist()), key=lambda e: (e[1]["file"], e[1]["offset"])
    )
    token_ids = [None] * entries.num_rows
    for filename, file_entries in groupby(ordered, lambda e: e[1]["file"]):
        with filesystem.open_input_file(f"{path}/{filename}") as file:
            for row_idx, entry in file_entries:
                size = (
                    _HEADER_BYTES
                    + entry["n_tokens"] * entry["id_bytes"]
                    + _FOOTER_BYTES
                )
                payload = decode_record(file.read_at(size, entry["offset"]))
                token_ids[row_idx] = np.frombuffer(payload, f"<u{entry['id_bytes']}")
    return np.concatenate(token_ids, dtype="<u4")


def read_token_records(
    spark: SparkSession,
    folder: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each record's doc_id, ``start`` and ``token_ids``; a corrupt record fails the read.

    With ``shuffle_seed``, records are returned in a reproducible random order; only the index is
    shuffled. Token ids are an array or, if ``packed``, the bytes of little-endian 32-bit integers.
    """
    index = read_index(spark, folder)
    records_dir = qualify_path(spark, child(folder, "records"))
    sort_key = (
        col("start") if shuffle_seed is None else xxhash64("start", lit(shuffle_seed))
    )
    sorted_index = index.repartitionByRange(
        get_shuffle_partitions(index), sort_key
    ).sortWithinPartitions(sort_key)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in chunks(batches, lambda batch: 4 * batch["n_tokens"].to_numpy()):
            ids = _read_entries(entries, records_dir)
            offsets = lengths_to_offsets(entries["n_tokens"])
            column = (
                pack(ids, offsets)
                if packed
                else to_list_array(ids.astype(np.int32), offsets)
            )
            yield entries.select(["doc_id", "start"]).append_column("token_ids", column)

    id_type = "binary" if packed else "array<int>"
    return sorted_index.mapInArrow(
        read_partition, f"doc_id bigint, start bigint, token_ids {id_type}"
    )
