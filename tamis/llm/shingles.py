"""Word shingle sets and prefix filtering for Jaccard similarity joins.

Sort all shingles by ascending frequency. Two sets with a Jaccard similarity of at least ``t`` share
one of the first ``n - ceil(t * n) + 1`` shingles of each (Chaudhuri, Ganti and Kaushik). A document
whose prefix shingles occur nowhere else therefore has no near-duplicates.

Shingle frequencies are counted over the whole corpus. Each block of documents shuffles its packed
distinct shingles and their counts to hash buckets, and receives a one-byte frequency level for
each. Even a shingle that occurs in a third of all documents thus costs only one entry per block.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tamis.llm.corpus import select_id_and_text, estimate_partition_counts
from tamis.llm.ragged import lengths_to_offsets, pack, unpack
from tamis.llm.words import split_words, window_hashes

# Target bytes of input text per document block and per shingle bucket.
BLOCK_BYTES = 4 * 2**20
BUCKET_BYTES = 8 * 2**20

_HALF_HASH_BITS = np.uint64(32)

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "first_copy": pa.int64(),
        "copies": pa.int64(),
        "digest": pa.binary(),
        "shingles": pa.binary(),
        "rare_keys": pa.list_(pa.int64()),
    }
)


def compute_shingle_sets(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    If a text has fewer than ``width`` words, they form a single shingle.
    """
    words = split_words(pc.ascii_lower(texts), ascii_spaces=True)
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, range(width))
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            ordered = np.sort(shingle_hashes[start : end - width + 1])
            shingle_sets.append(ordered[np.append(True, ordered[1:] != ordered[:-1])])
        else:
            shingle_sets.append(
                window_hashes(word_hashes[start:end], range(max(1, end - start)))
            )
    return shingle_sets


def _read_block(block: pa.Table, width: int) -> tuple[list[int], list[np.ndarray]]:
    docs = block.group_by("doc_id", use_threads=False).aggregate([("text", "max")])
    docs = docs.sort_by("doc_id")
    return docs["doc_id"].to_pylist(), compute_shingle_sets(
        docs["text_max"].combine_chunks(), width
    )


def _build_count_keys(shingle_sets: list[np.ndarray], n_buckets: int) -> np.ndarray:
    """Build keys from a bucket id and the low 32 hash bits. Collisions only inflate frequencies."""
    hashes = np.concatenate(shingle_sets)
    return (
        (hashes >> _HALF_HASH_BITS) % np.uint64(n_buckets) << _HALF_HASH_BITS
    ) | hashes.astype(np.uint32)


def _count_in_block(block: pa.Table, width: int, n_buckets: int) -> pa.Table:
    _, shingle_sets = _read_block(block, width)
    keys, counts = np.unique(
        _build_count_keys(shingle_sets, n_buckets), return_counts=True
    )
    buckets, sizes = np.unique(keys >> _HALF_HASH_BITS, return_counts=True)
    offsets = lengths_to_offsets(sizes)
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(buckets)),
            "bucket": buckets.astype(np.int64),
            "keys": pack(keys.astype(np.uint32), offsets),
            "counts": pack(counts.astype(np.uint32), offsets),
        }
    )


def _count_in_bucket(bucket: pa.Table) -> pa.Table:
    """Return each key's total count as a log-scaled level; only a count of 1 maps to level 0."""
    keys, offsets = unpack(bucket["keys"], np.uint32)
    counts, _ = unpack(bucket["counts"], np.uint32)
    _, inverse = np.unique(keys, return_inverse=True)
    levels = np.minimum(np.ceil(6 * np.log2(np.bincount(inverse, counts))), 255).astype(
        np.uint8
    )
    packed_levels = pack(levels[inverse], offsets)
    return pa.table(
        {"asker": bucket["block"], "bucket": bucket["bucket"], "levels": packed_levels}
    )


def _profile_block(
    block: pa.Table,
    frequencies: pa.Table,
    width: int,
    n_buckets: int,
    threshold: Fraction,
) -> pa.Table:
    doc_ids, shingle_sets = _read_block(block, width)
    keys = _build_count_keys(shingle_sets, n_buckets)
    levels, _ = unpack(frequencies.sort_by("bucket")["levels"], np.uint8)
    levels = levels[np.unique(keys, return_inverse=True)[1]]
    rows, first_by_digest, end = [], {}, 0
    for doc_id, shingles in zip(doc_ids, shingle_sets):
        start, end = end, end + len(shingles)
        rows.append(
            row := {"doc_id": doc_id, "n_shingles": len(shingles), "first_copy": doc_id}
        )
        n_shared = np.count_nonzero(levels[start:end])
        min_overlap = math.ceil(threshold * len(shingles))
        if n_shared < max(1, min_overlap):
            continue
        digest = xxhash.xxh3_128_digest(shingles)
        first_copy = first_by_digest.setdefault(digest, row)
        if first_copy is row:
            sorted_keys = keys[start:end][
                np.lexsort([keys[start:end], levels[start:end]])
            ]
            prefix_keys = sorted_keys[
                len(shingles) - n_shared : len(shingles) - min_overlap + 1
            ]
            row |= {"digest": digest, "shingles": shingles.tobytes(), "copies": 0}
            row["rare_keys"] = prefix_keys.astype(np.int64)
        first_copy["copies"] += 1
        row["first_copy"] = first_copy["doc_id"]
    return pa.Table.from_pylist(rows, _PROFILE_SCHEMA)


def build_shingle_profiles(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Build one profile row per ``doc_id``, with ``n_shingles`` and ``first_copy``.

    ``first_copy`` is the first document in the block with the same shingle set. First copies that
    may have a near-duplicate also carry their number of ``copies`` in the block, their packed
    ``shingles`` and ``digest``, and ``rare_keys``. Similar documents share at least one rare key.
    """
    texts = select_id_and_text(docs).where(isnotnull("doc_id"))
    n_blocks, n_buckets = estimate_partition_counts(texts, BLOCK_BYTES, BUCKET_BYTES)
    blocks = texts.withColumn("block", pmod(xxhash64("doc_id"), n_blocks)).groupBy(
        "block"
    )
    partial_counts = blocks.applyInArrow(
        lambda block: _count_in_block(block, width, n_buckets),
        "block bigint, bucket bigint, keys binary, counts binary",
    )
    frequencies = partial_counts.groupBy("bucket").applyInArrow(
        _count_in_bucket, "asker bigint, bucket bigint, levels binary"
    )
    return blocks.cogroup(frequencies.groupBy("asker")).applyInArrow(
        lambda block, levels: _profile_block(
            block, levels, width, n_buckets, threshold
        ),
        from_arrow_schema(_PROFILE_SCHEMA),
    )
