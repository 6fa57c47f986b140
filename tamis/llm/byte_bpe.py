"""Byte-level BPE that encodes each distinct word in the corpus once.

Texts are split into pre-tokens, called words here. A global shuffle groups identical words, each
is encoded once, and the token ids are joined back and reassembled by position.

Word frequencies are highly skewed and each document has hundreds of words, so each block of
documents shuffles only its distinct words, packed into one row per bucket, and keeps their
positions local. Even the most frequent word costs one entry per block, not a row per occurrence.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    forall,
    get,
    isnotnull,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from zstandard import ZstdCompressor, ZstdDecompressor

from tamis.llm.corpus import select_id_and_text, map_chunks, estimate_partition_counts
from tamis.llm.ragged import lengths_to_offsets, expand_codes, to_list_array
from tamis.llm.words import EncodedWords, as_strings, split_before_spaces, hash_strings
from tamis.sources.tables import create_small_dataframe

# Standard pre-tokenization regex: contractions and runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Target bytes of input text per document block and per word bucket.
BLOCK_BYTES = 6 * 2**20
BUCKET_BYTES = 32 * 2**20

# Delimiter for packed words. This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64 token and its rank (also the token id) per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Linked list of tokens by start offset: each token's end and the previous token's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size - 1))
    merge_heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int, end: int) -> None:
        if (rank := ranks.get(word[start:end])) is not None:
            heapq.heappush(merge_heap, (rank, start, end))

    for start in range(size - 1):
        push_candidate(start, start + 2)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = ends[start]
        if not start < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if start > 0:
            push_candidate(prev_starts[start], end)
        if end < size:
            prev_starts[end] = start
            push_candidate(start, ends[end])
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def pre_tokenize(texts: pa.StringArray, pattern: str = SPLIT_PATTERN) -> EncodedWords:
    """Split each text into matches of ``pattern``, which must have no capturing groups."""
    if pattern == SPLIT_PATTERN:
        segments = split_before_spaces(texts)
    else:
        segments = EncodedWords(texts, np.arange(len(texts)), np.arange(len(texts) + 1))
    matches = list(map(regex.compile(pattern).findall, as_strings(segments.vocabulary)))
    words = pa.array(
        list(chain.from_iterable(matches)), pa.string()
    ).dictionary_encode()
    segment_codes = to_list_array(
        words.indices, lengths_to_offsets(list(map(len, matches)))
    )
    return EncodedWords(
        words.dictionary, *expand_codes(segments.codes, segments.offsets, segment_codes)
    )


def _compress_values(values: list[bytes]) -> pa.BinaryArray:
    return pa.array(map(ZstdCompressor(level=1).compress, values), pa.binary())


def _decompress_values(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return list(map(ZstdDecompressor().decompress, as_strings(column)))


def _compress_texts(chunk: pa.RecordBatch) -> dict[str, pa.Array]:
    texts = _compress_values(as_strings(chunk["text"].cast(pa.binary())))
    return {"block": chunk["block"], "doc_id": chunk["doc_id"], "text": texts}


def _read_block(
    block: pa.Table, pattern: str, n_buckets: int
) -> tuple[pa.ChunkedArray, EncodedWords, np.ndarray]:
    """Return a block's document ids, its words, and the bucket of each distinct word.

    Distinct words are sorted by bucket. The order is deterministic regardless of input row order.
    """
    docs = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    words = pre_tokenize(
        pa.array(_decompress_values(docs["text"]), pa.string()), pattern
    )
    buckets = (hash_strings(words.vocabulary) % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    sorted_words = EncodedWords(
        words.vocabulary.take(order), np.argsort(order)[words.codes], words.offsets
    )
    return docs["doc_id"], sorted_words, buckets[order]


def _build_encode_requests(block: pa.Table, pattern: str, n_buckets: int) -> pa.Table:
    _, words, buckets = _read_block(block, pattern, n_buckets)
    bucket_ids, counts = np.unique(buckets, return_counts=True)
    words_by_bucket = to_list_array(
        words.vocabulary.cast(pa.binary()), lengths_to_offsets(counts)
    )
    packed_words = _compress_values(
        as_strings(pc.binary_join(words_by_bucket, _SEPARATOR))
    )
    block_ids = pa.repeat(block["block"][0], len(bucket_ids))
    return pa.table({"asker": block_ids, "bucket": bucket_ids, "words": packed_words})


def _encode_bucket(
    requests: Iterator[pa.RecordBatch], ranks: Mapping[bytes, int], id_dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Encode each distinct word in a bucket once. The dtype's max value terminates a word's ids."""

    @cache
    def encode_to_bytes(word: bytes) -> bytes:
        return np.array([*encode_word(word, ranks), sentinel], id_dtype).tobytes()

    sentinel = np.iinfo(id_dtype).max
    for batch in requests:
        ids = [
            b"".join(map(encode_to_bytes, row.split(_SEPARATOR)))
            for row in _decompress_values(batch["words"])
        ]
        yield batch.select(["asker", "bucket"]).append_column(
            "ids", _compress_values(ids)
        )


def _assemble_token_ids(
    block: pa.Table,
    responses: pa.Table,
    pattern: str,
    n_buckets: int,
    id_dtype: np.dtype,
) -> pa.Table:
    doc_ids, words, _ = _read_block(block, pattern, n_buckets)
    flat_ids = np.frombuffer(
        b"".join(_decompress_values(responses.sort_by("bucket")["ids"])), id_dtype
    )
    word_ends = np.flatnonzero(flat_ids == np.iinfo(id_dtype).max)
    word_offsets = np.append(0, word_ends - np.arange(len(word_ends)))
    ids_by_word = to_list_array(
        np.delete(flat_ids, word_ends).astype(np.int32), word_offsets
    )
    token_ids = to_list_array(*expand_codes(words.codes, words.offsets, ids_by_word))
    return pa.table({"doc_id": doc_ids, "token_ids": token_ids})


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Return each row's ``doc_id`` and the ``token_ids`` of its full text, without special tokens.

    Null or empty text yields no tokens. Duplicate rows and rows with a null id are encoded
    normally, and an empty input returns an empty result.
    """
    ranks = read_ranks(ranks_path)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    id_dtype = np.min_scalar_type(max(ranks.values()) + 1)

    def encode_requests(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_bucket(requests, broadcast_ranks.value, id_dtype)

    texts_df = select_id_and_text(docs)
    n_blocks, n_buckets = estimate_partition_counts(texts_df, BLOCK_BYTES, BUCKET_BYTES)
    keyed_df = texts_df.withColumn("block", pmod(xxhash64("doc_id", "text"), n_blocks))
    compressed_df = map_chunks(
        keyed_df, _compress_texts, "block bigint, doc_id bigint, text binary"
    )
    blocks = compressed_df.groupBy("block")
    requests_df = blocks.applyInArrow(
        lambda block: _build_encode_requests(block, pattern, n_buckets),
        "asker bigint, bucket bigint, words binary",
    )
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        encode_requests, "asker bigint, bucket bigint, ids binary"
    )
    return blocks.cogroup(responses_df.groupBy("asker")).applyInArrow(
        lambda block, responses: _assemble_token_ids(
            block, responses, pattern, n_buckets, id_dtype
        ),
        "doc_id bigint, token_ids array<int>",
    )


def load_vocabulary_table(spark: SparkSession, ranks_path: str) -> DataFrame:
    """Return one row per ``id`` from 0 to the maximum, with its ``token`` bytes (null if unused)."""
    tokens_by_id = {rank: token for token, rank in read_ranks(ranks_path).items()}
    rows = [
        (token_id, tokens_by_id.get(token_id))
        for token_id in range(max(tokens_by_id) + 1)
    ]
    return create_small_dataframe(spark, rows, "id int, token binary")


def decode(df: DataFrame, ranks_path: str, column: str = "token_ids") -> DataFrame:
    """Decode the token ids in ``column`` to bytes, adding or replacing the ``decoded`` column.

    The lookup table is only vocabulary-sized, so each task receives it as one array and indexes it
    by id, avoiding a shuffle. The result is null if the ids are null or any id is null or unknown.
    """
    sorted_tokens = sort_array(collect_list(struct("id", "token")))["token"].cast(
        "array<string>"
    )
    tokens = (
        load_vocabulary_table(df.sparkSession, ranks_path)
        .select(sorted_tokens)
        .scalar()
    )
    with_vocab_df = df.select(struct("*").alias("row"), tokens.alias("tokens"))
    pieces = transform(col("row")[column], lambda token_id: get("tokens", token_id))
    decoded = when(forall("pieces", isnotnull), array_join("pieces", "").cast("binary"))
    pieces_df = with_vocab_df.select("row", pieces.alias("pieces"))
    passthrough_cols = [
        col("row")[name].alias(name) for name in df.columns if name != "decoded"
    ]
    return pieces_df.select(*passthrough_cols, decoded.alias("decoded"))
