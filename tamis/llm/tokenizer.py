"""Batch text encoding with the ``tokenizers`` library, run inside a Spark task."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from tamis.llm.ragged import lengths_to_offsets, pack, expand_codes, to_list_array
from tamis.llm.words import as_strings, split_before_spaces

# The piece cache is cleared once its strings and token ids exceed this size.
_MAX_CACHE_BYTES = 192 * 2**20
_CACHE_ENTRY_BYTES = 160

# Batch pieces to amortise per-call overhead, but keep batches small because long inputs are slower.
_PIECES_PER_CALL = 16


class TextEncoder:
    """Encodes texts to token ids. Special tokens are never added, and are plain text in the input.

    For a plain byte-level tokenizer, ids are cached per piece of text and only cache misses are
    encoded. This produces the same ids as the library, several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._by_pieces = (
            tokenizer.normalizer is None
            and isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
            and tokenizer.pre_tokenizer.use_regex
            and not tokenizer.pre_tokenizer.add_prefix_space
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        # A byte-level token has one character per byte, so its length is its size in bytes.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        return np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encode_joined(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Batch-encode pieces that start at a pre-token boundary; split the ids by byte length."""
        starts = range(0, len(pieces), _PIECES_PER_CALL)
        ids, _ = self._encode_each(
            ["".join(pieces[i : i + _PIECES_PER_CALL]) for i in starts]
        )
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        piece_offsets = lengths_to_offsets([len(piece.encode()) for piece in pieces])
        if token_offsets[-1] != piece_offsets[-1]:
            return self._encode_each(pieces)
        return ids, np.searchsorted(token_offsets, piece_offsets)

    def _learn(self, pieces: list[str]) -> None:
        standalone, joinable = groups = [], []
        for piece in pieces:
            groups[piece[0] == " " and piece[1:2].isalnum()].append(piece)
        for group, encode in (
            (standalone, self._encode_each),
            (joinable, self._encode_joined),
        ):
            ids, offsets = encode(group)
            self._known.update(zip(group, as_strings(pack(ids, offsets))))
            self._known_bytes += _CACHE_ENTRY_BYTES * len(group) + 2 * ids.nbytes

    def _recall(self, pieces: list[str]) -> pa.ListArray:
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        packed_ids = list(map(self._known.get, pieces))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        self._learn([pieces[i] for i in cache_misses])
        for i in cache_misses:
            packed_ids[i] = self._known[pieces[i]]
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        return to_list_array(
            ids, lengths_to_offsets(list(map(len, packed_ids))) // ids.itemsize
        )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        if not self._by_pieces:
            return self._encode_each(as_strings(texts))
        pieces = split_before_spaces(texts)
        return expand_codes(
            pieces.codes, pieces.offsets, self._recall(as_strings(pieces.vocabulary))
        )


def make_encoder_provider(spark: SparkSession, path: str) -> Callable[[], TextEncoder]:
    """Return a getter for the worker process's encoder, so its cache is reused across tasks."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_or_create_encoder() -> TextEncoder:
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = TextEncoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_or_create_encoder
