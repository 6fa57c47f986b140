"""Test the vectorised helpers against plain Python reference implementations."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tamis.llm import corpus
from tamis.llm.ragged import lengths_to_offsets, pack, row_sums, unpack
from tamis.llm.words import (
    EncodedWords,
    character_ngrams,
    split_before_spaces,
    split_words,
)

TEXTS = st.lists(st.text("ab é中 \t\n\u00a0😀", max_size=20), min_size=1, max_size=6)


def decode_words(encoded: EncodedWords) -> list[list[str]]:
    words = encoded.vocabulary.take(encoded.codes).to_pylist()
    return [words[start:end] for start, end in pairwise(encoded.offsets)]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_split_words_matches_str_split(texts):
    sliced = pa.array(["left out", *texts]).slice(1)
    assert decode_words(split_words(sliced)) == [text.split() for text in texts]
    assert [
        "".join(pieces) for pieces in decode_words(split_before_spaces(sliced))
    ] == texts


def test_split_words_ignores_trailing_buffer_bytes():
    texts = pack(np.frombuffer(b"a b \x80", np.uint8), np.array([0, 4])).view(
        pa.string()
    )
    assert decode_words(split_words(texts)) == [["a", "b"]]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_ngram_hashes_are_consistent_and_collision_free(texts):
    hashes, offsets = character_ngrams(pa.array(texts), (1, 3))
    expected = [
        [
            f" {text} "[i : i + n]
            for i in range(len(text) + 2)
            for n in (1, 3)
            if i + n <= padded_len
        ]
        for text, padded_len in ((text, len(text) + 2) for text in texts)
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    ngrams = sum(expected, [])
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@given(st.lists(st.lists(st.integers(0, 1000), max_size=4), min_size=1, max_size=6))
@settings(deadline=None, database=None)
def test_ragged_row_sums_and_pack_round_trip(rows):
    values = np.array(sum(rows, []), np.uint32)
    offsets = lengths_to_offsets(list(map(len, rows)))
    assert row_sums(values, offsets).tolist() == list(map(sum, rows))
    unpacked, unpacked_offsets = unpack(pack(values, offsets), np.uint32)
    assert [
        unpacked[start:end].tolist() for start, end in pairwise(unpacked_offsets)
    ] == rows


def test_chunks_are_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(corpus, "CHUNK_BYTES", 100)
    texts = ["x" * 30] * 20 + ["y" * 1000, None, ""]
    batch = pa.record_batch({"text": texts})
    chunk_texts = [
        chunk["text"].to_pylist() for chunk in corpus.chunks([batch.slice(0, 0), batch])
    ]
    assert sum(chunk_texts, []) == texts and max(map(len, chunk_texts)) <= 4
