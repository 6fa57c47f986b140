"""Tests for byte-level BPE: parity with tiktoken and lossless round-trip decoding."""

import sys
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tamis.llm import byte_bpe
from tamis.llm.corpus import resolve_tokenizer_path
from tamis.sources.tables import create_small_dataframe
from tests.llm.samples import EDGE_CASE_ROWS, documents, make_text
from tests.support import assert_rows, collect_rows

RANKS_PATH = resolve_tokenizer_path("byte_bpe_50k.tiktoken")
RANKS = byte_bpe.read_ranks(RANKS_PATH)


def make_reference_encoder(ranks=RANKS, pattern=byte_bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


REFERENCE_ENCODER = make_reference_encoder()


def encode_text(text):
    pre_tokens = byte_bpe.pre_tokenize(pa.array([text]))
    ids = [
        byte_bpe.encode_word(word.encode(), RANKS)
        for word in pre_tokens.vocabulary.to_pylist()
    ]
    return [token_id for code in pre_tokens.codes for token_id in ids[code]]


@given(st.text(" \n\t\u00a0\u2003'stlvea.01é中😀", max_size=40) | st.text())
@settings(deadline=None, database=None, max_examples=400)
def test_encoding_matches_tiktoken_for_arbitrary_text(text):
    assert encode_text(text) == REFERENCE_ENCODER.encode_ordinary(text)


def test_pre_tokenize_respects_document_boundaries():
    pre_tokens = byte_bpe.pre_tokenize(pa.array(["a\n ", "b"]))
    assert pre_tokens.vocabulary.take(pre_tokens.codes).to_pylist() == ["a", "\n ", "b"]


def test_encoding_matches_tiktoken_across_unicode_categories():
    chars = [*map(chr, range(0x3100)), *map(chr, range(0x3100, sys.maxunicode, 37))]
    valid_chars = [
        char for char in chars if unicodedata.category(char) not in ("Cs", "Cn")
    ]
    text = "".join(f"a{char}'s  {char}{char} 1" for char in valid_chars)
    assert encode_text(text) == REFERENCE_ENCODER.encode_ordinary(text)


@pytest.mark.parametrize("n_bytes", [5000, 2**20])
def test_ids_and_round_trip_are_independent_of_join_partitioning(
    spark, monkeypatch, n_bytes
):
    monkeypatch.setattr(byte_bpe, "BLOCK_BYTES", n_bytes)
    monkeypatch.setattr(byte_bpe, "BUCKET_BYTES", n_bytes)
    rows = [*EDGE_CASE_ROWS, *((n, f"the {make_text(n, n)} of the") for n in range(50))]
    result_df = byte_bpe.decode(
        byte_bpe.encode(documents(spark, rows), RANKS_PATH), RANKS_PATH
    )
    expected = [
        (doc_id, REFERENCE_ENCODER.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sorted(collect_rows(result_df), key=str) == sorted(expected, key=str)


def test_supports_custom_vocabulary_and_split_pattern(spark):
    path = resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    pattern = r"\p{L}+ ?|\p{N}{1,3}|[\s\S]"
    text = "Größe 1234567 中文 end "
    expected = make_reference_encoder(
        byte_bpe.read_ranks(path), pattern
    ).encode_ordinary(text)
    assert_rows(
        byte_bpe.encode(documents(spark, [(1, text)]), path, pattern), [(1, expected)]
    )


def test_each_distinct_word_is_encoded_once(spark, monkeypatch):
    n_calls = spark.sparkContext.accumulator(0)
    encode_word = byte_bpe.encode_word
    monkeypatch.setattr(
        byte_bpe, "encode_word", lambda *args: n_calls.add(1) or encode_word(*args)
    )
    encoded_df = byte_bpe.encode(
        documents(spark, enumerate(["a b b"] * 50)), RANKS_PATH
    )
    assert_rows(encoded_df, enumerate([[RANKS[b"a"], RANKS[b" b"], RANKS[b" b"]]] * 50))
    assert n_calls.value == 2


def test_handles_empty_input_and_unknown_token_ids(spark):
    assert byte_bpe.decode(
        byte_bpe.encode(documents(spark, []), RANKS_PATH), RANKS_PATH
    ).isEmpty()
    assert_rows(byte_bpe.encode(documents(spark, [(1, None)]), RANKS_PATH), [(1, [])])
    rows = [
        (1, None),
        (2, [64, None]),
        (3, [-1]),
        (4, [10**6]),
        (5, [RANKS[b"\xc3"]]),
        (6, []),
    ]
    tokens_df = create_small_dataframe(spark, rows, "n int, token_ids array<int>")
    decoded_df = byte_bpe.decode(tokens_df, RANKS_PATH).drop("token_ids")
    assert_rows(
        decoded_df, [(1, None), (2, None), (3, None), (4, None), (5, b"\xc3"), (6, b"")]
    )
