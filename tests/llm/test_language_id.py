"""Tests for language identification: held-out accuracy and membership filter guarantees."""

import numpy as np
import pyarrow as pa
import pytest

from tamis.llm.language_id import (
    NGRAM_SIZES,
    LanguageFilters,
    fit_language_filters,
    identify_languages,
)
from tamis.llm.words import character_ngrams
from tamis.sources.tables import create_small_dataframe
from tests.llm.samples import EDGE_CASE_ROWS, documents, make_text, words
from tests.support import assert_rows, collect_rows


def fit_filters_from_rows(spark, rows):
    return fit_language_filters(
        create_small_dataframe(spark, rows, "text string, lang string")
    )


def test_filters_have_no_false_negatives_and_estimate_false_positive_rate():
    hashes = np.random.default_rng(0).integers(0, 2**64, (11, 3000), np.uint64)
    filters = LanguageFilters.of("abcdefghijk", hashes, n_slots=2**13)
    bits = np.unpackbits(filters.lookup(hashes[9]), axis=1, count=11, bitorder="little")
    assert bits[:, 9].all()
    assert bits[:, :9].mean(axis=0) == pytest.approx(
        filters.false_positive_rates[:9], abs=0.03
    )


def test_prediction_corrects_for_saturated_filter_false_positives():
    known_words = words(150, "known")
    ngram_hashes, _ = character_ngrams(pa.array(known_words), NGRAM_SIZES)
    random_hashes = np.random.default_rng(0).integers(0, 2**64, 70_000, np.uint64)
    filters = LanguageFilters.of(
        ["crowded", "own"], [random_hashes, ngram_hashes], n_slots=2**16
    )
    (language,), (score,) = filters.identify(
        pa.array([" ".join(known_words + words(300, "new"))])
    )
    assert language == "own" and score < filters.false_positive_rates[0]


def test_handles_unsegmented_scripts_rare_languages_and_label_noise(spark):
    train_rows = [("the cat sat on the mat with the other cats", "en")] * 200
    train_rows += [
        ("猫坐在垫子上和其他的猫在一起", "zh"),
        ("кошка сидит на ковре с другими", "ru"),
    ]
    train_rows += [
        ("кошка сидит на ковре", "en"),
        ("ignored", None),
        (None, "xx"),
        ("123", "yy"),
    ]
    test_rows = [
        (1, "THE OTHER MAT!"),
        (2, "其他的猫"),
        (3, "На ковре"),
        (4, "?! 12"),
        (5, None),
    ]
    predictions_df = identify_languages(
        documents(spark, test_rows), fit_filters_from_rows(spark, train_rows)
    )
    assert_rows(
        predictions_df.drop("score"),
        [(1, "en"), (2, "zh"), (3, "ru"), (4, "und"), (5, "und")],
    )


def test_handles_edge_case_rows_ties_and_long_text_without_truncation(spark):
    filters = fit_filters_from_rows(
        spark, [(make_text(500, 1), "b"), (make_text(500, 1), "a"), ("αβγ δεζ", "c")]
    )
    rows = [*EDGE_CASE_ROWS, (1, make_text(2000, 1) + " αβγ δεζ" * 20_000)]
    predictions = collect_rows(identify_languages(documents(spark, rows), filters))
    assert all(0 <= score <= 1 for *_, score in predictions)
    has_letters = [(doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows]
    assert_rows(
        [(doc_id, language != "und") for doc_id, language, _ in predictions],
        has_letters,
    )
    languages = {doc_id: language for doc_id, language, _ in predictions}
    assert (languages[9100], languages[1]) == (
        "a",
        "c",
    ) and "b" not in languages.values()


def test_handles_empty_input(spark):
    empty_filters = fit_filters_from_rows(spark, [])
    assert_rows(
        identify_languages(documents(spark, [(1, "text")]), empty_filters),
        [(1, "und", 0.0)],
    )
    assert identify_languages(documents(spark, []), empty_filters).isEmpty()
