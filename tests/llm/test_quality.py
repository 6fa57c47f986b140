"""Tests for the quality classifier's held-out accuracy, using synthetic low-quality text."""

import numpy as np
import pyarrow as pa
import pytest

from tamis.llm import quality
from tamis.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tamis.sources.tables import create_small_dataframe
from tests.llm.samples import EDGE_CASE_ROWS, documents, make_text, words
from tests.support import assert_rows, collect_rows

JUNK_GENERATORS = (
    lambda doc_words: " ".join(f"{word.upper()}!!" for word in doc_words),
    lambda doc_words: " | ".join(doc_words),
    lambda doc_words: " ".join(word for word in doc_words[:5] for _ in range(12)),
)


def make_labelled_examples(doc_ids):
    """Yield (doc_id, text, label) rows; every fourth has one of three kinds of low-quality text."""
    for doc_id in doc_ids:
        is_high_quality = doc_id % 4 > 0
        doc_words = words(60, doc_id)
        yield doc_id, (
            " ".join(doc_words)
            if is_high_quality
            else JUNK_GENERATORS[doc_id // 4 % 3](doc_words)
        ), int(is_high_quality)


def fit(spark, rows, labels, **options):
    labels_df = create_small_dataframe(spark, labels, "doc_id bigint, label int")
    return fit_quality_model(documents(spark, rows), labels_df, **options)


@pytest.fixture(scope="module")
def model(spark):
    rows = list(make_labelled_examples(range(400)))
    edge_case_labels = [
        (9000, 1),
        (9001, None),
        (9002, 7),
        (9100, 1),
        (9100, 1),
        (None, 0),
        (-1, 0),
    ]
    labels = [(doc_id, label) for doc_id, _, label in rows] + edge_case_labels
    return fit(spark, [row[:2] for row in rows] + EDGE_CASE_ROWS, labels)


def test_drops_only_low_quality_held_out_documents(spark, model):
    rows = list(make_labelled_examples(range(1000, 1200)))
    docs_df = documents(spark, [row[:2] for row in rows])
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(
        filtered_df.select("doc_id"), [(doc_id,) for doc_id, _, label in rows if label]
    )


def test_scores_each_row_independently_on_full_text(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, make_text(3000, 1) + " " + JUNK_GENERATORS[0](words(30_000, 2))),
    ]
    expected = [
        (doc_id, float(model.scores(pa.array([text or ""]))[0]))
        for doc_id, text in rows
    ]
    assert_rows(score_quality(documents(spark, rows), model), expected)
    assert all(0 <= score <= 1 for _, score in expected) and expected[-1][1] < 0.5


def test_feature_averaging_matches_between_training_and_scoring():
    texts = pa.array(["one two two three", "", "x", "two one", make_text(200, 0)])
    features = quality._Features.of(texts, 512)
    values = np.random.default_rng(0).random(512)
    expected = [weights @ values[indices] for indices, weights in features.bags()]
    assert features.averages(values) == pytest.approx(expected, abs=1e-6)


def test_sample_size_is_capped_and_training_is_deterministic(spark):
    rows = list(make_labelled_examples(range(200)))
    doc_rows = [row[:2] for row in rows]
    labels = [row[::2] for row in rows]
    sample_df = quality._sample_training_rows(
        documents(spark, doc_rows),
        create_small_dataframe(spark, labels, "doc_id bigint, label int"),
        50,
        seed=0,
    )
    assert sample_df.count() == 50
    first_model, second_model = (
        fit(spark, train_rows, labels, epochs=1)
        for train_rows in (doc_rows, doc_rows[::-1])
    )
    assert np.array_equal(first_model.embeddings, second_model.embeddings)


def test_untrained_model_returns_neutral_score(spark):
    untrained_model = fit(spark, [], [])
    assert collect_rows(
        score_quality(documents(spark, [(1, "text")]), untrained_model)
    ) == [(1, 0.5)]
    assert drop_low_quality(documents(spark, []), untrained_model).isEmpty()
