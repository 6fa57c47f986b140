"""A quality classifier using supervised subword embeddings (Joulin, Grave, Bojanowski and Mikolov).

Words, word bigrams and character n-grams are hashed into a single embedding table. A text is
represented by the mean of its embeddings, which a softmax layer maps to label probabilities. The
model is trained by stochastic gradient descent (SGD) in a few tasks, with parameter averaging.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from tamis.llm.corpus import chunks, select_id_and_text, sanitize_text
from tamis.llm.ragged import row_sums
from tamis.llm.words import (
    EncodedWords,
    character_ngrams,
    hash_strings,
    split_words,
    window_hashes,
)
from tamis.sources.checkpoints import checkpoint

NGRAM_SIZES = (2, 4)

_TRAINING_TASKS = 4

# SGD steps taken on each sample while it is in memory; an epoch scans the data only once.
_STEPS_PER_SAMPLE = 3

# Minimum SGD steps per task and epoch, for small training sets.
_MIN_STEPS = 1500


class _Features(NamedTuple):
    """Embedding indices for a chunk's distinct words, their n-grams, and each word bigram."""

    words: EncodedWords
    word_rows: np.ndarray
    ngram_rows: np.ndarray
    ngram_offsets: np.ndarray
    pair_rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, n_buckets: int) -> _Features:
        words = split_words(texts)
        word_hashes = hash_strings(words.vocabulary)
        ngrams, ngram_offsets = character_ngrams(words.vocabulary, NGRAM_SIZES)
        current = word_hashes[words.codes]
        previous = np.append(np.uint64(0), current)
        previous[words.offsets] = 0
        bigrams = window_hashes(
            np.column_stack([previous[:-1], current]).ravel(), (0, 1)
        )[::2]
        # Map all repeated-word bigrams to one bucket, so repetition need not be learned per word.
        bigrams = np.where(previous[:-1] == current, 0, bigrams)
        word_rows, ngram_rows, pair_rows = (
            (h % np.uint64(n_buckets)).astype(np.int32)
            for h in (word_hashes, ngrams, bigrams)
        )
        return cls(words, word_rows, ngram_rows, ngram_offsets, pair_rows)

    def averages(self, values: np.ndarray) -> np.ndarray:
        """Average per-bucket values for each text, weighting words, n-grams and bigrams equally."""
        ngram_sums = row_sums(values[self.ngram_rows], self.ngram_offsets)
        word_values = values[self.word_rows] + ngram_sums / np.diff(self.ngram_offsets)
        sums = row_sums(
            word_values[self.words.codes] + values[self.pair_rows], self.words.offsets
        )
        return sums / np.maximum(3 * np.diff(self.words.offsets), 1)

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct embedding indices and their weights in ``averages``."""
        for start, end in pairwise(self.words.offsets):
            codes, counts = np.unique(self.words.codes[start:end], return_counts=True)
            starts = self.ngram_offsets[codes]
            sizes = self.ngram_offsets[codes + 1]
            sizes -= starts
            ngram_idx = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(
                sizes.sum()
            )
            indices = [
                self.word_rows[codes],
                self.ngram_rows[ngram_idx],
                self.pair_rows[start:end],
            ]
            weights = [counts, np.repeat(counts / sizes, sizes), np.ones(end - start)]
            unique_indices, inverse = np.unique(
                np.concatenate(indices), return_inverse=True
            )
            bag_weights = np.bincount(inverse, np.concatenate(weights)) / max(
                3 * (end - start), 1
            )
            yield unique_indices, bag_weights.astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """The embedding table, and the weights and biases of the softmax over labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.StringArray) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        # Use float64: in float32, platform-dependent summation order would affect the scores.
        margins = self.embeddings @ (self.output[1] - self.output[0]).astype(np.float64)
        logits = (
            _Features.of(texts, len(margins)).averages(margins)
            + self.bias[1]
            - self.bias[0]
        )
        return np.exp(-np.logaddexp(0, -logits))

    def step(
        self, indices: np.ndarray, weights: np.ndarray, label: int, lr: float
    ) -> None:
        """Apply one in-place SGD step on a single text's cross-entropy loss."""
        vectors = self.embeddings.take(indices, axis=0)
        hidden = weights @ vectors
        logits = self.output @ hidden + self.bias
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[label] -= 1
        self.embeddings[indices] = vectors - np.outer(weights, lr * error @ self.output)
        self.output[:] -= np.outer(lr * error, hidden)
        # The bias needs a lower learning rate: its input of 1 far exceeds any single feature's.
        self.bias[:] -= lr * error / 100


def _sample_training_rows(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Return a seeded random sample of labelled texts, shuffled and partitioned by task."""
    texts = select_id_and_text(docs)
    valid = labels.filter(col("label").isin(0, 1))
    targets = valid.select(
        col("doc_id").cast("bigint"), col("label").cast("int")
    ).distinct()
    id_hash = xxhash64("doc_id", lit(seed))
    sampled = (
        targets.join(texts, "doc_id", "semi").orderBy(id_hash, "label").limit(max_rows)
    )
    labelled = texts.join(broadcast(sampled), "doc_id")
    deduplicated = labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    keyed = deduplicated.withColumn("task", pmod(id_hash, _TRAINING_TASKS).cast("int"))
    shuffled = keyed.repartitionById(_TRAINING_TASKS, "task").sortWithinPartitions(
        id_hash, "label"
    )
    return checkpoint(shuffled.select("text", "label"))


def _train_epoch(
    samples: DataFrame, model: QualityModel, lr: float, steps_per_sample: int, seed: int
) -> QualityModel:
    """Train a copy of the model on each partition and average the copies, weighted by row count."""
    broadcast_model = samples.sparkSession.sparkContext.broadcast(vars(model))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = QualityModel(
            **{k: v.copy() for k, v in broadcast_model.value.items()}
        )
        rng, n_rows = np.random.default_rng(seed), 0
        for chunk in chunks(batches):
            bags = list(_Features.of(chunk["text"], len(local_model.embeddings)).bags())
            labels = chunk["label"].to_pylist()
            for row_idx in rng.permutation(len(bags) * steps_per_sample) % len(bags):
                local_model.step(*bags[row_idx], labels[row_idx], lr)
            n_rows += len(bags)
        if n_rows:
            packed = {
                name: [values.tobytes()] for name, values in vars(local_model).items()
            }
            yield pa.record_batch({"n_rows": [n_rows]} | packed)

    schema = "n_rows bigint, embeddings binary, output binary, bias binary"
    results = samples.mapInArrow(train_partition, schema).collect()
    broadcast_model.destroy()

    def average_parameter(name: str) -> np.ndarray:
        total = sum(
            result.n_rows * np.frombuffer(result[name], np.float32)
            for result in results
        )
        return total.reshape(getattr(model, name).shape) / sum(
            result.n_rows for result in results
        )

    return QualityModel(**{name: average_parameter(name) for name in vars(model)})


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 12_000,
    n_buckets: int = 2**17,
    dimensions: int = 8,
    epochs: int = 3,
    learning_rate: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier for ``label`` (0 or 1), joining ``labels`` to ``docs`` on ``doc_id``.

    Uses the full text of at most ``max_training_rows`` randomly sampled labelled documents. Other
    label values and labels without a document are ignored. Documents are deduplicated by id,
    keeping the lexicographically greatest text. With no labelled documents, every score is 0.5.
    """
    embeddings = (
        np.random.default_rng(seed).uniform(-1, 1, (n_buckets, dimensions)) / dimensions
    )
    model = QualityModel(
        embeddings.astype(np.float32),
        np.zeros((2, dimensions), np.float32),
        np.zeros(2, np.float32),
    )
    samples = _sample_training_rows(docs, labels, max_training_rows, seed)
    if n_rows := samples.count():
        steps_per_sample = max(
            _STEPS_PER_SAMPLE, _MIN_STEPS * _TRAINING_TASKS // n_rows
        )
        for epoch in range(epochs):
            lr = learning_rate * (1 - epoch / epochs)
            model = _train_epoch(samples, model, lr, steps_per_sample, seed + epoch)
    return model


def _build_score_column(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(**broadcast_model.value)
        scores = [
            local_model.scores(c["text"])
            for c in chunks([pa.record_batch({"text": texts})])
        ]
        return pa.array(np.concatenate([[], *scores]))

    return score(sanitize_text())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and the quality ``score`` (0 to 1) of its full text.

    Null, empty and blank texts have no features and are scored by the model's bias alone. Duplicate
    rows and rows with null ids are scored normally.
    """
    return docs.select("doc_id", _build_score_column(docs, model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose text scores at least ``min_score``, preserving all columns."""
    return docs.filter(_build_score_column(docs, model) >= min_score)
