"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are stored together, one bit per language in each slot, so a few probes return the
bitmask of all languages that contain an n-gram. A text is assigned the language with the highest
hit rate, after correcting for each filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, isnotnull

from tamis.llm.corpus import select_id_and_text, map_chunks, sanitize_text
from tamis.llm.ragged import row_sums
from tamis.llm.words import EncodedWords, character_ngrams, split_words
from tamis.sources.checkpoints import materialise
from tamis.sources.tables import create_small_dataframe

UNDETERMINED_LANGUAGE = "und"
NGRAM_SIZES = (1, 3, 4)
MAX_LANGUAGES = 256

_N_HASH_PROBES = 3
_SLOTS_PER_NGRAM = 12


def _extract_alphabetic_words(texts: pa.StringArray) -> EncodedWords:
    """Extract words containing a letter, lowercased, with non-letter runs replaced by a space."""

    def normalise(words: pa.StringArray) -> pa.StringArray:
        return pc.utf8_lower(
            pc.ascii_trim(pc.replace_substring_regex(words, r"\PL+", " "), " ")
        )

    return split_words(texts, normalise)


def _slots(ngrams: np.ndarray, n_slots: int) -> list[np.ndarray]:
    """Compute slot indices for each probe by double hashing; ``n_slots`` must be a power of two."""
    base_hash = ngrams.astype(np.uint32)
    stride = (ngrams >> np.uint64(32)).astype(np.uint32) | 1
    return [
        (base_hash + probe * stride) & (n_slots - 1) for probe in range(_N_HASH_PROBES)
    ]


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, stored as one byte-packed language bitmask per slot."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(
        cls,
        languages: Sequence[str],
        ngrams: Sequence[np.ndarray],
        n_slots: int | None = None,
    ) -> LanguageFilters:
        """Build the filters from each language's n-gram hashes."""
        min_slots = n_slots or _SLOTS_PER_NGRAM * max([1, *map(len, ngrams)])
        n_slots = 1 << (min_slots - 1).bit_length()
        masks = np.zeros((n_slots, -(-len(languages) // 8)), np.uint8)
        fill_ratios = []
        for lang_idx, hashes in enumerate(ngrams):
            bits = np.zeros(n_slots, np.uint8)
            bits[np.concatenate(_slots(hashes, n_slots))] = 1
            masks[:, lang_idx // 8] |= bits << lang_idx % 8
            fill_ratios.append(bits.mean())
        return cls(tuple(languages), masks, np.array(fill_ratios) ** _N_HASH_PROBES)

    def lookup(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's bitmask of matching languages, which may include false positives."""
        probed = [
            self.masks.take(slots, axis=0) for slots in _slots(ngrams, len(self.masks))
        ]
        return np.bitwise_and.reduce(probed)

    def identify(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and its n-gram hit rate, corrected for false positives."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED_LANGUAGE), np.zeros(len(texts))
        words = _extract_alphabetic_words(texts)
        ngrams, ngram_offsets = character_ngrams(words.vocabulary, NGRAM_SIZES)
        hit_masks = self.lookup(ngrams)
        totals = row_sums(np.diff(ngram_offsets)[words.codes], words.offsets)
        scores = np.empty((len(texts), len(self.languages)))
        for lang_idx, fp_rate in enumerate(self.false_positive_rates):
            bits = (hit_masks[:, lang_idx // 8] >> lang_idx % 8 & 1).astype(np.int64)
            hits = row_sums(row_sums(bits, ngram_offsets)[words.codes], words.offsets)
            scores[:, lang_idx] = (hits / np.maximum(totals, 1) - fp_rate) / max(
                1 - fp_rate, 1e-9
            )
        best_idx = np.where(totals > 0, scores.argmax(axis=1), -1)
        return np.array([*self.languages, UNDETERMINED_LANGUAGE])[best_idx], scores.max(
            axis=1
        ).clip(0, 1)


def _count_ngrams(chunk: pa.RecordBatch) -> dict[str, pa.Array]:
    language_counts = []
    for language in chunk["lang"].unique():
        words = _extract_alphabetic_words(
            chunk["text"].filter(pc.equal(chunk["lang"], language))
        )
        ngrams, offsets = character_ngrams(words.vocabulary, NGRAM_SIZES)
        weights = np.repeat(
            np.bincount(words.codes, minlength=len(offsets) - 1), np.diff(offsets)
        )
        encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
        counts = pa.array(
            np.bincount(encoded.indices.to_numpy(), weights).astype(np.int64)
        )
        language_counts.append(
            [pa.repeat(language, len(counts)), encoded.dictionary, counts]
        )
    return dict(
        zip(("lang", "ngram", "n"), map(pa.concat_arrays, zip(*language_counts)))
    )


def fit_language_filters(
    docs: DataFrame, min_share: float = 1e-5, min_ratio: float = 0.125
) -> LanguageFilters:
    """Fit a filter of characteristic n-grams per language, using rows with a non-null ``lang``.

    An n-gram is kept if its relative frequency in the language meets two thresholds: ``min_share``,
    which caps a filter at ``1 / min_share`` entries, and ``min_ratio`` times its maximum across
    languages, which excludes quotations and mislabelled rows. Texts without letters are ignored.
    """
    labelled = docs.filter(isnotnull("lang")).select(
        "lang", sanitize_text().alias("text")
    )
    partial = map_chunks(labelled, _count_ngrams, "lang string, ngram bigint, n bigint")
    counts = materialise(
        partial.filter("n > 0").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )
    totals = sorted(counts.groupBy("lang").agg(F.sum("n")).take(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")

    totals_df = broadcast(
        create_small_dataframe(docs.sparkSession, totals, "lang string, total bigint")
    )
    shares = counts.join(totals_df, "lang").withColumn("share", col("n") / col("total"))
    frequent = shares.filter(col("share") >= min_share)
    with_max = frequent.withColumn(
        "highest", F.max("share").over(Window.partitionBy("ngram"))
    )
    selected = with_max.filter(col("share") >= min_ratio * col("highest"))
    profiles = (
        selected.groupBy("lang").agg(collect_list("ngram").alias("ngrams")).toArrow()
    )
    profiles = profiles.sort_by("lang")
    ngrams = [row.values.to_numpy().view(np.uint64) for row in profiles["ngrams"]]
    return LanguageFilters.of(profiles["lang"].to_pylist(), ngrams)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return each row's doc_id, ``lang_pred`` and ``score`` (0 to 1), predicted from text alone.

    Null texts and texts without letters get 'und' with score 0, as do all texts if no language was
    learned. Ties go to the first language in code point order. Duplicate rows get the same result.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(vars(filters))

    def identify_chunk(chunk: pa.RecordBatch) -> dict[str, object]:
        languages, scores = LanguageFilters(**broadcast_filters.value).identify(
            chunk["text"]
        )
        return {"doc_id": chunk["doc_id"], "lang_pred": languages, "score": scores}

    return map_chunks(
        select_id_and_text(docs),
        identify_chunk,
        "doc_id bigint, lang_pred string, score double",
    )
