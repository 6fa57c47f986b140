"""Tests for the metric-space Jaccard join against an all-pairs comparison of shingle sets."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tamis.llm import jaccard_join, shingles, voronoi
from tamis.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tests.llm.samples import EDGE_CASE_ROWS, documents, make_text, words
from tests.support import assert_rows


def brute_force_jaccard_clusters(rows, shingle_size, threshold_pct):
    shingle_sets = {}
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        tokens = text.encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets[doc_id] = {
            tuple(tokens[start : start + shingle_size]) for start in starts
        }
    components, degrees = {doc_id: {doc_id} for doc_id in shingle_sets}, dict.fromkeys(
        shingle_sets, 0
    )
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a] += 1
            degrees[b] += 1
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingle_sets
    ]


def generate_near_duplicates(n_docs, seed):
    rng = random.Random(seed)
    for i in range(n_docs):
        doc_words = words(120, seed)
        for replacement in words(rng.randint(0, 4), (seed, i)):
            doc_words[rng.randrange(len(doc_words))] = replacement
        yield " ".join(doc_words)


@pytest.fixture(scope="module")
def rows():
    """Overlap chains, a dense cluster, small clusters, exact duplicates and a shared passage."""
    chain_words = words(1500, "drift")
    texts = [
        " ".join(chain_words[i : i + 60]) for i in range(0, 1400, 3) if i % 300 > 20
    ]
    texts += [
        text
        for seed in range(30)
        for text in generate_near_duplicates(3 if seed else 150, seed)
    ]
    texts += [make_text(40, "copied")] * 200 + [
        make_text(40, "copied").upper().replace(" ", "\t\n")
    ]
    texts += [
        f"{make_text(seed % 25, seed)} {make_text(60, 'passage')}"
        for seed in range(100, 160)
    ]
    texts += ["one two", "One  two", "two one", "É b", "é b", None, ""]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (-5, EDGE_CASE_ROWS[11][1] + " more")]


def test_components_and_degrees_match_brute_force(spark, rows):
    assert_rows(
        jaccard_components(documents(spark, rows)),
        brute_force_jaccard_clusters(rows, 5, 80),
    )


def test_recursive_partitioning_and_tiling_match_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART_SETS", 40)
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 50_000)
    levels, original_fn = [], jaccard_join._stays
    monkeypatch.setattr(
        jaccard_join,
        "_stays",
        lambda *args: levels.append(args[-1]) or original_fn(*args),
    )
    assert_rows(
        jaccard_components(documents(spark, rows), 4, 0.85),
        brute_force_jaccard_clusters(rows, 4, 85),
    )
    assert len(levels) > 1


@pytest.mark.parametrize("threshold", list(map(Fraction, ["1", "0.85", "0.7", "1/3"])))
def test_recursive_search_finds_each_pair_exactly_once(threshold):
    rng = np.random.default_rng(0)
    starts = rng.integers(0, 900, 700)
    sizes = rng.integers(15, 25, 700)
    sets = [
        np.arange(start, start + size, dtype=np.uint64)
        for start, size in zip(starts, sizes)
    ]
    overlap = np.minimum.outer(starts + sizes, starts + sizes) - np.maximum.outer(
        starts, starts
    )
    union = np.add.outer(sizes, sizes) - overlap
    is_similar = np.triu(
        overlap * threshold.denominator >= union * threshold.numerator, 1
    )
    batches = voronoi.find_similar_pairs(sets, np.zeros(len(sets), np.int64), threshold)
    pairs = [sorted(pair) for a, b in batches for pair in zip(a.tolist(), b.tolist())]
    assert sorted(pairs) == np.argwhere(is_similar).tolist()


def test_similarity_threshold_is_inclusive(spark):
    doc_words = words(23, "edge")
    rows = [
        (1, " ".join(doc_words)),
        (2, " ".join(doc_words[:20])),
        (3, " ".join(doc_words[4:])),
    ]
    components_df = jaccard_components(documents(spark, rows), 4, 0.85)
    assert_rows(components_df, [(1, 20, 1, 1), (2, 17, 1, 1), (3, 16, 3, 0)])


def test_deduplication_keeps_one_document_per_component(spark):
    text = make_text(80, "kept")
    expected = [(1, text), (4, None), (5, None), (6, "b"), (None, text)]
    docs_df = documents(
        spark, [*expected, (1, text), (2, text), (3, f"{text} more"), (6, "a")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_handles_empty_input_and_null_text(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    assert_rows(jaccard_components(documents(spark, [(1, None)])), [(1, 0, 1, 0)])
