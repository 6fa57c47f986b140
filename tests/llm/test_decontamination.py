"""Tests for spaced-seed decontamination against a brute-force sliding-window comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tamis.llm import decontamination
from tamis.llm.decontamination import SeedDesign, drop_contaminated, find_contamination
from tamis.sources.tables import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows


def benchmark(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "item_id bigint, text string")
    )


def passages(spark, rows, items):
    results = find_contamination(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    assert all(row.contaminated == bool(row.passages) for row in results)
    return sorted(
        ((row.doc_id, list(map(tuple, row.passages))) for row in results), key=str
    )


def brute_force_matches(text, items):
    spans = []
    doc_windows = np.lib.stride_tricks.sliding_window_view(text.split(), 13)
    for item_id, item in items:
        item_windows = np.lib.stride_tricks.sliding_window_view(item.split(), 13)
        is_match = ((doc_windows[:, None] != item_windows).sum(axis=2) <= 2).any(axis=1)
        is_covered = np.convolve(is_match, np.ones(13)) > 0
        bounds = np.flatnonzero(
            np.diff(is_covered, prepend=False, append=False)
        ).reshape(-1, 2)
        spans += [(start, end, item_id) for start, end in bounds.tolist()]
    return sorted(spans)


def test_passages_match_brute_force(spark, any_size):
    rng = random.Random(0)
    items = [(n, make_text(40, ("item", n))) for n in range(6)]
    rows = []
    for i in range(250):
        doc_words = words(rng.randint(0, 15), i)
        for _, item in rng.sample(items, 2):
            excerpt = item.split()[rng.randint(0, 12) : rng.randint(20, 40)]
            doc_words += [word if rng.random() > 0.2 else "other" for word in excerpt]
        rows.append((i, " ".join(doc_words)))
    expected = sorted(
        ((doc_id, brute_force_matches(text, items)) for doc_id, text in rows), key=str
    )
    assert passages(spark, rows, items) == expected
    assert 100 < sum(bool(spans) for _, spans in expected) < 250


def test_passages_match_brute_force_with_high_frequency_seeds(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "CROWDED_ABOVE", 2)
    rng = random.Random(1)
    phrases = [make_text(9, "short phrase"), make_text(15, "long phrase")]
    items = [
        (n, f"{make_text(n % 5, -n)} {phrases[n % 2]} {make_text(6, n)}")
        for n in range(1, 17)
    ]
    rows = []
    for i in range(200):
        mutated_words = [
            x if rng.random() > 0.2 else "other" for x in rng.choice(items)[1].split()
        ]
        rows.append((i, " ".join(words(i % 3, "lead") + mutated_words)))
    expected = [(doc_id, brute_force_matches(text, items)) for doc_id, text in rows]
    assert passages(spark, rows, items) == sorted(expected, key=str)
    clean_ids = [(doc_id,) for doc_id, spans in expected if not spans]
    clean_df = drop_contaminated(documents(spark, rows), benchmark(spark, items))
    assert_rows(clean_df.select("doc_id"), clean_ids)
    assert 20 < len(clean_ids) < 180
    assert passages(spark, [(1, phrases[0])], [*items, (0, phrases[0])]) == [
        (1, [(0, 9, 0)])
    ]


def test_common_phrase_generates_no_candidate_pairs(spark, monkeypatch):
    hit_counts = []
    original_verify = decontamination._verified

    def verify_spy(hits, design):
        hit_counts.append(hits.count())
        return original_verify(hits, design)

    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    rows = [
        (n, f"before{n} " * 5 + make_text(9, "phrase") + f" after{n}" * 5)
        for n in range(600)
    ]
    assert not any(spans for _, spans in passages(spark, rows[:300], rows[300:]))
    assert hit_counts == [0]


def test_matching_tolerates_at_most_two_substitutions(spark):
    item = words(13, "item")
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if i in positions else item[i] for i in range(13))
        for positions in substitutions
    ]
    benchmark_df = benchmark(spark, [(1, " ".join(item))])
    clean_df = drop_contaminated(documents(spark, enumerate(texts)), benchmark_df)
    assert_rows(
        clean_df.select("doc_id"),
        [(n,) for n, positions in enumerate(substitutions) if len(positions) == 3],
    )


def test_short_item_matching_tolerates_at_most_one_substitution(spark, any_size):
    items, cases = [(n, make_text(n, ("item", n))) for n in range(4, 13)], []
    for length, item in items:
        for positions in (
            combo for n in range(3) for combo in combinations(range(length), n)
        ):
            mutated_words = [
                "x" if i in positions else word for i, word in enumerate(item.split())
            ]
            start = len(cases) % 3
            is_overlap = len(positions) <= min(1, length - 4)
            text = " ".join(
                ["before"] * start + mutated_words + ["after"] * (len(cases) % 2)
            )
            cases.append(
                (text, [(start, start + length, length)] if is_overlap else [])
            )
        cases += [
            (part, []) for part in (*item.split(maxsplit=1), *item.rsplit(maxsplit=1))
        ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    expected = [(doc_id, spans) for doc_id, (_, spans) in enumerate(cases)]
    assert passages(spark, rows, items) == sorted(expected, key=str)
    clean_df = drop_contaminated(documents(spark, rows), benchmark(spark, items))
    assert_rows(
        clean_df.select("doc_id"),
        [(doc_id,) for doc_id, spans in expected if not spans],
    )


def test_matches_all_short_items_sharing_a_template(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "CROWDED_ABOVE", 2)
    template = make_text(7, "template")
    items = [(n, f"{template} word{n}") for n in range(5)]
    expected = [(1, [(0, 8, n) for n in range(5)]), (2, [])]
    assert passages(spark, [(1, f"{template} other"), (2, template)], items) == expected


def test_items_below_min_length_are_skipped_and_logged(spark, caplog):
    items = [(n, make_text(n, n)) for n in (0, 1, 3, 4, 20)]
    assert [doc_id for doc_id, spans in passages(spark, items, items) if not spans] == [
        0,
        1,
        3,
    ]
    assert "3 of 5 benchmark items have fewer than 4 words" in caplog.text
    design = SeedDesign(min_shared=1)
    clean_df = drop_contaminated(
        documents(spark, items), benchmark(spark, items), design
    )
    assert_rows(clean_df.select("doc_id"), [(0,)])


def test_handles_edge_case_documents_and_items(spark):
    item = make_text(20, "item")
    short_item = make_text(9, "short")
    tiny_item = make_text(5, "tiny")
    items = [
        (1, item),
        (1, item),
        (2, short_item),
        (3, tiny_item),
        (4, None),
        (5, ""),
        (None, make_text(13, 0)),
    ]
    cases = [
        ((1, item.upper().replace(" ", ", - \n")), [(0, 20, 1)]),
        ((2, f"{make_text(50_000, 'long')} {item}"), [(50_000, 50_020, 1)]),
        ((3, f"a {short_item} b {tiny_item}"), [(1, 10, 2), (11, 16, 3)]),
        ((3, f"a {short_item} b {tiny_item}"), [(1, 10, 2), (11, 16, 3)]),
        ((3, short_item + "x"), [(0, 9, 2)]),
        ((3, f"x{short_item}x"), []),
        ((None, make_text(13, 0)), [(0, 13, None)]),
        *((row, []) for row in EDGE_CASE_ROWS),
    ]
    rows = [row for row, _ in cases]
    assert passages(spark, rows, items) == sorted(
        ((row[0], spans) for row, spans in cases), key=str
    )
    clean_df = drop_contaminated(documents(spark, rows), benchmark(spark, items))
    assert clean_df.dtypes == documents(spark, []).dtypes
    assert_rows(
        clean_df.select("doc_id", "text"), [row for row, spans in cases if not spans]
    )


def test_handles_empty_input(spark):
    assert passages(spark, [(1, make_text(20, 1))], []) == [(1, [])]
    assert passages(spark, [], [(1, make_text(20, 1))]) == []


def test_rejects_seed_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="miss an overlap"):
        SeedDesign(masks=("111111",))
