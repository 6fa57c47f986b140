"""Test vector approximation file (VA-file) search against brute-force scoring."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tamis.llm import vector_search
from tamis.llm.vector_search import (
    quantize_vectors,
    to_fixed_point,
    refine_candidates,
    compute_score_bounds,
    search_top_k,
)
from tamis.sources.tables import create_small_dataframe
from tests.llm.samples import with_clashing_columns
from tests.support import assert_rows


def table(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "vec_id bigint, vector array<bigint>")
    )


@pytest.mark.parametrize(("bits", "largest"), [(1, 3), (6, 10**9)])
def test_top_k_is_exact_across_shards_and_blocks(spark, monkeypatch, bits, largest):
    monkeypatch.setattr(vector_search, "SHARD_COMPONENTS", 400)
    monkeypatch.setattr(vector_search, "BLOCK_COMPONENTS", 100)
    vectors = np.random.default_rng(0).integers(-largest, largest + 1, (600, 8))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    expected = []
    for query_id in range(0, 600, 20):
        scores = (vectors @ vectors[query_id]).tolist()
        top_ids = sorted(
            set(range(600)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:10]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert_rows(
        search_top_k(table(spark, rows), table(spark, rows[::20]), 10, bits), expected
    )


def test_score_bounds_hold_and_prune_most_candidates():
    vectors = np.random.default_rng(1).normal(0, 128, (5000, 64)).astype(np.int64)
    bounds = compute_score_bounds(vectors[:20], *quantize_vectors(vectors, bits=6))
    for query, (lower, upper) in zip(vectors, bounds):
        scores = vectors @ query
        assert (lower <= scores).all() and (scores <= upper).all()
        scored_ids, _ = refine_candidates(query, vectors, lower, upper, 10)
        assert (
            set(np.argsort(-scores)[:10]) <= set(scored_ids) and len(scored_ids) < 250
        )


def test_score_floor_from_earlier_shards_prunes_more_candidates():
    vectors = np.random.default_rng(2).normal(0, 128, (5000, 64)).astype(np.int64)
    ((lower, upper),) = compute_score_bounds(
        vectors[:1], *quantize_vectors(vectors, bits=6)
    )
    scores = vectors @ vectors[0]
    top_ids = np.argsort(-scores)[:2]
    ids_without_floor, _ = refine_candidates(vectors[0], vectors, lower, upper, 10)
    ids_with_floor, _ = refine_candidates(
        vectors[0], vectors, lower, upper, 10, floor=scores[top_ids[-1]]
    )
    assert set(top_ids) <= set(ids_with_floor) and len(ids_with_floor) < len(
        ids_without_floor
    )


def test_handles_components_at_integer_type_boundaries(spark):
    magnitudes = [2**bits + delta for bits in (7, 15, 31) for delta in (-1, 0, 1)]
    values = sorted(
        [*magnitudes, *(-magnitude for magnitude in magnitudes)], reverse=True
    )
    rows = [(rank, [value]) for rank, value in enumerate(values, 1)]
    result_df = search_top_k(table(spark, rows), table(spark, [(0, [1])]), k=len(rows))
    assert_rows(result_df, [(0, rank, rank, value) for rank, (value,) in rows])


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, [1, 2]),
        (2, [5]),
        (3, []),
        (4, [1, 1]),
        (4, [1, 1]),
        (5, [0, 0]),
        (5, [0, 1, 9]),
    ]
    rows += [(6, None), (7, [9, None]), (None, [9, 9]), (8, [2**40, 0])]
    result_df = search_top_k(
        table(spark, rows), table(spark, [rows[0], rows[0], (6, None)]), skip_own=False
    )
    assert_rows(
        result_df,
        [(1, 1, 1, 5), (1, 2, 2, 5), (1, 3, 4, 3), (1, 4, 5, 2), (1, 5, 3, 0)],
    )


def test_returns_no_rows_without_candidates_or_queries(spark):
    single_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert [
        search_top_k(*pair).count()
        for pair in [
            (single_df, single_df),
            (single_df, empty_df),
            (empty_df, single_df),
        ]
    ] == [0, 0, 0]


def test_to_fixed_point_rounds_down_and_nulls_invalid_values(spark):
    values = [0.5, -0.0001, math.nan, math.inf, -math.inf, 1e30, None]
    df = create_small_dataframe(spark, [(values,)], "x array<double>")
    assert df.select(to_fixed_point(col("x"), 1024)).first()[0] == [
        512,
        -1,
        *[None] * 5,
    ]
