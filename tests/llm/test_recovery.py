"""Fault-tolerance tests: operator results must not change when shuffle files are lost mid-job."""

import pytest

from tamis.llm import queries
from tamis.llm.jaccard_join import jaccard_components
from tests.llm.samples import documents, make_text
from tests.llm.test_jaccard_join import (
    brute_force_jaccard_clusters,
    generate_near_duplicates,
)
from tests.support import assert_rows, data_folder, losing_machines, collect_rows

QUERIES = [
    queries.url_verdicts,
    queries.nearest_embeddings,
    queries.document_secrets,
    queries.document_languages,
    queries.document_quality,
    queries.benchmark_overlaps,
    queries.token_record_export,
    queries.token_round_trip,
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_results_are_unchanged_after_shuffle_file_loss(spark, query):
    expected = collect_rows(query(spark, str(data_folder())))
    with losing_machines(spark):
        assert_rows(query(spark, str(data_folder())), expected)


def test_jaccard_join_counts_each_edge_exactly_once_after_shuffle_file_loss(spark):
    rows = list(
        enumerate(
            [
                *generate_near_duplicates(40, 1),
                *generate_near_duplicates(5, 2),
                *[make_text(40, "copied")] * 20,
            ]
        )
    )
    with losing_machines(spark, every=5):
        assert_rows(
            jaccard_components(documents(spark, rows)),
            brute_force_jaccard_clusters(rows, 5, 80),
        )
