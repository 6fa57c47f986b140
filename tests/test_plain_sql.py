"""Compare every job expressible in plain SQL with its reference query, including edge-case rows."""

import pytest

from tamis.catalog import get_jobs, get_reference_queries
from tests.support import assert_matches_sql


@pytest.mark.parametrize("name", get_reference_queries())
def test_result_matches_reference_query(spark, source, name):
    assert_matches_sql(
        get_jobs()[name](spark, source), get_reference_queries()[name], source
    )


@pytest.mark.parametrize("name", ["sales_date_numbering", "shop_league_table"])
def test_stored_sales_match_reference_query_on_large_data_path(
    spark, source, store, large, name
):
    assert_matches_sql(
        get_jobs()[name](spark, source, store=store),
        get_reference_queries()[name],
        source,
    )
