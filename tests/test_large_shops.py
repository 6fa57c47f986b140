"""Tests for aggregating more shop-product pairs than the per-task row limit."""

from datetime import datetime

from tamis.catalog import get_reference_queries
from tamis.plans import sales
from tests.support import assert_matches_sql, max_partition_rows, write_tables


def test_revenue_matrix_is_aggregated_in_bounded_partitions(
    spark, tmp_path, tiny_tasks
):
    # Synthetic sales: many rare shop-product pairs, one hot key, and one pair with a null shop.
    shop_products = [(f"B{i // 3}", f"P{i % 3}") for i in range(1500)]
    shop_products += [("B0", "P0")] * 600 + [(None, "P0")]
    received_at = datetime(2025, 2, 1)
    rows = [
        (
            f"T{i}",
            "2025-01-02",
            "Nord",
            shop,
            product,
            "C",
            "250",
            2.0,
            "Carte",
            received_at,
        )
        for i, (shop, product) in enumerate(shop_products)
    ]
    source = write_tables(tmp_path, ventes=rows)
    totals = sales.shop_product_totals(spark, source)
    assert max_partition_rows(totals.filter("level = 'cell'")) < 2 * tiny_tasks
    assert_matches_sql(totals, get_reference_queries()["shop_product_totals"], source)
