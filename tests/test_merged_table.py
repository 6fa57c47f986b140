"""Tests for upserts whose keys span all of the table's data files."""

from datetime import timedelta

import pyarrow.parquet as pq

from tamis.plans.sales.ledger import merge_delivery, open_ledger
from tamis.sources.schemas import SCHEMAS
from tamis.sources.tables import create_small_dataframe
from tests.awkward import MARCH, sale
from tests.support import assert_rows


def upsert_batch(spark, table_dir, day: int, sale_ids) -> dict[int, tuple]:
    rows = {
        i: sale(i, price=str(day), received=MARCH + timedelta(day)) for i in sale_ids
    }
    batch = create_small_dataframe(spark, rows.values(), SCHEMAS["ventes"])
    merge_delivery(open_ledger(spark, str(table_dir)), str(day), batch)
    return rows


def test_sparse_updates_do_not_rewrite_the_table(spark, tmp_path):
    latest = {}
    for day in range(4):
        latest |= upsert_batch(spark, tmp_path, day, [*range(day, 400, 4), *range(day)])
    upsert_batch(spark, tmp_path, 2, [0, 1])
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.glob("*/part-*"))
        == 406
    )
    ledger = open_ledger(spark, str(tmp_path))
    assert_rows(ledger.read(), latest.values())
    changes = [tuple(row[2:]) for row in ledger.history().collect()]
    assert changes == [(100, 0), (100, 1), (100, 2), (100, 3), (0, 0)]


def test_mostly_superseded_file_is_compacted_without_restoring_stale_rows(
    spark, tmp_path
):
    latest = {}
    for day, sale_ids in enumerate([range(30), range(10), range(7), [7, 40]]):
        latest |= upsert_batch(spark, tmp_path, day, sale_ids)
    ledger = open_ledger(spark, str(tmp_path))
    assert not [file for file in ledger.files if file.startswith("000002/part-")]
    for file in set(tmp_path.rglob("part-*")) - {
        tmp_path / file for file in ledger.files
    }:
        file.unlink()
    assert_rows(ledger.read(), latest.values())
