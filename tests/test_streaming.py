"""Test that streaming results match batch results regardless of file splits, order or replay."""

import os
from pathlib import Path

import pyarrow.parquet as pq

from tamis import streaming
from tamis.catalog import get_reference_queries
from tamis.plans.households import mobile_money_model
from tamis.sources.tables import stream_table
from tamis.streaming.sales import _deduplicate_sales
from tests.support import (
    assert_matches_sql,
    assert_rows,
    physical_plan,
    read_pandas,
    collect_rows,
)


def write_input_batch(
    source: str, input_dir: Path, table: str, batch_index: int
) -> None:
    """Write every third row to a file, backdating its mtime by 30 days per batch index."""
    rows = pq.read_table(f"{source}/{table}.parquet")
    path = input_dir / f"{table}.parquet" / f"part-{batch_index}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows.take(list(range(batch_index, len(rows), 3))), path)
    mtime = path.stat().st_mtime - batch_index * 30 * 86_400
    os.utime(path, (mtime, mtime))


def delete_last_commit(output_dir: Path, job_name: str) -> None:
    """Delete the latest commit to simulate a failure between writing and committing a batch."""
    commits_dir = output_dir / f"{job_name}_checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_restart(spark, job_name: str, table: str, source: str, work_dir: Path):
    job = getattr(streaming, job_name)
    input_dir = work_dir / "inbox"
    output_dir = work_dir / "out"
    write_input_batch(source, input_dir, table, 0)
    write_input_batch(source, input_dir, table, 1)
    job(spark, str(input_dir), str(output_dir), files_per_batch=1)
    delete_last_commit(output_dir, job_name)
    write_input_batch(source, input_dir, table, 2)
    return job(spark, str(input_dir), str(output_dir), files_per_batch=1)


def test_running_total_counts_each_file_exactly_once(spark, source, tmp_path):
    result = run_with_restart(
        spark, "stream_quantity_total", "ventes", source, tmp_path
    )
    assert_matches_sql(result, get_reference_queries()["stream_quantity_total"], source)


def test_daily_revenue_deduplicates_across_batches_and_restarts(
    spark, source, clean_sales, tmp_path
):
    original_conf = spark.conf.getAll
    result = run_with_restart(spark, "stream_daily_takings", "ventes", source, tmp_path)
    assert_matches_sql(result, get_reference_queries()["stream_daily_takings"], source)
    excluded_count = clean_sales[["date_vente", "region"]].isna().any(axis=1).sum()
    assert (
        read_pandas(tmp_path / "out", "daily_takings_left_out").n.sum()
        == excluded_count
    )
    assert spark.conf.getAll == original_conf


def test_deduplication_does_not_depend_on_processing_time(spark, source, capsys):
    plan = physical_plan(
        _deduplicate_sales(stream_table(spark, source, "ventes")), capsys
    )
    assert "StreamingDeduplicate" in plan and "timestamp" not in plan.replace(
        "timestamp_ntz", ""
    )


def test_streaming_scores_match_batch_scores(spark, source, tmp_path):
    batch_df = mobile_money_model(spark, source, str(tmp_path / "out"))
    expected = collect_rows(batch_df.select("id_menage", "probability", "predicted"))
    assert_rows(
        run_with_restart(
            spark, "stream_household_scoring", "menages", source, tmp_path
        ),
        expected,
    )
    assert_rows(streaming.stream_household_scoring(spark, source), expected, floor=1e-7)


def test_empty_stream_returns_zero_totals(spark, tmp_path):
    (tmp_path / "ventes.parquet").mkdir()
    assert_rows(streaming.stream_quantity_total(spark, str(tmp_path)), [(0, 0, 0.0)])
