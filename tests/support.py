"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

import math
import os
import threading
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tamis.operators import batches, lookup, spatial
from tamis.sources import checkpoints


def data_folder(scale: str = "sf0.001") -> Path:
    """Return the shared test data directory for a scale factor."""
    return Path(os.environ["TEST_DATA_DIR"], scale)


def arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, using the schema of the named raw table."""
    schema = pq.read_schema(data_folder() / f"{name}.parquet")
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write rows as raw Parquet tables and return the directory for use as a job's source."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_pandas(folder: str | Path, name: str) -> pd.DataFrame:
    """Read a raw table or a job's output table into a pandas DataFrame."""
    raw_path = Path(folder, f"{name}.parquet")
    return pq.read_table(
        raw_path if raw_path.exists() else Path(folder, name)
    ).to_pandas()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"]
    return partition_ids.to_pandas().value_counts().max()


def _values_match(
    actual: object, expected: object, tolerance: float, floor: float
) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance, floor) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=floor)
    return actual == expected


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = [str(value) for value in row if not isinstance(value, (float, list))]
    return exact_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
    floor: float = 1e-9,
) -> None:
    """Assert rows match in any order, with floats within relative `tolerance` or absolute `floor`."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            row, expected_row, tolerance, floor
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(query: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB query over the raw tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, folder: str | Path) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected = run_sql(query, folder)
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} != {expected.column_names}"
    assert_rows(df, zip(*(column.to_pylist() for column in expected.columns)))


def treat_data_as_large(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(checkpoints, "SMALL_ROWS", 3)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(lookup, "HOT_KEY_SAMPLE", 0.5)
    monkeypatch.setattr(batches, "FAN_IN", 2)
    monkeypatch.setattr(spatial, "CELL_ROWS", 64)
    monkeypatch.setattr(spatial, "PROBES_PER_TASK", 100)
    monkeypatch.setattr(spatial, "RESIDENTS_PER_TASK", 50)


@contextmanager
def losing_machines(spark: SparkSession, every: int = 3) -> Iterator[None]:
    """Simulate losing the worker that holds all shuffle files, once per `every` jobs."""
    sc = spark.sparkContext._jsc.sc()
    scheduler = sc.dagScheduler()
    host = sc.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()

    def inject_failures(last_job_count: int) -> int:
        n_failures = 0
        while not stop_event.wait(0.01):
            if (n_jobs := scheduler.numTotalJobs()) >= last_job_count + every:
                scheduler.workerRemoved("worker", host, "lost on purpose, for a test")
                last_job_count = n_jobs
                n_failures = n_failures + 1
        return n_failures

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures, scheduler.numTotalJobs())
        try:
            yield
        finally:
            stop_event.set()
    assert future.result(), "the work ended before a machine was lost"


def physical_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    """Return the DataFrame's formatted physical plan."""
    df.explain("formatted")
    return capsys.readouterr().out
