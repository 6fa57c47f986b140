"""Write the clean sales table and load it for downstream reports."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import asc_nulls_last, current_date, lit

from tamis import __version__
from tamis.functions.columns import alias_columns
from tamis.operators.partitioning import choose_partition_count
from tamis.operators.validation import build_rule_report
from tamis.plans.sales.cleaning import (
    SALES_COLUMNS,
    clean_rules,
    clean_sales,
    cleaning_log_aggregates,
    clean_sales_for_audit,
    with_audit_columns,
)
from tamis.session import run_concurrently
from tamis.sources.files import read_json, write_json
from tamis.sources.tables import (
    Output,
    import_table,
    read_table,
    create_small_dataframe,
    list_table_files,
)

CLEAN_TABLE = "till_export_clean"

_INPUTS_MANIFEST = "_inputs.json"


class TypedExport(NamedTuple):
    """Materialised, deduplicated, typed ``rows`` with ``copies``, and their ``inputs`` digest."""

    rows: DataFrame
    inputs: str


def with_run_metadata(df: DataFrame) -> DataFrame:
    """Add the run date and job version columns."""
    return df.withColumns({"run_date": current_date(), "job_version": lit(__version__)})


def compute_inputs_digest(spark: SparkSession, source: str) -> str:
    """Hash the name, size and modification time of every input file to detect changes."""
    files = [
        list_table_files(spark, source, table) for table in ("ventes", "regions_ref")
    ]
    return hashlib.sha256(repr(files).encode()).hexdigest()


def till_export_clean(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Transform the raw point-of-sale export into the clean table that every sales report reads.

    The table is written in date order with its run date and job version. The job also writes the
    cleaning log, the validation report for the clean rows, and the malformed CSV lines with their
    counts. The table is only considered complete once all of these and the inputs manifest exist.
    """
    return _write_clean_table(spark, source, Output(spark, output))


def _write_clean_table(
    spark: SparkSession,
    source: str,
    out: Output,
    typed_export: TypedExport | None = None,
) -> DataFrame:
    inputs_digest = (
        typed_export.inputs if typed_export else compute_inputs_digest(spark, source)
    )
    raw, rejects = import_table(spark, source, "ventes")
    regions = read_table(spark, source, "regions_ref")
    audit_df = (
        with_audit_columns(typed_export.rows, regions)
        if typed_export
        else clean_sales_for_audit(raw, regions)
    )
    step_aggregates, (key_rule, *row_rules) = cleaning_log_aggregates(), clean_rules()
    # Include the id in the range key so a high-volume day can span several files.
    sort_keys = asc_nulls_last("date_vente"), "id_transaction"
    partitioned_df = audit_df.repartitionByRange(
        choose_partition_count(spark, raw.count()), *sort_keys
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys)
    observation = Observation()
    observed_df = sorted_df.observe(
        observation,
        *alias_columns(step_aggregates | {r.name: r.failures for r in row_rules}),
    )
    published_df = out.publish(
        CLEAN_TABLE, with_run_metadata(observed_df.select(*SALES_COLUMNS))
    )

    counts = observation.get | {
        key_rule.name: published_df.select(key_rule.failures).first()[0]
    }
    log_entries = [
        (step, step_no, counts[step])
        for step_no, step in enumerate(step_aggregates, start=1)
    ]
    failure_counts = [(rule.name, counts[rule.name]) for rule in (key_rule, *row_rules)]
    reports = {
        "journal": create_small_dataframe(
            spark, log_entries, "step string, step_no int, n_rows bigint"
        ),
        "validation": build_rule_report(spark, counts["rows_kept"], failure_counts),
        "rejects": rejects,
        "rejects_journal": rejects.groupBy("reason").count().toDF("entry", "n"),
    }
    run_concurrently(
        spark,
        lambda name: out.publish(f"{CLEAN_TABLE}_{name}", reports[name]),
        list(reports),
    )
    write_json(spark, out.path(CLEAN_TABLE, _INPUTS_MANIFEST), inputs_digest)
    return published_df.select(*SALES_COLUMNS)


def ensure_clean_table(
    spark: SparkSession,
    source: str,
    store: str,
    typed_export: TypedExport | None = None,
) -> None:
    """Build the clean table if it is missing or its input files have changed.

    A complete table is treated as current if the raw tables no longer exist in the source. Pass
    ``typed_export`` to reuse rows that are already deduplicated and typed.
    """
    stored_digest = read_json(
        spark, Output(spark, store).path(CLEAN_TABLE, _INPUTS_MANIFEST)
    )
    try:
        is_current = stored_digest == compute_inputs_digest(spark, source)
    except FileNotFoundError:
        is_current = stored_digest is not None
    if not is_current:
        _write_clean_table(spark, source, Output(spark, store), typed_export)


def load_sales(
    spark: SparkSession, source: str, store: str | None, *columns: str
) -> DataFrame:
    """Load clean sales columns from ``store`` if given, otherwise clean the source on the fly."""
    if store is None:
        return clean_sales(read_table(spark, source, "ventes"), *columns)
    ensure_clean_table(spark, source, store)
    return spark.read.parquet(Output(spark, store).path(CLEAN_TABLE)).select(*columns)
