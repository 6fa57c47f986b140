"""Test that jobs produce the same tables and audit logs when shuffle files are lost mid-run."""

from tamis.plans.sales import till_export_clean
from tests.support import assert_rows, losing_machines, collect_rows


def test_cleaning_counts_each_sale_once_after_shuffle_file_loss(
    spark, source, store, tmp_path
):
    with losing_machines(spark, every=2):
        till_export_clean(spark, source, str(tmp_path))
    for suffix in ("", "_journal", "_validation"):
        recovered_df, baseline_df = (
            spark.read.parquet(f"{output_dir}/till_export_clean{suffix}").drop(
                "run_date"
            )
            for output_dir in (tmp_path, store)
        )
        assert_rows(recovered_df, collect_rows(baseline_df))
