"""Test grouping by high-cardinality keys."""

from pyspark.sql.functions import count

from tamis.operators import partitioning
from tests.support import assert_rows


def test_partition_size_stays_bounded_as_row_count_grows(spark):
    for n_rows in (10**6, 10**8, 10**11):
        assert n_rows / partitioning.choose_partition_count(spark, n_rows) <= 1_500_000


def test_hot_key_is_detected_and_group_counts_are_exact(spark, tiny_tasks):
    df = spark.range(8000).selectExpr("if(id < 4000, id, NULL) AS key")
    assert len(partitioning.HighCardinalityGrouping.fit(df, ["key"], 8000, 40).hot) == 1
    counts_df = partitioning.summarise_high_cardinality(df, ["key"], n=count("*"))
    assert_rows(counts_df, [(None, 4000), *((key, 1) for key in range(4000))])
