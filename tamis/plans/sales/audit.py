"""Data quality reports on the point-of-sale export and the effects of cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnotnull, when

from tamis.functions.text import repair_encoding, strip_accents
from tamis.operators.duplicates import find_duplicate_keys
from tamis.operators.joins import fuzzy_match_names, join_report
from tamis.operators.lookup import (
    with_membership_flag,
    summarise,
    with_group_statistics,
)
from tamis.operators.profiling import profile_text_patterns, sketch_columns
from tamis.operators.reshape import union_tables
from tamis.operators.validation import Rule, check_rules
from tamis.plans.sales.cleaning import (
    drop_ingestion_metadata,
    clean_rules,
    build_cleaning_log,
    raw_rules,
    clean_sales_for_audit,
    valid_quantity,
    with_clean_region,
)
from tamis.plans.sales.ledger import delivery_month
from tamis.plans.sales.store import load_sales
from tamis.sources.checkpoints import materialise, checkpoint_summary
from tamis.sources.tables import Output, read_table


def till_cleaning_journal(spark: SparkSession, source: str) -> DataFrame:
    """Count the changes made by each cleaning step to guard against silent data loss."""
    raw_df = read_table(spark, source, "ventes")
    regions = read_table(spark, source, "regions_ref")
    return build_cleaning_log(clean_sales_for_audit(raw_df, regions))


def till_validation_rules(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    more_raw_rules: Sequence[Rule] = (),
    more_clean_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Validate the export against named data quality rules before and after cleaning."""
    raw_df = read_table(spark, source, "ventes")
    regions = read_table(spark, source, "regions_ref")
    flagged_df = with_membership_flag(
        raw_df, "region", regions.select("region"), "listed"
    )
    stages = {
        "raw": check_rules(flagged_df, [*raw_rules(), *more_raw_rules]),
        "clean": check_rules(
            clean_sales_for_audit(raw_df, regions), [*clean_rules(), *more_clean_rules]
        ),
    }
    return Output(spark, output).publish(
        "till_validation_rules", union_tables(stages, "stage")
    )


def value_shape_census(spark: SparkSession, source: str) -> DataFrame:
    """Count the raw date and price formats to identify which ones cleaning must handle."""
    return profile_text_patterns(
        read_table(spark, source, "ventes"), ["date_vente", "prix_unitaire"]
    )


def approx_distinct_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each monthly batch and the full export, approximating distinct counts to cut cost."""
    raw_df = read_table(spark, source, "ventes")
    return sketch_columns(
        raw_df.withColumn("delivery", delivery_month()).drop("recu_le"), "delivery"
    )


def invalid_quantity_values(spark: SparkSession, source: str) -> DataFrame:
    """List invalid quantities to help distinguish sentinel values and typos from returns."""
    sales = drop_ingestion_metadata(read_table(spark, source, "ventes"))
    invalid_df = sales.filter(isnotnull("quantite") & valid_quantity().isNull())
    error_type = when(col("quantite") > 0, "too_large").otherwise("not_positive")
    return summarise(
        invalid_df.withColumn("fault", error_type),
        ["quantite", "fault"],
        n_rows=count("*"),
        n_shops=count_distinct("boutique"),
    )


def repeated_transactions(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate transaction IDs and the columns with conflicting values."""
    return find_duplicate_keys(
        drop_ingestion_metadata(read_table(spark, source, "ventes")), ["id_transaction"]
    )


def region_spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """List all region spellings and detect unknown names, missing accents and encoding errors."""
    regions = read_table(spark, source, "regions_ref").select("region")
    raw_spellings = (
        read_table(spark, source, "ventes")
        .select(col("region").alias("spelling"))
        .dropna()
    )
    counts = summarise(raw_spellings, ["spelling"], n_rows=count("*"))
    normalised_df = with_clean_region(
        counts.withColumn("normalised", col("spelling")), "normalised"
    )
    spellings = with_group_statistics(
        checkpoint_summary(normalised_df), ["normalised"], n_spellings=count("*")
    )
    flagged_df = with_membership_flag(spellings, "normalised", regions, "listed")
    return with_membership_flag(
        flagged_df.withColumn("unaccented", strip_accents("normalised")),
        "unaccented",
        regions.select(strip_accents("region")),
        "listed_unaccented",
    ).withColumn("repaired", repair_encoding("spelling"))


def region_fuzzy_match(
    spark: SparkSession, source: str, store: str | None = None, cutoff: float = 0.7
) -> DataFrame:
    """Suggest the closest reference region for each unmatched name, for manual review."""
    regions = read_table(spark, source, "regions_ref").select("region")
    counts = summarise(
        load_sales(spark, source, store, "region"), ["region"], n_rows=count("*")
    )
    unmatched_df = (
        checkpoint_summary(counts).dropna().join(regions, "region", "left_anti")
    )
    return fuzzy_match_names(unmatched_df, regions, "region", cutoff)


def join_safety_report(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Report duplicate keys, unmatched rows and join sizes before joining sales to other tables."""
    join_keys = {"regions_ref": ["region"], "stocks": ["boutique", "produit"]}
    sales = materialise(
        load_sales(spark, source, store, "region", "boutique", "produit")
    )
    reports = {
        table: join_report(sales, read_table(spark, source, table), keys)
        for table, keys in join_keys.items()
    }
    return union_tables(reports, "right_table")
