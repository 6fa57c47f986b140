"""Product reports: high-revenue products and regional price differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, try_divide

from tamis.operators.inference.means import one_way_anova
from tamis.operators.inference.multiplicity import adjust_p_values, significant
from tamis.operators.inference.ranks import kruskal_wallis
from tamis.operators.lookup import join_lookup, filter_groups, summarise
from tamis.operators.quantiles import frequency_table, quantile
from tamis.plans.sales.store import load_sales
from tamis.sources.checkpoints import checkpoint_summary
from tamis.sources.tables import read_table


def major_product_sales(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    threshold: float = 10_000_000,
) -> DataFrame:
    """Return all sales of products whose total revenue exceeds ``threshold``."""
    sales = load_sales(
        spark, source, store, "id_transaction", "date_vente", "produit", "montant"
    )
    exceeds_threshold = col("product_revenue") > threshold
    return filter_groups(
        sales, ["produit"], exceeds_threshold, product_revenue=F.sum("montant")
    )


def sale_group_comparison(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compare each sale with its region and product aggregates, and add a regional price index."""
    columns = ("id_transaction", "region", "produit", "prix_unitaire", "montant")
    sales = load_sales(spark, source, store, *columns)
    price_counts = frequency_table(sales, "prix_unitaire", ["produit"])
    product_stats = summarise(
        price_counts, ["produit"], mean_price=F.max("mean"), median_price=quantile(0.5)
    )
    enriched_df = join_lookup(sales, product_stats, ["produit"]).withColumn(
        "relative_price", try_divide("prix_unitaire", "median_price")
    )
    region_stats = summarise(
        enriched_df.dropna(subset="region"),
        ["region"],
        region_revenue=F.sum("montant"),
        region_price_index=avg("relative_price"),
    )
    return join_lookup(enriched_df, region_stats, ["region"]).select(
        *columns,
        try_divide("montant", "region_revenue").alias("region_share"),
        expr("prix_unitaire - mean_price AS price_gap"),
        "relative_price",
        "region_price_index",
    )


def regional_price_tests(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Test whether each product's price differs between the official regions.

    The false discovery rate is controlled across all products tested.
    """
    sales = load_sales(spark, source, store, "produit", "region", "prix_unitaire")
    official_regions = read_table(spark, source, "regions_ref").select("region")
    price_counts = checkpoint_summary(
        join_lookup(
            sales.groupBy(sales.columns).count(),
            official_regions,
            ["region"],
            "left_semi",
        )
    )
    anova = one_way_anova(
        price_counts, "prix_unitaire", "region", ["produit"], weight="count"
    )
    kruskal = kruskal_wallis(
        price_counts, "prix_unitaire", "region", ["produit"], weight="count"
    )
    return adjust_p_values(anova.join(kruskal, "produit"), "h_p").select(
        "produit",
        "n",
        col("n_groups").alias("n_regions"),
        "f_stat",
        "f_p",
        "eta_squared",
        "h_stat",
        "h_p",
        col("p_bh").alias("p_adjusted"),
        significant("p_bh").alias("significant"),
    )
