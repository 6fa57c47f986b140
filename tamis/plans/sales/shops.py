"""Shop-level performance reports and inventory valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, grouping, isnotnull, lit, month

from tamis.functions.aggregates import sum_or_zero
from tamis.functions.columns import alias_columns, recode
from tamis.functions.numeric import percent
from tamis.operators.joins import align_tables, join_with_origin
from tamis.operators.lookup import summarise
from tamis.operators.partitioning import summarise_high_cardinality
from tamis.operators.quantiles import with_ranks
from tamis.operators.timeseries import carry_forward
from tamis.plans.sales.store import load_sales
from tamis.sources.checkpoints import checkpoint_summary
from tamis.sources.tables import read_table

_SHOP_PRODUCT_KEYS = ["boutique", "produit"]


def shop_league_table(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Rank shops by revenue, transactions and mean basket to find the top and bottom performers."""
    shop_metrics = summarise(
        load_sales(spark, source, store, "boutique", "montant").dropna(
            subset="boutique"
        ),
        ["boutique"],
        n_transactions=count("*"),
        revenue=sum_or_zero("montant"),
        mean_basket=avg("montant"),
    )
    rank_keys = {
        "revenue_rank": -col("revenue"),
        "transactions_rank": -col("n_transactions"),
        "basket_rank": -col("mean_basket"),
        "rank_from_bottom": col("revenue"),
    }
    return with_ranks(checkpoint_summary(shop_metrics), rank_keys)


def shop_half_year_comparison(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compare H1 and H2 sales per shop, including shops with sales in only one half-year."""
    sales = load_sales(spark, source, store, "boutique", "date_vente", "montant")
    is_first_half = month("date_vente") <= 6
    half_year_totals = {
        name: summarise(
            sales.filter(isnotnull("boutique") & in_period),
            ["boutique"],
            n_transactions=count("*"),
            revenue=sum_or_zero("montant"),
        )
        for name, in_period in (("h1", is_first_half), ("h2", ~is_first_half))
    }
    change_pct = percent(expr("revenue_h2 - revenue_h1"), "revenue_h1")
    return align_tables(half_year_totals, ["boutique"]).withColumn(
        "change_pct", change_pct
    )


def shop_product_totals(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Aggregate units and revenue by shop and product, with subtotals and a grand total."""
    sales = load_sales(spark, source, store, *_SHOP_PRODUCT_KEYS, "quantite", "montant")
    detail_df = summarise_high_cardinality(
        sales.dropna(subset="boutique"),
        _SHOP_PRODUCT_KEYS,
        units=sum_or_zero("quantite"),
        revenue=sum_or_zero("montant"),
    )
    # Roll up from the shop-product aggregates so all three union branches reuse their shuffle.
    aggregates = alias_columns(
        {name: sum_or_zero(name) for name in ("units", "revenue")}
    )
    level = recode(grouping("produit"), {1: "shop", 0: "product"}).alias("level")
    subtotals = detail_df.groupingSets(
        [["boutique"], ["produit"]], *_SHOP_PRODUCT_KEYS
    ).agg(level, *aggregates)
    grand_total = detail_df.select(lit("all").alias("level"), *aggregates)
    return (
        detail_df.select(lit("cell").alias("level"), "*")
        .unionByName(subtotals)
        .unionByName(grand_total, allowMissingColumns=True)
    )


def shop_price_forward_fill(
    spark: SparkSession, source: str, store: str | None = None, max_days: int = 7
) -> DataFrame:
    """Build each shop's daily price list, forward-filling prices for up to ``max_days`` days."""
    sales = load_sales(
        spark, source, store, *_SHOP_PRODUCT_KEYS, "date_vente", "prix_unitaire"
    )
    renamed_df = sales.withColumnRenamed("date_vente", "jour")
    daily_prices = summarise(
        renamed_df, [*_SHOP_PRODUCT_KEYS, "jour"], price=avg("prix_unitaire")
    ).dropna()
    return carry_forward(daily_prices, "jour", max_days, _SHOP_PRODUCT_KEYS)


def stock_valuation(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Value stock at each shop's mean prices, keeping products with no price or no stock record."""
    sales = load_sales(spark, source, store, *_SHOP_PRODUCT_KEYS, "prix_unitaire")
    prices = summarise(
        sales, _SHOP_PRODUCT_KEYS, mean_price=avg("prix_unitaire")
    ).dropna()
    stock = summarise(
        read_table(spark, source, "stocks"), _SHOP_PRODUCT_KEYS, units=F.sum("unites")
    )
    joined_df = join_with_origin(
        prices, stock, _SHOP_PRODUCT_KEYS, origins=("both", "price_only", "stock_only")
    )
    stock_value = expr("mean_price * units AS stock_value")
    return joined_df.select(
        *_SHOP_PRODUCT_KEYS, "origin", "mean_price", "units", stock_value
    )
