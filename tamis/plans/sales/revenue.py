"""Revenue by region, category and payment method."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    format_number,
    grouping,
    last_day,
    lit,
    when,
)

from tamis.functions.aggregates import share_where, sum_or_zero
from tamis.functions.dates import period_number
from tamis.functions.numeric import percent
from tamis.operators.joins import checked_join
from tamis.operators.lookup import summarise, with_group_statistics
from tamis.operators.ordering import running_totals
from tamis.operators.quantiles import approximate_quantiles, medians, quantile
from tamis.operators.reshape import pivot_longer, pivot_sums, with_total_row
from tamis.operators.timeseries import series_window
from tamis.plans.sales.cleaning import CARD, CASH, MOBILE_PAYMENTS, UNKNOWN_PAYMENT
from tamis.plans.sales.store import load_sales
from tamis.sources.checkpoints import checkpoint_summary
from tamis.sources.tables import Output, read_table

QUARTER_COLUMNS = {"q1": 1, "q2": 2, "q3": 3, "q4": 4}

# Basket amount quantiles (capping bounds and quartiles), and the sketch's rank error tolerance.
BASKET_QUANTILE_LEVELS = (0.01, 0.25, 0.5, 0.75, 0.99)
BASKET_RANK_ERROR = 0.0002


def regional_sales_summary(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Summarise the sales by region and reconcile the result with the official region list."""
    sales = load_sales(spark, source, store, "region", "boutique", "montant")
    # Use grouping sets to count both amounts and shops per region in a single scan.
    grouping_sets = [["region", "montant"], ["region", "boutique"]]
    amount = col("value")
    counts = sales.groupingSets(grouping_sets, "region", "montant", "boutique").agg(
        (count("*") * grouping("boutique")).alias("sales")
    )
    region_counts = counts.dropna(subset="region").withColumnRenamed("montant", "value")
    weight = when(amount.isNotNull(), col("sales"))
    summary = summarise(
        running_totals(region_counts, ["value"], {"n": weight}, ["region"]),
        ["region"],
        n_transactions=F.sum("sales"),
        revenue=sum_or_zero(weight * amount),
        mean_basket=F.sum(weight * amount) / F.sum(weight),
        median_basket=quantile(0.5),
        n_shops=count("boutique"),
    )
    official_regions = read_table(spark, source, "regions_ref")
    joined_df = checked_join(
        summary,
        official_regions,
        ["region"],
        origins=("both", "sales_only", "list_only"),
    )
    measures = ("n_transactions", "revenue", "mean_basket", "median_basket", "n_shops")
    return joined_df.select("region", "origin", "zone", "superficie_km2", *measures)


def category_revenue_share(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Report the transaction count, revenue, median basket and revenue share per category."""
    sales = load_sales(spark, source, store, "categorie", "montant")
    totals = summarise(
        sales, ["categorie"], n_transactions=count("*"), revenue=sum_or_zero("montant")
    )
    basket_medians = medians(sales, "montant", "median_basket", ["categorie"])
    summary = with_group_statistics(checkpoint_summary(totals), whole=F.sum("revenue"))
    return summary.join(basket_medians, "categorie", "left").select(
        *totals.columns,
        "median_basket",
        bround(percent("revenue", "whole"), 1).alias("pct_revenue"),
        format_number(bround("revenue"), 0).alias("revenue_label"),
    )


def approx_basket_quantiles(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Estimate basket amount quartiles and capping bounds per category with a quantile sketch."""
    sales = load_sales(spark, source, store, "categorie", "montant")
    quantiles = approximate_quantiles(
        sales, "montant", BASKET_QUANTILE_LEVELS, ["categorie"], BASKET_RANK_ERROR
    )
    return quantiles.select("categorie", "p", "n", col("value").alias("amount"))


def category_payment_pivot(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Pivot revenue by category and payment method, with row and column totals."""
    sales = load_sales(spark, source, store, "categorie", "mode_paiement", "montant")
    azuli, torvo = MOBILE_PAYMENTS
    methods = {
        "especes": CASH,
        "mobile_azuli": azuli,
        "mobile_torvo": torvo,
        "carte": CARD,
        "inconnu": UNKNOWN_PAYMENT,
    }
    payment_method = col("mode_paiement")
    conditions = {name: payment_method == method for name, method in methods.items()}
    conditions |= {"autre": ~payment_method.isin(*methods.values()), "total": lit(True)}
    return with_total_row(
        pivot_sums(sales, ["categorie"], "montant", conditions), "categorie"
    )


def quarterly_revenue_table(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Pivot revenue by region and calendar quarter, summed across all years."""
    sales = load_sales(spark, source, store, "region", "date_vente", "montant")
    quarter = F.quarter("date_vente")
    conditions = {name: quarter == number for name, number in QUARTER_COLUMNS.items()}
    return pivot_sums(
        sales.dropna(subset=["region", "date_vente"]), ["region"], "montant", conditions
    )


def quarterly_revenue_reshape(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Write revenue by region and quarter in wide format, and in long format for charts."""
    out = Output(spark, output)
    wide_df = out.publish(
        "quarterly_revenue_table", quarterly_revenue_table(spark, source, store)
    )
    long_df = pivot_longer(
        wide_df, ["region"], QUARTER_COLUMNS, "quarter_no", "revenue"
    )
    return out.publish("quarterly_revenue_reshape", long_df)


def payment_mix_progress(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compute each region's monthly payment mix, with the previous month's mobile share."""
    sales = load_sales(spark, source, store, "region", "date_vente", "mode_paiement")
    payment_groups = {
        "pct_cash": [CASH],
        "pct_mobile": MOBILE_PAYMENTS,
        "pct_card": [CARD],
        "pct_unknown": [UNKNOWN_PAYMENT],
    }
    payment_method = col("mode_paiement")
    conditions = {
        name: payment_method.isin(*methods) for name, methods in payment_groups.items()
    }
    conditions["pct_other"] = ~payment_method.isin(
        *(method for methods in payment_groups.values() for method in methods)
    )
    monthly_mix = summarise(
        sales.withColumn("month_end", last_day("date_vente")),
        ["region", "month_end"],
        n_transactions=count("*"),
        **{
            name: 100 * share_where(condition) for name, condition in conditions.items()
        },
    )
    previous_month_window = series_window(
        period_number("month_end", "month"), ["region"]
    ).rangeBetween(-1, -1)
    valid_df = checkpoint_summary(monthly_mix).dropna(subset=["region", "month_end"])
    return valid_df.withColumn(
        "previous_pct_mobile", F.max("pct_mobile").over(previous_month_window)
    )
