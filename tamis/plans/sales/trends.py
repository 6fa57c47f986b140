"""Revenue time series reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, lag, lit, row_number

from tamis.functions.numeric import percent
from tamis.operators.ordering import running_totals, select_positions
from tamis.operators.timeseries import series_window, moving_mean, resample
from tamis.plans.sales.store import load_sales


def daily_revenue_smoothing(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Smooth daily revenue across all shops with centred 7-day and 30-day moving averages."""
    sales = load_sales(spark, source, store, "date_vente", "montant")
    daily_revenue = resample(
        sales, "date_vente", "day", "jour", {"revenue": F.sum("montant")}
    )
    return daily_revenue.withColumns(
        {
            f"mean_{n_days}": moving_mean("revenue", "jour", n_days, centred=True)
            for n_days in (7, 30)
        }
    )


def weekly_revenue_record(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compute weekly revenue, its change and four-week moving average, and flag the peak week."""
    sales = load_sales(spark, source, store, "date_vente", "montant")
    weekly_revenue = resample(
        sales, "date_vente", "week", "week_end", {"revenue": F.sum("montant")}
    )
    revenue = col("revenue")
    previous_revenue = lag(revenue).over(series_window("week_end"))
    return weekly_revenue.withColumns(
        {
            "change_pct": percent(revenue - previous_revenue, previous_revenue),
            "mean_4": moving_mean(revenue, "week_end", 4),
            "is_record": row_number().over(Window.orderBy(revenue.desc(), "week_end"))
            == 1,
        }
    )


def monthly_revenue_trend(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compute monthly revenue by region and category, with monthly change and running totals."""
    group_keys = ["region", "categorie"]
    sales = load_sales(
        spark, source, store, *group_keys, "date_vente", "montant"
    ).dropna(subset="region")
    aggregates = {"n_transactions": count("*"), "revenue": F.sum("montant")}
    revenue = col("revenue")
    window = series_window("month_end", group_keys)
    previous_revenue = lag(revenue).over(window)
    return resample(
        sales, "date_vente", "month", "month_end", aggregates, group_keys
    ).withColumns(
        {
            "previous_revenue": previous_revenue,
            "revenue_change": revenue - previous_revenue,
            "change_pct": percent(revenue - previous_revenue, previous_revenue),
            "cumulative_revenue": F.sum(revenue).over(window),
            "running_mean": avg(revenue).over(window),
        }
    )


def sales_date_numbering(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    start: int = 0,
    end: int | None = None,
    include_end: bool = False,
) -> DataFrame:
    """Add zero-based row numbers and running revenue in date order; optionally select a range."""
    sort_keys = ("date_vente", "id_transaction", "montant")
    totals = running_totals(
        load_sales(spark, source, store, *sort_keys),
        [asc_nulls_last(name) for name in sort_keys],
        {"rows": lit(1), "revenue": "montant"},
    )
    numbered_df = totals.selectExpr(
        "rows_running - 1 AS row_no",
        "id_transaction",
        "date_vente",
        "montant",
        "revenue_running AS running_revenue",
    )
    return select_positions(numbered_df, "row_no", start, end, include_end)
