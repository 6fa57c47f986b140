"""Point-in-time snapshots of the sales dashboard, one per monthly delivery.

Cleaning the export once per delivery would multiply the cost by the number of deliveries. Instead,
each distinct sale is tagged with its first delivery and pre-aggregated once. Only those aggregates
are replicated for later deliveries, with amounts imputed from the median quantities as of each
delivery. The latest clean table is built from the same deduplicated sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    explode,
    lag,
    last_day,
    lit,
    lpad,
    replace,
    try_divide,
    when,
)

from tamis.functions.aggregates import sum_or_zero
from tamis.functions.columns import constant_array, stack
from tamis.operators.lookup import join_lookup, with_membership_flag, summarise
from tamis.operators.partitioning import summarise_high_cardinality
from tamis.operators.quantiles import medians
from tamis.plans.sales.cleaning import (
    MOBILE_PAYMENTS,
    drop_ingestion_metadata,
    explode_cleaning_counts,
    valid_quantity,
    with_types,
)
from tamis.plans.sales.ledger import compute_delivery_digests, delivery_month
from tamis.plans.sales.products import regional_price_tests
from tamis.plans.sales.revenue import payment_mix_progress
from tamis.plans.sales.shops import shop_league_table
from tamis.plans.sales.store import (
    TypedExport,
    ensure_clean_table,
    compute_inputs_digest,
    with_run_metadata,
)
from tamis.session import run_concurrently
from tamis.sources.checkpoints import materialise
from tamis.sources.files import read_json, write_json
from tamis.sources.tables import (
    Output,
    import_table,
    read_table,
    create_small_dataframe,
)

DASHBOARD = "sales_dashboard"
LATEST_REPORTS = (shop_league_table, payment_mix_progress, regional_price_tests)

_GROUP_KEYS = ["region", "categorie", "month_end"]
_SCHEMA = """
    delivery string, region string, categorie string, month_end date, n_transactions bigint,
    n_shops bigint, n_mobile bigint, revenue double, mean_basket double, revenue_before double"""


def _min_first_seen() -> Column:
    """Aggregate the earliest ``since`` month, compared as an integer to avoid a sort."""
    year_month = lpad(F.min(replace("since", lit("-"), lit("")).cast("int")), 6, "0")
    return concat(year_month.substr(1, 4), lit("-"), year_month.substr(5, 2))


def _deduplicate_sales(raw: DataFrame) -> DataFrame:
    """Return distinct typed sales with their count (``copies``) and first delivery (``since``)."""
    sales = drop_ingestion_metadata(raw.withColumn("since", delivery_month()))
    dedup_keys = sales.drop("since").columns
    return with_types(
        summarise_high_cardinality(
            sales, dedup_keys, copies=count("*"), since=_min_first_seen()
        )
    )


def _expand_by_delivery(df: DataFrame, deliveries: Sequence[str]) -> DataFrame:
    """Replicate each row for every ``delivery`` from its ``since`` month onwards."""
    exploded_df = df.withColumn(
        "delivery", explode(constant_array(deliveries, "string"))
    )
    return exploded_df.filter("delivery >= since")


def _aggregate_product_sales(sales: DataFrame, deliveries: Sequence[str]) -> DataFrame:
    """Aggregate by group and product as of each delivery, with the product ``median`` quantity."""
    price = col("prix_unitaire")
    quantity = col("valid")
    aggregates = summarise(
        sales,
        ["since", *_GROUP_KEYS, "produit"],
        n=count("*"),
        n_mobile=count_if(col("mode_paiement").isin(*MOBILE_PAYMENTS)),
        n_priced=count(price),
        n_positive=count_if(price > 0),
        n_sent=count("quantite"),
        n_valid=count(quantity),
        n_whole=count_if(quantity >= 1),
        n_valued=count(price * quantity),
        amount=sum_or_zero(price * quantity),
        open_prices=F.sum(when(quantity.isNull(), price)),
    )
    quantity_counts = _expand_by_delivery(
        sales.groupBy("since", "produit", "valid").count(), deliveries
    )
    product_medians = medians(
        quantity_counts, "valid", "median", ["delivery", "produit"], "count"
    )
    return join_lookup(
        _expand_by_delivery(materialise(aggregates), deliveries),
        product_medians,
        ["delivery", "produit"],
    )


def _figures(
    sales: DataFrame, cells: DataFrame, deliveries: Sequence[str]
) -> DataFrame:
    keys = ["delivery", *_GROUP_KEYS]
    revenue = F.expr("sum(amount + zeroifnull(open_prices * median))")
    metrics = summarise(
        cells.dropna(subset=["region", "month_end"]),
        keys,
        n_transactions=F.sum("n"),
        n_mobile=F.sum("n_mobile"),
        revenue=revenue,
        mean_basket=try_divide(
            revenue, F.expr("sum(if(median IS NULL, n_valued, n_priced))")
        ),
    )
    shops_first_seen = summarise_high_cardinality(
        sales, [*_GROUP_KEYS, "boutique"], since=_min_first_seen()
    )
    new_shops = summarise(
        shops_first_seen, [*_GROUP_KEYS, "since"], n=count("boutique")
    )
    shop_counts = summarise(
        _expand_by_delivery(new_shops, deliveries), keys, n_shops=F.sum("n")
    )
    previous_revenue = lag("revenue").over(
        Window.partitionBy(*_GROUP_KEYS).orderBy("delivery")
    )
    return join_lookup(metrics, shop_counts, keys).withColumn(
        "revenue_before", previous_revenue
    )


def _build_audit_reports(
    raw: DataFrame,
    regions: DataFrame,
    sales: DataFrame,
    cells: DataFrame,
    deliveries: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Build the cleaning log and the validation report as of each delivery."""
    raw_counts = raw.groupBy(delivery_month().alias("since")).agg(
        count("*").alias("n_read")
    )
    first_seen = summarise_high_cardinality(
        sales, ["id_transaction"], since=_min_first_seen()
    )
    ingestion_counts = raw_counts.unionByName(
        summarise(first_seen, ["since"], n_ids=count("*")), True
    )
    flagged_df = with_membership_flag(
        cells, "region", regions.select("region"), "listed"
    )
    step_exprs = {
        "rows_read": "sum(n_read)",
        "duplicates_removed": "sum(n_read) - sum(n)",
        "prices_unparsed": "sum(n - n_priced)",
        "dates_unparsed": "sum(n * int(month_end IS NULL))",
        "regions_unlisted": "sum(n * int(region IS NOT NULL AND NOT listed))",
        "quantities_invalid": "sum(n_sent - n_valid)",
        "quantities_imputed": "sum(n - n_valid)",
        "quantities_unfilled": "sum(n * int(median IS NULL))",
        "rows_kept": "sum(n)",
    }
    failure_exprs = {
        "id_unique": "sum(n) - sum(n_ids)",
        "region_listed": "sum(n * int(NOT listed))",
        "quantity_in_range": "sum(if(median >= 1, n_valid, n) - n_whole)",
        "price_positive": "sum(n - n_positive)",
        "date_converted": step_exprs["dates_unparsed"],
    }
    aggregates = {
        name: F.expr(expr) for name, expr in (step_exprs | failure_exprs).items()
    }
    combined_df = flagged_df.unionByName(
        _expand_by_delivery(ingestion_counts, deliveries), allowMissingColumns=True
    )
    totals = materialise(summarise(combined_df, ["delivery"], **aggregates))
    rule_rows = [
        (rule, col("rows_kept"), col(rule), col(rule) == 0) for rule in failure_exprs
    ]
    return (
        totals.select("delivery", explode_cleaning_counts()),
        totals.select(
            "delivery", stack(rule_rows, "rule_name", "n_rows", "n_failed", "passed")
        ),
    )


def _write_delivery_partitions(
    out: Output,
    raw: DataFrame,
    regions: DataFrame,
    distinct_sales: DataFrame,
    deliveries: Sequence[str],
    first: int,
) -> None:
    """Overwrite only the partitions for deliveries from index ``first`` onwards."""
    required_deliveries = deliveries[max(first - 1, 0) :]
    sales = distinct_sales.withColumns(
        {"month_end": last_day("date_vente"), "valid": valid_quantity()}
    )
    aggregates = _aggregate_product_sales(sales, required_deliveries)
    cleaning_log, validation = _build_audit_reports(
        raw, regions, sales, aggregates, required_deliveries
    )
    tables = {
        "": _figures(sales, aggregates, required_deliveries),
        "_journal": cleaning_log,
        "_validation": validation,
    }
    for suffix, table in tables.items():
        updates_df = with_run_metadata(
            table.filter(col("delivery") >= deliveries[first])
        ).repartition("delivery")
        writer = updates_df.write.option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("delivery")
        writer.parquet(out.path(DASHBOARD + suffix), mode="overwrite")


def sales_dashboard_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Audit, clean and publish the dashboard as of each delivery; late data restates past months.

    ``sales_dashboard`` and its ``_journal`` and ``_validation`` tables are partitioned by delivery.
    Each run overwrites partitions from the first new or changed delivery onwards. It also refreshes
    the clean sales table and the downstream shop ranking, payment mix and regional price tests.
    """
    out = Output(spark, output)
    inputs_digest = compute_inputs_digest(spark, source)
    raw = import_table(spark, source, "ventes").rows
    manifest_path = out.path(f"{DASHBOARD}_deliveries.json")
    digests = compute_delivery_digests(raw)
    published_digests = read_json(spark, manifest_path) or {}
    changed_indices = [
        i
        for i, month in enumerate(digests)
        if digests[month] != published_digests.get(month)
    ]
    typed_export = (
        TypedExport(materialise(_deduplicate_sales(raw)), inputs_digest)
        if changed_indices
        else None
    )

    def refresh_history() -> None:
        if changed_indices:
            regions = read_table(spark, source, "regions_ref")
            _write_delivery_partitions(
                out, raw, regions, typed_export.rows, list(digests), changed_indices[0]
            )

    def refresh_latest() -> None:
        latest_export = typed_export and typed_export._replace(
            rows=typed_export.rows.drop("since")
        )
        ensure_clean_table(spark, source, out.folder, latest_export)
        for report in LATEST_REPORTS:
            out.publish(report.__name__, report(spark, source, out.folder))

    run_concurrently(
        spark, lambda refresh: refresh(), [refresh_history, refresh_latest]
    )
    write_json(spark, manifest_path, digests)
    empty_df = create_small_dataframe(spark, [], _SCHEMA)
    if not digests:
        return empty_df
    return (
        spark.read.schema(_SCHEMA).parquet(out.path(DASHBOARD)).select(empty_df.columns)
    )
