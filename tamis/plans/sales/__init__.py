"""Cleaning, auditing and revenue reports for a retail chain's point-of-sale exports.

Reports accept an optional ``store``, the output directory of the cleaning job. If it is set, they
read the persisted clean table, building it first if it is missing or stale. Otherwise they clean
the raw export.
"""

from tamis.plans.sales.audit import (
    approx_distinct_profile,
    invalid_quantity_values,
    join_safety_report,
    region_fuzzy_match,
    region_spelling_variants,
    repeated_transactions,
    till_cleaning_journal,
    till_validation_rules,
    value_shape_census,
)
from tamis.plans.sales.dashboard import sales_dashboard_refresh
from tamis.plans.sales.features import (
    sale_derived_features,
    sales_leak_free_split,
    shop_target_encoding,
)
from tamis.plans.sales.ledger import till_monthly_upsert
from tamis.plans.sales.products import (
    major_product_sales,
    regional_price_tests,
    sale_group_comparison,
)
from tamis.plans.sales.revenue import (
    approx_basket_quantiles,
    category_payment_pivot,
    category_revenue_share,
    payment_mix_progress,
    quarterly_revenue_reshape,
    quarterly_revenue_table,
    regional_sales_summary,
)
from tamis.plans.sales.shops import (
    shop_half_year_comparison,
    shop_league_table,
    shop_price_forward_fill,
    shop_product_totals,
    stock_valuation,
)
from tamis.plans.sales.store import till_export_clean
from tamis.plans.sales.trends import (
    daily_revenue_smoothing,
    monthly_revenue_trend,
    sales_date_numbering,
    weekly_revenue_record,
)

__all__ = [
    "approx_basket_quantiles",
    "approx_distinct_profile",
    "category_payment_pivot",
    "category_revenue_share",
    "daily_revenue_smoothing",
    "invalid_quantity_values",
    "join_safety_report",
    "major_product_sales",
    "monthly_revenue_trend",
    "payment_mix_progress",
    "quarterly_revenue_reshape",
    "quarterly_revenue_table",
    "region_fuzzy_match",
    "region_spelling_variants",
    "regional_price_tests",
    "regional_sales_summary",
    "repeated_transactions",
    "sale_derived_features",
    "sale_group_comparison",
    "sales_dashboard_refresh",
    "sales_date_numbering",
    "sales_leak_free_split",
    "shop_half_year_comparison",
    "shop_league_table",
    "shop_price_forward_fill",
    "shop_product_totals",
    "shop_target_encoding",
    "stock_valuation",
    "till_cleaning_journal",
    "till_export_clean",
    "till_monthly_upsert",
    "till_validation_rules",
    "value_shape_census",
    "weekly_revenue_record",
]
