"""Household survey analytics: cleaning, non-response, income, inequality and models."""

from tamis.plans.households.cleaning import household_clean
from tamis.plans.households.exchange import (
    household_format_export,
    household_text_filter,
    survey_csv_import,
)
from tamis.plans.households.features import (
    household_category_encoding,
    household_derived_features,
    income_power_transform,
    income_scalers,
    living_standard_terciles,
)
from tamis.plans.households.imputation import (
    household_chained_impute,
    household_simple_impute,
    imputation_benchmark,
    income_knn_impute,
    income_multiple_imputation,
)
from tamis.plans.households.income import (
    household_correlation_matrix,
    income_box_statistics,
    income_density_curves,
    income_distribution_by_group,
    income_ecdf,
    income_histograms,
    income_outlier_flags,
    income_spending_hexbin,
)
from tamis.plans.households.inequality import (
    access_factor_tests,
    category_frequencies,
    education_internet_crosstab,
    internet_income_confounding,
    median_gap_bootstrap,
    regional_income_dunn_pairs,
    spending_rate_bootstrap,
    survey_association_screen,
)
from tamis.plans.households.models import (
    income_regression_holdout,
    mobile_money_grid_search,
    mobile_money_model,
)
from tamis.plans.households.nonresponse import (
    household_missing_patterns,
    nonresponse_rates,
    nonresponse_sensitivity,
)
from tamis.plans.households.segments import household_segmentation

__all__ = [
    "access_factor_tests",
    "category_frequencies",
    "education_internet_crosstab",
    "household_category_encoding",
    "household_chained_impute",
    "household_clean",
    "household_correlation_matrix",
    "household_derived_features",
    "household_format_export",
    "household_missing_patterns",
    "household_segmentation",
    "household_simple_impute",
    "household_text_filter",
    "imputation_benchmark",
    "income_box_statistics",
    "income_density_curves",
    "income_distribution_by_group",
    "income_ecdf",
    "income_histograms",
    "income_knn_impute",
    "income_multiple_imputation",
    "income_outlier_flags",
    "income_power_transform",
    "income_regression_holdout",
    "income_scalers",
    "income_spending_hexbin",
    "internet_income_confounding",
    "living_standard_terciles",
    "median_gap_bootstrap",
    "mobile_money_grid_search",
    "mobile_money_model",
    "nonresponse_rates",
    "nonresponse_sensitivity",
    "regional_income_dunn_pairs",
    "spending_rate_bootstrap",
    "survey_association_screen",
    "survey_csv_import",
]
