"""Exploratory profiling of the raw datasets."""

from tamis.plans.profiles.columns import (
    missing_data_triage,
    numeric_column_summary,
    raw_column_profile,
    text_column_summary,
)
from tamis.plans.profiles.screening import (
    best_features_by_anova,
    selection_leakage_check,
)

__all__ = [
    "best_features_by_anova",
    "missing_data_triage",
    "numeric_column_summary",
    "raw_column_profile",
    "selection_leakage_check",
    "text_column_summary",
]
