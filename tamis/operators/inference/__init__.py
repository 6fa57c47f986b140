"""Confidence intervals, hypothesis tests and effect sizes, computed from aggregates over all rows."""
