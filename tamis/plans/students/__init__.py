"""Exam results: estimates, comparisons between groups, regression and admission models."""

from tamis.plans.students.admission import (
    admission_model_comparison,
    admission_score_metrics,
    student_stratified_split,
)
from tamis.plans.students.comparisons import (
    exam_normality_test,
    paired_mark_tests,
    programme_anova_kruskal,
    programme_tukey_pairs,
    programme_welch_pairs,
    tutoring_admission_tests,
    two_group_mean_tests,
    two_group_rank_tests,
)
from tamis.plans.students.estimates import (
    caller_statistic_bootstrap,
    programme_confidence_intervals,
    student_pair_trend_lines,
    study_hours_bca_bootstrap,
    study_hours_correlation_tests,
)
from tamis.plans.students.regression import (
    exam_mark_regression,
    exam_residual_bins,
    exam_residual_diagnostics,
)

__all__ = [
    "admission_model_comparison",
    "admission_score_metrics",
    "caller_statistic_bootstrap",
    "exam_mark_regression",
    "exam_normality_test",
    "exam_residual_bins",
    "exam_residual_diagnostics",
    "paired_mark_tests",
    "programme_anova_kruskal",
    "programme_confidence_intervals",
    "programme_tukey_pairs",
    "programme_welch_pairs",
    "student_pair_trend_lines",
    "student_stratified_split",
    "study_hours_bca_bootstrap",
    "study_hours_correlation_tests",
    "tutoring_admission_tests",
    "two_group_mean_tests",
    "two_group_rank_tests",
]
