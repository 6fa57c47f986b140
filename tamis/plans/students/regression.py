"""Linear regression of exam marks, with residual diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit

from tamis.operators.charts import box_statistics
from tamis.operators.features.design import Design, fit_design
from tamis.operators.inference.correlation import fit_trend_lines
from tamis.operators.inference.normality import with_normal_scores
from tamis.operators.models.least_squares import (
    LinearFit,
    coefficient_table,
    fit_least_squares,
)
from tamis.plans.students.results import (
    COURSEWORK,
    EXAM,
    HOURS,
    KEY,
    PROGRAMME,
    load_students,
)
from tamis.sources.tables import Output


def _fit_exam_model(
    spark: SparkSession, source: str
) -> tuple[DataFrame, Design, LinearFit | None]:
    students = load_students(spark, source).dropna(
        subset=[EXAM, COURSEWORK, HOURS, "tutorat"]
    )
    numeric_features = {name: col(name) for name in (COURSEWORK, HOURS)}
    design = fit_design(students, numeric_features, ["tutorat", PROGRAMME])
    return students, design, fit_least_squares(students, col(EXAM), design)


def exam_mark_regression(spark: SparkSession, source: str) -> DataFrame:
    """Regress the exam mark on coursework, study hours, tutoring and programme."""
    _, design, fit = _fit_exam_model(spark, source)
    return coefficient_table(spark, design, fit)


def _compute_residuals(spark: SparkSession, source: str) -> DataFrame:
    """Return ``fitted`` and ``residual`` per student; empty if the fit cannot support inference."""
    students, design, fit = _fit_exam_model(spark, source)
    if fit and fit.supports_inference:
        fitted = design.predict(fit.coefficients)
    else:
        students, fitted = students.limit(0), lit(0.0)
    return students.select(
        KEY, fitted.alias("fitted"), (col(EXAM) - fitted).alias("residual")
    )


def exam_residual_diagnostics(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the fitted values, residuals and normal Q-Q plot points of the exam mark regression.

    The Q-Q reference line is written to ``exam_residual_line``.
    """
    store = Output(spark, output)
    scored = with_normal_scores(_compute_residuals(spark, source), "residual", KEY)
    ranked = scored.withColumnRenamed("position", "residual_rank")
    qq_points = store.publish("exam_residual_diagnostics", ranked)
    store.publish(
        "exam_residual_line", fit_trend_lines(qq_points, "normal_quantile", "residual")
    )
    return qq_points


def exam_residual_bins(
    spark: SparkSession, source: str, width: float = 1.0
) -> DataFrame:
    """Compute box plot statistics of the residuals for each bin of fitted values.

    These help detect non-linearity and heteroscedasticity.
    """
    lower_edge = floor(col("fitted") / width) * float(width)
    binned = _compute_residuals(spark, source).withColumn("fitted_from", lower_edge)
    return box_statistics(binned, "residual", ["fitted_from"])
