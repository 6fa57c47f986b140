"""Test bootstrapping of user-defined statistics against a reference that resamples whole rows."""

import numpy as np
import pytest

from tamis.operators.inference import resampling
from tamis.operators.inference.resampling import bootstrap
from tamis.plans import households, students
from tamis.sources.tables import create_small_dataframe
from tests.support import assert_rows, read_pandas, collect_rows

STATISTICS = {
    "total": lambda marks, hours: marks.sum(axis=1),
    "mean": lambda marks, hours: marks.mean(axis=1),
    "sd": lambda marks, hours: marks.std(axis=1, ddof=1),
    "iqr": lambda marks, hours: np.subtract(*np.quantile(marks, [0.75, 0.25], axis=1)),
    "correlation": lambda marks, hours: (standardize(marks) * standardize(hours)).mean(
        axis=1
    ),
}


def standardize(values: np.ndarray) -> np.ndarray:
    return (values - values.mean(axis=1, keepdims=True)) / values.std(
        axis=1, keepdims=True
    )


def bootstrap_samples(rows: np.ndarray, seed: int) -> np.ndarray:
    """Resample whole rows and return each column's original values followed by its resamples."""
    indices = np.random.default_rng(seed).integers(len(rows), size=(20_000, len(rows)))
    return np.moveaxis(rows[np.vstack([np.arange(len(rows)), indices])], -1, 0)


def assert_interval(row, values: np.ndarray, estimate_col: str = "estimate") -> None:
    bounds = np.quantile(values[1:], [0.014, 0.036, 0.964, 0.986]) + [-1e-9, 1e-9] * 2
    assert row[estimate_col] == pytest.approx(values[0]), row
    assert (
        bounds[0] <= row.ci_low <= bounds[1] and bounds[2] <= row.ci_high <= bounds[3]
    ), row


def test_bootstrap_one_sample_and_two_sample_statistics(spark, source, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_ROWS", 64)
    columns = ["note_examen", "heures_etude_semaine"]
    raw = read_pandas(source, "etudiants")
    finite = raw[np.isfinite(raw[columns]).all(axis=1)]
    expected = {}
    for seed, group in enumerate(["Oui", "Non"]):
        samples = bootstrap_samples(
            finite[finite.tutorat == group][columns].to_numpy(), seed
        )
        expected |= {
            (name, group): compute(*samples) for name, compute in STATISTICS.items()
        }
    expected |= {
        (x, "gap"): expected[x, "Oui"] - expected[x, "Non"] for x in STATISTICS
    }
    expected["ratio", "gap"] = expected["mean", "Oui"] / expected["mean", "Non"]

    ratio = {"ratio": lambda a, b: a.mean("note_examen") / b.mean("note_examen")}
    result = students.caller_statistic_bootstrap(
        spark, source, comparisons=ratio
    ).collect()
    assert {(row.statistic, row.scope) for row in result} == expected.keys()
    for row in result:
        assert_interval(row, expected[row.statistic, row.scope])


def test_sums_and_quantiles_use_same_resample(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_ROWS", 16)
    values = np.random.default_rng(0).exponential(10, 400).round()
    values[::3] = 30
    df = create_small_dataframe(spark, values[:, None].tolist(), "x double")
    skew = {"skew": lambda sample: sample.mean("x") - sample.quantile("x", 0.5)}
    (samples,), (row,) = (
        bootstrap_samples(values[:, None], 0),
        bootstrap(df, skew).collect(),
    )
    assert_interval(row, samples.mean(axis=1) - np.median(samples, axis=1))
    assert_rows(bootstrap(df.repartition(5), skew), [tuple(row)])


def test_undefined_values_are_skipped(spark):
    rows = [
        ("pair", 0.1, 0.3),
        ("pair", 0.7, 0.1),
        ("flat", 0.1, 1.0),
        ("flat", 0.1, 2.0),
    ]
    df = create_small_dataframe(
        spark, [*rows, ("pair", None, 1.0)], "g string, x double, y double"
    )
    result = bootstrap(
        df, {"r": lambda sample: sample.correlation("x", "y")}, ["g"], resamples=200
    )
    assert_rows(
        result, [("pair", "r", 2, -1.0, -1.0, -1.0), ("flat", "r", 2, None, None, None)]
    )
    max_df = bootstrap(
        df, {"top": lambda sample: sample.quantile("y", 1)}, resamples=200
    )
    assert collect_rows(max_df.select("n", "estimate", "ci_high")) == [(5, 2.0, 2.0)]


def test_spending_report_accepts_custom_statistic(spark, source, clean_households):
    result = households.spending_rate_bootstrap(
        spark,
        source,
        statistic=lambda sample: sample.sum("depenses_mensuelles_fcfa"),
        name="total",
    )
    areas = clean_households.dropna(subset=["income", "spending"]).groupby("milieu")
    for row in result.collect():
        (samples,) = bootstrap_samples(
            areas.get_group(row.milieu)[["spending"]].to_numpy(), 0
        )
        assert_interval(row, samples.sum(axis=1), "total")
