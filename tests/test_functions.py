"""Tests for scalar functions. The malformed strings are synthetic."""

import math
from datetime import date
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, corr, lit, sqrt, stddev

from tamis.functions import dates, distributions, draws, numeric, text
from tamis.sources.tables import create_small_dataframe
from tests import brute


@pytest.fixture
def evaluate(spark):
    def apply(function, values, data_type="string"):
        df = create_small_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        return [row[0] for row in df.select(function(col("x"))).collect()]

    return apply


def test_numbers_are_extracted_from_text(evaluate):
    cases = {
        "6 500 FCFA": 6500,
        "1 350,50 F": 1350.5,
        "-3": -3,
        "1.350,00": None,
        "offert": None,
    }
    assert evaluate(text.extract_number, cases) == list(cases.values())


def test_normalise_name_collapses_whitespace_and_applies_title_case(evaluate):
    names = [
        "  saint-ORVEL\t",
        "n'golvène",
        "HAUTE \xa0MÉRANE",
        "Déjà Bon",
        "a1b",
        "",
        "é" * 9000,
    ]
    expected = [" ".join(name.split()).title() for name in names]
    assert evaluate(text.normalise_name, names) == expected


def test_repair_encoding_only_repairs_mojibake(evaluate):
    cases = {
        "TiÃ©mora": "Tiémora",
        "Tiémora": None,
        "plain": None,
        "Œuf Ã©": None,
        None: None,
    }
    assert evaluate(text.repair_encoding, cases) == list(cases.values())


def test_parse_date_requires_full_format_match(evaluate):
    day = date(2025, 3, 9)
    cases = {
        "2025-3-9": day,
        "09/03/2025": day,
        "30/02/2025": None,
        "2025-03-09 10:00": None,
    }
    actual = evaluate(lambda x: dates.parse_date(x, ["y-m-d", "d/m/y"]), cases)
    assert actual == list(cases.values())


@pytest.mark.parametrize(
    ("period", "ends"),
    [
        ("day", [date(1969, 2, 10), date(2024, 2, 4)]),
        ("week", [date(1969, 2, 16), date(2024, 2, 4)]),
        ("month", [date(1969, 2, 28), date(2024, 2, 29)]),
        ("quarter", [date(1969, 3, 31), date(2024, 3, 31)]),
        ("year", [date(1969, 12, 31), date(2024, 12, 31)]),
    ],
)
def test_periods_are_labelled_by_their_last_day(evaluate, period, ends):
    def last_day(x):
        return dates.period_end(dates.period_number(x, period), period)

    assert evaluate(last_day, [date(1969, 2, 10), date(2024, 2, 4)], "date") == ends


@pytest.mark.parametrize(
    ("right", "labels"), [(True, [None, "a", "b"]), (False, ["a", "b", None])]
)
def test_bucketize_closes_intervals_on_the_requested_side(evaluate, right, labels):
    actual = evaluate(
        lambda x: numeric.bucketize(x, [0, 1, 2], "ab", right),
        [0, 1, 2, None],
        "double",
    )
    assert actual == [*labels, None]


def test_clip_preserves_nulls(evaluate):
    assert evaluate(lambda x: numeric.clip(x, 0, 5), [-1, 3, 9, None], "int") == [
        0,
        3,
        5,
        None,
    ]


def test_random_draws_have_expected_moments_and_differ_by_seed(spark):
    first = draws.uniform("id", 1)
    second = draws.uniform("id", 2)
    normal = draws.standard_normal("id", 1)
    aggregates = [
        avg(first),
        corr(first, second),
        corr(first, "id"),
        avg(normal),
        stddev(normal),
    ]
    actual = spark.range(200_000).select(aggregates).first()
    assert actual == pytest.approx((0.5, 0, 0, 0, 1), abs=0.01)


def test_tail_probabilities_match_numerical_integration(spark):
    cases = [
        (x, a, b)
        for x in (0.01, 1.0, 4.5, 120.0)
        for a in (1, 7)
        for b in (2.5, 40.0, 60_000.0)
    ]
    actual = create_small_dataframe(spark, cases, "x double, a int, b double").select(
        distributions.chi2_tail("x", "a"),
        distributions.f_tail("x", "a", "b"),
        distributions.normal_two_sided(sqrt("x")),
        distributions.t_critical("b", 0.95),
    )
    for (x, a, b), row in zip(cases, actual.collect()):
        tails = brute.chi2_tail(x, a), brute.f_tail(x, a, b), brute.chi2_tail(x, 1)
        expected = (*tails, brute.t_critical(b))
        assert row == pytest.approx(expected, rel=1e-8, abs=0)


def test_t_tail_converges_to_normal_for_large_degrees_of_freedom(evaluate):
    actual = evaluate(
        lambda dof: distributions.t_two_sided(lit(3.0), dof), [9e7, 2e8, 1e13], "double"
    )
    assert actual == pytest.approx([brute.normal_two_sided(3)] * 3, rel=1e-6)


def test_tail_probabilities_of_undefined_and_extreme_statistics(evaluate):
    values = [None, math.nan, -1.0, 0.0, 1e300, math.inf]
    expected = [None, None, None, 1, 0, 0]
    assert (
        evaluate(lambda x: distributions.chi2_tail(x, lit(3)), values, "double")
        == expected
    )
    f_tails = evaluate(
        lambda x: distributions.f_tail(x, lit(3), lit(9)), values, "double"
    )
    assert f_tails == expected


def test_normal_quantiles(evaluate):
    probabilities = [1e-8, 0.001, 0.3, 0.5, 0.975]
    expected = [NormalDist().inv_cdf(p) for p in probabilities]
    actual = evaluate(distributions.normal_quantile, probabilities, "double")
    assert actual == pytest.approx(expected, rel=1e-9)


def test_vectorised_normal_cdf():
    x = np.linspace(-12, 12, 5001)
    assert distributions._normal_cdf(x) == pytest.approx(
        list(map(NormalDist().cdf, x)), abs=1e-12
    )


def test_studentised_range_matches_published_tables(spark):
    table = [
        (2, 1.0, 17.969),
        (10, 2.0, 13.988),
        (3, 10.0, 3.877),
        (5, 20.0, 4.232),
        (8, 1e9, 4.286),
    ]
    actual = create_small_dataframe(spark, table, "k int, dof double, q double").select(
        distributions.studentised_range_quantile(lit(0.95), "k", "dof"),
        distributions.studentised_range_tail("q", "k", "dof"),
    )
    for (*_, q), (quantile, tail) in zip(table, actual.collect()):
        assert quantile == pytest.approx(q, abs=0.001)
        assert tail == pytest.approx(0.05, abs=0.0001)
