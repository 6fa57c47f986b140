"""Test the native Spark normal quantile expressions against the standard library."""

import math
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col

from tamis.operators.inference.probit import with_normal_quantile
from tamis.sources.tables import create_small_dataframe
from tests.support import physical_plan


def test_normal_quantiles_match_stdlib_including_extreme_tails(spark, capsys):
    probs = (
        [n / 200 for n in range(1, 200)]
        + [10.0**-n for n in range(3, 300, 3)]
        + [1 - 1e-13]
    )
    invalid_probs = [None, math.nan, math.inf, -math.inf, -0.1, 0.0, 1.0, 1.5]
    df = create_small_dataframe(
        spark, [(p,) for p in probs + invalid_probs], "p double"
    )
    result = with_normal_quantile(df, col("p"), "z")
    expected = [pytest.approx(NormalDist().inv_cdf(p), rel=1e-13) for p in probs]
    assert [z for _, z in result.collect()] == expected + [None] * len(invalid_probs)
    assert "reflect" not in physical_plan(result, capsys)
