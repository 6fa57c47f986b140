"""Which points need a cross-cell neighbour search in density clustering."""

import numpy as np
from pyspark.sql import functions as F

from tamis.functions.draws import uniform
from tamis.operators.clustering import density
from tamis.operators.clustering.points import standardise_points
from tests import brute


def test_core_points_identified_within_their_cell_skip_cross_cell_search(spark):
    features = {name: uniform("id", name) for name in "abc"}
    points = density.DistinctPoints.of(
        standardise_points(spark.range(2500), "id", features)
    )
    flagged = density._with_density_flags(points, 0.4, 12).toPandas()
    x = flagged[points.axes].to_numpy()
    is_core = (brute.pairwise_distances(x, x) <= 0.4).sum(axis=1) >= 12
    assert 0.5 < is_core.mean() < 1
    assert np.array_equal(flagged.core, is_core) and np.array_equal(
        flagged.crowded, is_core
    )
