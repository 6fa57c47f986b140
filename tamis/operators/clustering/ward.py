"""Ward's hierarchical clustering.

Ward linkage depends only on cluster sizes and means, so rows are first aggregated into a few
hundred micro-clusters. These form the leaves of the tree, and every merge above them is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tamis.functions.draws import DEFAULT_SEED
from tamis.operators.clustering.kmeans import fit_micro_clusters, with_cluster
from tamis.operators.clustering.points import Points
from tamis.operators.geometry import distances
from tamis.sources.checkpoints import materialise
from tamis.sources.tables import create_small_dataframe

N_LEAVES = 256


class ClusterNode(NamedTuple):
    """A leaf or merged cluster. Merged clusters are assigned the next unused ``number``."""

    number: int
    size: int
    mean: np.ndarray
    first_key: Any
    leaves: tuple[int, ...]


class DendrogramLevel(NamedTuple):
    """A dendrogram cut, with the next pair of clusters to merge and their Ward distance."""

    groups: Sequence[ClusterNode]
    left: ClusterNode
    right: ClusterNode
    merged: ClusterNode
    height: float


def _iter_merge_levels(nodes: list[ClusterNode]) -> Iterator[DendrogramLevel]:
    while len(nodes) > 1:
        sizes = np.array([node.size for node in nodes], dtype=float)
        means = np.array([node.mean for node in nodes])
        heights = np.sqrt(2 / (1 / sizes + 1 / sizes[:, None])) * distances(
            means, means
        )
        np.fill_diagonal(heights, np.inf)
        left, right = (
            nodes[i] for i in np.unravel_index(heights.argmin(), heights.shape)
        )
        merged = ClusterNode(
            number=nodes[-1].number + 1,
            size=left.size + right.size,
            mean=np.average(
                [left.mean, right.mean], axis=0, weights=[left.size, right.size]
            ),
            first_key=min(left.first_key, right.first_key),
            leaves=left.leaves + right.leaves,
        )
        yield DendrogramLevel(nodes, left, right, merged, float(heights.min()))
        nodes = [node for node in nodes if node is not left and node is not right] + [
            merged
        ]


@dataclass(frozen=True)
class Hierarchy:
    """A fitted hierarchy: each row's ``key`` and leaf ``cluster``, plus the levels, bottom-up."""

    rows: DataFrame
    key: str
    levels: Sequence[DendrogramLevel]

    def cuts(self, k_values: Iterable[int]) -> DataFrame:
        """Assign each row a ``segment`` for every requested ``k`` >= 2 that exists in the tree.

        Segments are numbered by descending size, then by smallest key. ``merge_height`` is the
        Ward distance between the two closest clusters in the cut.
        """
        k_values, assignments = set(k_values), []
        for level in self.levels:
            if (k := len(level.groups)) in k_values:
                ranked = sorted(
                    level.groups, key=lambda node: (-node.size, node.first_key)
                )
                for segment, node in enumerate(ranked):
                    assignments += [
                        (leaf, k, segment, level.height) for leaf in node.leaves
                    ]
        schema = "cluster bigint, k int, segment int, merge_height double"
        # Safe to broadcast: at most one row per leaf and cut, regardless of input size.
        lookup_df = broadcast(
            create_small_dataframe(self.rows.sparkSession, assignments, schema)
        )
        return self.rows.join(lookup_df, "cluster").drop("cluster")

    @property
    def merges(self) -> DataFrame:
        """The linkage table, with each merge's input clusters, output cluster, height and size."""
        rows = [
            (step, left.number, right.number, merged.number, height, merged.size)
            for step, (_, left, right, merged, height) in enumerate(
                self.levels, start=1
            )
        ]
        schema = "step int, group_a int, group_b int, merged_group int, height double, size bigint"
        return create_small_dataframe(self.rows.sparkSession, rows, schema)


def fit_ward(
    points: Points,
    n_leaves: int = N_LEAVES,
    seed: int = DEFAULT_SEED,
    keep: Sequence[str] = (),
) -> Hierarchy:
    """Fit a Ward hierarchy on all rows. It is exact for up to ``n_leaves`` distinct points.

    The ``keep`` columns are passed through to the output of ``Hierarchy.cuts``.
    """
    micro_clusters = fit_micro_clusters(points, n_leaves, seed)
    clustered_df = materialise(
        with_cluster(points, micro_clusters).select(points.key, *keep, "cluster")
    )
    leaf_nodes = [
        ClusterNode(
            leaf,
            int(micro_clusters.sizes[leaf]),
            micro_clusters.means[leaf],
            first_key,
            (leaf,),
        )
        for leaf, first_key in sorted(
            clustered_df.groupBy("cluster").agg(F.min(points.key)).collect()
        )
    ]
    return Hierarchy(clustered_df, points.key, list(_iter_merge_levels(leaf_nodes)))
