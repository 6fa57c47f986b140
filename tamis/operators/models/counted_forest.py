"""Histogram-based random forests, trained on row counts per combination of feature bins.

Trees split only at bin edges, so rows in the same *cell* (the same bin for every feature) always
reach the same leaf. Bootstrapping gives each row a Poisson(1) weight, so a cell of n rows has a
Poisson(n) weight and a single count aggregation can be reused for every tree. Training follows
Spark ML: Gini impurity, sqrt(n_features) candidate features per node, and pruning of sibling
leaves that predict the same class.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, sequence

from tamis.functions.draws import uniform
from tamis.operators.batches import with_computed_columns
from tamis.operators.lookup import join_lookup
from tamis.sources.checkpoints import materialise

if TYPE_CHECKING:
    from tamis.operators.models.forest import ForestSettings

# Maximum bins per feature and the sample size for estimating bin edges, matching Spark ML.
_BINS, _EDGE_ROWS = 32, 10_000

# An internal node is (feature, split bin, left subtree, right subtree), where bins up to and
# including the split bin go left. A leaf is an array of class probabilities.
Tree = tuple | np.ndarray


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return approximately equal-frequency bin edges, at midpoints between distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= _BINS:
        return midpoints
    edge_indices = np.searchsorted(
        counts.cumsum(), np.arange(1, _BINS) * len(values) / _BINS
    )
    return midpoints[np.unique(edge_indices.clip(max=len(midpoints) - 1))]


@dataclass(frozen=True)
class BinGrid:
    """A ``features`` array column and the bin ``edges`` for each feature."""

    features: Column
    edges: Sequence[np.ndarray]

    @classmethod
    def fit(
        cls, df: DataFrame, key: str, features: Column, n_rows: int, seed: int
    ) -> BinGrid:
        """Estimate bin edges from a deterministic sample based on the row key and seed."""
        sample_df = df.filter(
            uniform(key, (seed, "bins")) < _EDGE_ROWS / n_rows
        ).select(features)
        sample = np.array(sample_df.toArrow().column(0).to_pylist(), dtype=np.float64)
        return cls(features, [_compute_bin_edges(values) for values in sample.T])

    def with_cell(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Select ``columns`` and add ``_cell``, which encodes each feature's bin as one byte."""
        edges = self.edges

        def assign_cells(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
            flat = batch.column("_features").flatten().to_numpy(zero_copy_only=False)
            values = flat.reshape(-1, len(edges)).T
            # Use 1-based bins, since a zero byte would terminate a NumPy byte string.
            bins = np.column_stack(list(map(np.searchsorted, edges, values))) + 1
            return {
                "_cell": np.ascontiguousarray(bins, np.uint8)
                .view(f"S{len(edges)}")
                .ravel()
            }

        features_df = df.select(*columns, self.features.alias("_features"))
        return with_computed_columns(features_df, assign_cells, "_cell binary").drop(
            "_features"
        )


def _bin_indices(cells: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Decode ``_cell`` into 0-based bin indices with shape (n_features, n_cells)."""
    packed = np.frombuffer(b"".join(cells.column("_cell").to_pylist()), np.uint8)
    return np.ascontiguousarray(packed.reshape(cells.num_rows, -1).T) - 1


def _weighted_gini_purity(counts: np.ndarray) -> np.ndarray:
    """Return row count * (1 - Gini impurity), given class counts along the first axis."""
    return np.square(counts).sum(axis=0) / np.maximum(counts.sum(axis=0), 1)


def _grow_tree(
    bins: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    n_classes: int,
    settings: ForestSettings,
    tree_id: int,
) -> Tree:
    rng = np.random.default_rng([settings.seed % 2**64, tree_id])
    bootstrap_weights = rng.poisson(counts)
    n_candidates = math.ceil(math.sqrt(len(bins)))

    def build_node(cells: np.ndarray, depth: int) -> Tree:
        node_labels = labels[cells]
        weights = bootstrap_weights[cells]
        class_counts = np.bincount(node_labels, weights, n_classes)
        leaf = class_counts / max(class_counts.sum(), 1)
        if depth == settings.depth or np.count_nonzero(class_counts) < 2:
            return leaf
        candidates = rng.choice(len(bins), n_candidates, replace=False)
        offsets = node_labels * _BINS
        histograms = [
            np.bincount(offsets + bins[i][cells], weights, n_classes * _BINS)
            for i in candidates
        ]
        left_counts = (
            np.reshape(histograms, (n_candidates, n_classes, _BINS))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )
        right_counts = class_counts[:, None, None] - left_counts
        is_valid = (
            np.minimum(left_counts.sum(axis=0), right_counts.sum(axis=0))
            >= settings.min_leaf_rows
        )
        gains = is_valid * (
            _weighted_gini_purity(left_counts)
            + _weighted_gini_purity(right_counts)
            - _weighted_gini_purity(class_counts)
        )
        if gains.max() <= 0:
            return leaf
        best_index, split_bin = divmod(int(gains.argmax()), _BINS)
        left_mask = bins[candidates[best_index]][cells] <= split_bin
        left = build_node(cells[left_mask], depth + 1)
        right = build_node(cells[~left_mask], depth + 1)
        if (
            isinstance(left, tuple)
            or isinstance(right, tuple)
            or left.argmax() != right.argmax()
        ):
            return int(candidates[best_index]), split_bin, left, right
        return leaf

    return build_node(np.flatnonzero(bootstrap_weights), 0)


def _predict_probabilities(
    trees: Sequence[Tree], bins: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return each cell's class probabilities, averaged over the trees."""
    votes = np.zeros((bins.shape[1], n_classes))
    all_cells = np.arange(bins.shape[1])
    pending = [(tree, all_cells) for tree in trees]
    while pending:
        node, cells = pending.pop()
        if isinstance(node, tuple):
            feature, split_bin, left, right = node
            left_mask = bins[feature][cells] <= split_bin
            pending += [(left, cells[left_mask]), (right, cells[~left_mask])]
        else:
            votes[cells] += node
    return votes / np.maximum(votes.sum(axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class HistogramForest:
    """A random forest trained on binned features."""

    grid: BinGrid
    n_classes: int
    trees: Sequence[Tree]

    @classmethod
    def fit(
        cls,
        grid: BinGrid,
        counts_df: DataFrame,
        n_classes: int,
        settings: ForestSettings,
    ) -> HistogramForest:
        """Train the trees in parallel from a small table of ``_cell``, ``_label`` and ``n``."""
        n_partitions = min(
            settings.trees, counts_df.sparkSession.sparkContext.defaultParallelism
        )

        def train_trees(cells: pa.Table) -> pa.Table:
            cells = cells.sort_by([("_cell", "ascending"), ("_label", "ascending")])
            inputs = (
                _bin_indices(cells),
                cells["_label"].to_numpy(),
                cells["n"].to_numpy(),
            )
            tree_ids = range(cells["_lane"][0].as_py(), settings.trees, n_partitions)
            trees = [
                pickle.dumps(_grow_tree(*inputs, n_classes, settings, i))
                for i in tree_ids
            ]
            return pa.table({"number": list(tree_ids), "tree": trees})

        replicated_df = counts_df.withColumn(
            "_lane", explode(sequence(lit(0), lit(n_partitions - 1)))
        )
        by_partition = replicated_df.repartitionById(n_partitions, "_lane").groupBy(
            "_lane"
        )
        tree_rows = sorted(
            by_partition.applyInArrow(
                train_trees, "number bigint, tree binary"
            ).collect()
        )
        return cls(grid, n_classes, [pickle.loads(row.tree) for row in tree_rows])

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``probabilities`` array indexed by class, scoring each distinct cell only once."""
        trees, n_classes = self.trees, self.n_classes
        binned_df = materialise(self.grid.with_cell(df, "*"))
        scores_df = with_computed_columns(
            binned_df.select("_cell").distinct(),
            lambda cells: {
                "probabilities": _predict_probabilities(
                    trees, _bin_indices(cells), n_classes
                )
            },
            "probabilities array<double>",
        )
        return join_lookup(binned_df, scores_df, ["_cell"]).drop("_cell")
