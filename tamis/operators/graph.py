"""Connected components using the randomised contraction of Bögeholz, Brand and Todor."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, least, struct

from tamis.functions.draws import random_bits
from tamis.operators.lookup import join_lookup, summarise, with_group_statistics
from tamis.sources.checkpoints import is_small, materialise


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run a local union-find over the edges and return each node's smallest connected node."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _find_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := [batch for batch in batches if batch.num_rows]:
        endpoints = pa.concat_arrays(
            [batch.column(i) for i in (0, 1) for batch in batches]
        )
        nodes = endpoints.unique().sort()
        src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        roots = merge_components(np.arange(len(nodes)), src, dst)
        yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})


def map_nodes_to_components(
    df: DataFrame, column: str, mapping: DataFrame
) -> DataFrame:
    """Map ``column`` from ``node`` to ``component``, leaving unmatched values unchanged."""
    joined = join_lookup(
        df, mapping.select("node", "component").toDF(column, "_new"), [column]
    )
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest node in its ``component``.

    Each iteration draws a new random ordering and merges every node into the minimum of itself
    and its neighbours, which shrinks any graph geometrically. Once the graph is small enough,
    it is finished in a single task. Nodes that have only self-loops are excluded.
    """
    edges, mappings = edges.toDF("a", "b"), []
    for step in count():
        edges = materialise(edges.filter("a != b").distinct())
        if is_small(edges.count()):
            break
        min_endpoint = least(
            *(struct(random_bits(c, step), col(c).alias("id")) for c in "ab")
        )
        endpoints = edges.select(
            explode(array("a", "b")).alias("node"), min_endpoint.alias("first")
        )
        mappings.append(
            materialise(summarise(endpoints, ["node"], component=F.min("first")["id"]))
        )
        edges = map_nodes_to_components(
            map_nodes_to_components(edges, "a", mappings[-1]), "b", mappings[-1]
        )

    schema = edges.toDF("node", "component").schema
    components = edges.coalesce(1).mapInArrow(_find_components_locally, schema)
    if not mappings:
        return components
    for mapping in reversed(mappings):
        components = materialise(
            map_nodes_to_components(mapping, "component", components)
        )
    labelled = with_group_statistics(components, ["component"], smallest=F.min("node"))
    return labelled.selectExpr("node", "smallest AS component")
