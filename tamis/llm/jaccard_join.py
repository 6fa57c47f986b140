"""Exact similarity self-join of documents under the Jaccard distance metric.

Pivots partition a region into Voronoi cells, documents near a boundary are replicated using
triangle inequality bounds, and each cell is joined recursively (Jacox and Samet's Quickjoin,
distributed as in Silva and Reed). Spark partitions level by level until a region fits in one task,
which continues the recursion locally.

Pivots cannot separate unrelated texts, since they are all at distance 1. The initial regions are
therefore the groups that ``shingles`` guarantees have no matches between them. A region that pivots
cannot split, such as a dense cluster of near-duplicates, is distributed across tasks in tiles.
Tasks return link counts and a spanning forest, never the matching pairs themselves.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from tamis.llm import voronoi
from tamis.llm.corpus import get_shuffle_partitions
from tamis.llm.shingles import build_shingle_profiles
from tamis.operators.graph import connected_components, merge_components
from tamis.sources.checkpoints import materialise

# Approximate limits on the sets and shingles in one part of a region. A task holds two parts.
PART_SETS = 1024
PART_SHINGLES = 2**19
_MAX_REFINEMENT = 8

_MEMBER_COLUMNS = ("region", "doc_id", "copies", "n_shingles", "shingles", "guest_bits")


def _unpack_shingle_sets(rows: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint64) for packed in rows["shingles"].to_pylist()]


def _assign_initial_regions(distinct_sets: DataFrame) -> DataFrame:
    """Assign sets that are connected through rare shingles to the same region."""
    postings = distinct_sets.select("doc_id", explode("rare_keys").alias("key"))
    key_stats = postings.groupBy("key").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    # Materialise so that Spark can split skewed join keys.
    shared_keys = materialise(key_stats.filter("n > 1").drop("n"))
    regions = connected_components(
        postings.join(shared_keys, "key").select("doc_id", "first")
    )
    members = distinct_sets.join(regions.toDF("doc_id", "region"), "doc_id")
    return members.withColumn("guest_bits", lit(0).cast("bigint")).select(
        *_MEMBER_COLUMNS
    )


def _find_oversized_regions(members: DataFrame) -> DataFrame:
    """Return the regions that need more than one part, with their ``n_sets`` and ``n_parts``."""
    load = greatest(count("*") / PART_SETS, F.sum("n_shingles") / PART_SHINGLES)
    n_parts = least(ceil(load), count("*"))
    sizes = members.groupBy("region").agg(
        count("*").alias("n_sets"), n_parts.alias("n_parts")
    )
    return sizes.filter("n_parts > 1")


def _hash_part_id() -> Column:
    return pmod(xxhash64("doc_id", "region"), col("n_parts"))


def _explode_part_ids() -> Column:
    return explode(sequence(lit(0), col("n_parts") - 1))


def _stays(large: DataFrame, threshold: Fraction, level: int) -> DataFrame:
    """Sample pivots per region and assign members to cells, flagging replicas with ``is_guest``."""
    sample_window = Window.partitionBy("region").orderBy(
        xxhash64("doc_id", lit(level)), "doc_id"
    )
    ranked = large.withColumn("pivot", row_number().over(sample_window))
    pivots = ranked.filter(col("pivot") <= voronoi.N_PIVOTS).withColumn(
        "part", _explode_part_ids()
    )
    members = large.withColumns({"pivot": lit(0), "part": _hash_part_id()})

    def assign_to_cells(part: pa.Table) -> pa.Table:
        is_pivot = part["pivot"].to_numpy() > 0
        member_rows = part.filter(~is_pivot)
        pivot_rows = part.filter(is_pivot).sort_by("pivot")
        row_idx, cells, is_replica = voronoi.assign_cells(
            _unpack_shingle_sets(member_rows),
            _unpack_shingle_sets(pivot_rows),
            threshold,
        )
        assignments = member_rows.select(["region", "doc_id"]).take(row_idx)
        return assignments.append_column("cell", [cells]).append_column(
            "is_guest", [is_replica]
        )

    parts = members.unionByName(pivots).groupBy("region", "part")
    return parts.applyInArrow(
        assign_to_cells, "region bigint, doc_id bigint, cell bigint, is_guest boolean"
    )


def _select_regions_to_split(assignments: DataFrame, sizes: DataFrame) -> DataFrame:
    cell_sizes = assignments.groupBy("region", "cell").count()
    costs = (
        cell_sizes.groupBy("region")
        .agg(F.sum(F.pow("count", 2)).alias("work"))
        .join(sizes, "region")
    )
    return costs.filter(
        col("work") <= voronoi.MAX_REMAINING_WORK_RATIO * F.pow("n_sets", 2)
    ).select("region")


def _refine_part_counts(sizes: DataFrame, n_tasks: int) -> DataFrame:
    """Split oversized regions into more parts if too few tiles would leave most tasks idle."""
    n_tiles = (
        sizes.selectExpr("sum(n_parts * (n_parts + 1) DIV 2)").first()[0] or n_tasks
    )
    factor = min(max(1, math.isqrt(n_tasks // n_tiles)), _MAX_REFINEMENT)
    return sizes.withColumn("n_parts", least(factor * col("n_parts"), "n_sets"))


def _join_in_tasks(
    members: DataFrame, sizes: DataFrame, threshold: Fraction, level: int
) -> DataFrame:
    """Self-join each region in a single task or, if oversized, in one tile per pair of parts."""
    n_tasks = get_shuffle_partitions(members)
    sized = members.join(_refine_part_counts(sizes, n_tasks), "region", "left").fillna(
        1, ["n_parts"]
    )
    paired = sized.withColumn("part", _hash_part_id()).withColumn(
        "other", _explode_part_ids()
    )
    # In a cross-part tile, give each side its own replica bit so within-part pairs aren't recounted.
    side_bit = when(col("part") < col("other"), 1 << voronoi.MAX_LEVELS)
    side_bit = side_bit.when(
        col("part") > col("other"), 2 << voronoi.MAX_LEVELS
    ).otherwise(0)
    tiles = paired.withColumn(
        "guest_bits", col("guest_bits").bitwiseOR(side_bit)
    ).select(
        *_MEMBER_COLUMNS,
        least("part", "other").alias("low"),
        greatest("part", "other").alias("high"),
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        ids, copies, replica_bits = (
            tile[name].to_numpy() for name in ("doc_id", "copies", "guest_bits")
        )
        roots = np.arange(len(ids))
        n_links = np.zeros(len(ids), np.int64)
        for a, b in voronoi.find_similar_pairs(
            _unpack_shingle_sets(tile), replica_bits, threshold, level
        ):
            roots = merge_components(roots, a, b)
            np.add.at(n_links, a, copies[b])
            np.add.at(n_links, b, copies[a])
        return pa.table({"doc_id": ids, "root": ids[roots], "n_links": n_links}).filter(
            n_links > 0
        )

    # Assign a region's tiles to consecutive partitions; hash partitioning would cause skew.
    task_id = expr(
        f"int(pmod(hash(region) + high * (high + 1) DIV 2 + low, {n_tasks}))"
    )
    partitioned = tiles.withColumn("task", task_id).repartitionById(n_tasks, "task")
    grouped = partitioned.groupBy("task", "region", "low", "high")
    return grouped.applyInArrow(join_tile, "doc_id bigint, root bigint, n_links bigint")


def _join_regions(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return rows with a linked set's id, a ``root`` in its component and a partial ``n_links``."""
    results = []
    for level in range(voronoi.MAX_LEVELS + 1):
        members = materialise(members)
        sizes = materialise(_find_oversized_regions(members))
        if level == voronoi.MAX_LEVELS or sizes.isEmpty():
            break
        assignments = materialise(
            _stays(members.join(sizes, "region"), threshold, level)
        )
        split_regions = materialise(_select_regions_to_split(assignments, sizes))
        if split_regions.isEmpty():
            break
        results.append(
            _join_in_tasks(
                members.join(split_regions, "region", "anti"), sizes, threshold, level
            )
        )
        replica_bit = shiftleft(col("is_guest").cast("bigint"), level)
        updated_cols = {
            "region": xxhash64("region", "cell"),
            "guest_bits": col("guest_bits").bitwiseOR(replica_bit),
        }
        assigned = members.join(
            assignments.join(split_regions, "region"), ["region", "doc_id"]
        )
        members = assigned.withColumns(updated_cols).select(*_MEMBER_COLUMNS)
    results.append(_join_in_tasks(members, sizes, threshold, level))
    return materialise(reduce(DataFrame.unionByName, results))


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and n_links for each document.

    Words are split on ASCII whitespace, and A-Z is lowercased. Each document is represented by its
    set of ``width``-word shingles, or by a single shingle if it has fewer words. Shingles are
    compared by 64-bit hash. Two documents are linked when their Jaccard similarity is greater than
    or equal to ``threshold``. ``component_id`` is the smallest id in the connected component, and
    ``n_links`` includes exact duplicates.

    Null, empty and blank texts have no shingles and no links. Rows that share an id are
    deduplicated, keeping the lexicographically greatest text. Rows with a null id are dropped.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    profiles = materialise(build_shingle_profiles(docs, width, threshold_ratio))

    # Identical sets were deduplicated within each block, so even the largest group has few rows.
    representatives = profiles.filter(isnotnull("digest"))
    agg_exprs = [F.min("doc_id").alias("doc_id"), F.sum("copies").alias("copies")]
    groups = materialise(representatives.groupBy("digest").agg(*agg_exprs))
    distinct_sets = representatives.drop("copies", "digest").join(
        groups.drop("digest"), "doc_id"
    )

    links = _join_regions(_assign_initial_regions(distinct_sets), threshold_ratio)
    components = connected_components(links.select("doc_id", "root")).toDF(
        "doc_id", "component"
    )
    link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    linked = groups.join(components, "doc_id", "left").join(
        link_counts, "doc_id", "left"
    )
    by_digest = linked.select(
        "digest",
        coalesce("component", "doc_id").alias("component"),
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
    )
    by_first_copy = (
        representatives.select("digest", "first_copy")
        .join(by_digest, "digest")
        .drop("digest")
    )
    return profiles.join(by_first_copy, "first_copy", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows that share an id are deduplicated, keeping the lexicographically greatest text. Texts with
    no words are never near-duplicates, and rows with a null id cannot be compared; both are kept.
    """
    components = jaccard_components(docs, width, threshold)
    canonical_ids = components.filter("doc_id = component_id").select("doc_id")
    keyed_docs = docs.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    tiebreaker = to_json(col("row").withField("text", lit("")))
    dedup_window = Window.partitionBy("doc_id").orderBy(desc("row.text"), tiebreaker)
    ranked = keyed_docs.join(canonical_ids, "doc_id").withColumn(
        "version", row_number().over(dedup_window)
    )
    return (
        ranked.filter("version = 1")
        .select("row.*")
        .union(docs.filter(isnull("doc_id")))
    )
