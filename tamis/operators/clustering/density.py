"""Exact density-based clustering (DBSCAN).

Rows are first deduplicated into weighted *sites*, each identified by its smallest key. One
neighbour search finds the core sites. A second links them within each spatial cell, and the few
local groups that span cells are merged by connected components. Neighbour pairs are never shuffled.

The denser a region, the more cells each site would be replicated to. So *crowded* sites, which have
enough neighbours in their own cell to be cores, probe only that cell, except for a small sample.
A later pass sends them only to cells that hold crowded sites of a larger cluster, which finds every
link that the sample missed.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    explode,
    floor,
    isnull,
    lit,
    log2,
    shiftleft,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tamis.functions.draws import uniform
from tamis.operators.batches import as_matrix, tree_reduce_batches
from tamis.operators.clustering.points import Points
from tamis.operators.geometry import iter_pairs_within_radius, squared_distances
from tamis.operators.graph import (
    connected_components,
    merge_components,
    map_nodes_to_components,
)
from tamis.operators.lookup import join_lookup, summarise, with_group_statistics
from tamis.operators.quantiles import frequency_table
from tamis.operators.spatial import SpatialIndex, Route, cogroup_by_cell
from tamis.sources.checkpoints import materialise

_log = logging.getLogger(__name__)

# Minimum, target and maximum noise fraction when the parameters are tuned automatically.
NOISE_FRACTIONS = (0.005, 0.05, 0.3)
MIN_POINTS_FLOOR = 5

# Target fraction of core rows for the initial radius estimate, the sample size for that estimate,
# and the multipliers tried in order if the noise fraction over all rows is out of range.
CORE_FRACTION = 0.8
_RADIUS_SAMPLE_SIZE = 500
_RADIUS_FACTORS = (1, 2, 0.5, 4, 0.25, 8, 16, 1 / 16, 64)

SCOUT_SHARE = 0.002

# Each site is compared with samples of its cell of these sizes, until it is confirmed as a core.
_WITNESS_LIMITS = (64, 1024, math.inf)

# The larger the cells, the fewer of them lie within a site's radius.
_CELL_GROWTH = 4


@dataclass(frozen=True)
class DistinctPoints:
    """The ``n`` distinct points: their ``axes``, smallest key ``site`` and number of ``rows``."""

    table: DataFrame
    n: int
    typical_rows: int
    axes: list[str]
    cells: SpatialIndex

    @classmethod
    def of(cls, points: Points) -> DistinctPoints:
        """Deduplicate rows by their coordinates, using map-side partial aggregation."""
        axes = list(points.axes)
        deduplicated_df = summarise(
            points.rows, axes, site=F.min(points.key), rows=count("*")
        )
        sites_df = materialise(deduplicated_df.withColumn("_space", lit(0)))
        n, typical_rows = sites_df.selectExpr("count(*)", "exp(avg(ln(rows)))").first()
        spatial_index = SpatialIndex.fit(sites_df, n, axes, [0], _CELL_GROWTH)
        return cls(sites_df, n, round(typical_rows or 1), axes, spatial_index)


def _estimate_radius(points: Points, sites: DistinctPoints, min_points: int) -> float:
    """Return a quantile of the distance from sampled rows to their ``min_points``-th neighbour."""
    if not sites.n:
        return 1.0
    axes = sites.axes
    typical_rows = sites.typical_rows
    sample_df = points.rows.orderBy(uniform(points.key, "radius")).limit(
        _RADIUS_SAMPLE_SIZE
    )
    probes = as_matrix(sample_df.select(*axes).toArrow(), axes)
    k = math.ceil(min_points / typical_rows)

    def keep_k_smallest(*sq_distances: np.ndarray) -> np.ndarray:
        stacked = np.hstack(sq_distances)
        return np.partition(stacked, min(k, stacked.shape[1]) - 1, axis=1)[:, :k].copy()

    def compute_knn_distances(batch: pa.RecordBatch) -> np.ndarray:
        repeats = np.clip(
            np.rint(batch.column("rows").to_numpy() / typical_rows), 1, k
        ).astype(int)
        repeated = np.repeat(as_matrix(batch, axes), repeats, axis=0)
        return keep_k_smallest(squared_distances(probes, repeated))

    sq_distances = tree_reduce_batches(
        sites.table.select(*axes, "rows"), compute_knn_distances, keep_k_smallest
    )
    k_distances = np.sqrt(sq_distances.max(axis=1).round(12))
    radius = max(
        np.quantile(k_distances, CORE_FRACTION),
        min(k_distances[k_distances > 0], default=1.0),
    )
    # Round up so the radius is easy to report and does not equal the exact distance of some pair.
    return float(f"{radius * 1.001:.4g}")


def _aggregate_neighbours(
    sites: DistinctPoints,
    probes: DataFrame,
    candidates_df: DataFrame,
    column: str,
    radius: float,
    fold: np.ufunc,
) -> DataFrame:
    """Aggregate a positive column over each probe's neighbours into ``found``.

    Returns one row per probe and cell in which it has neighbours.
    """
    axes = sites.axes
    probe_schema = probes.drop("_reach").schema

    def aggregate_cell(cell_probes: pa.Table, candidates: pa.Table) -> pa.Table:
        aggregates = np.zeros(cell_probes.num_rows, np.int64)
        values = candidates[column].to_numpy()
        pairs = iter_pairs_within_radius(
            as_matrix(candidates, axes), as_matrix(cell_probes, axes), radius
        )
        for candidate_idx, probe_idx in pairs:
            fold.at(aggregates, probe_idx, values[candidate_idx])
        return (
            cell_probes.select(probe_schema.names)
            .append_column("found", [aggregates])
            .filter(aggregates > 0)
        )

    schema = StructType([*probe_schema, StructField("found", LongType())])
    return cogroup_by_cell(
        sites.cells,
        probes,
        sites.n,
        candidates_df.select("_space", *axes, column),
        aggregate_cell,
        schema,
    )


def _with_crowded_flag(
    sites: DistinctPoints, radius: float, min_points: int
) -> DataFrame:
    """Flag sites as ``crowded`` if they have ``min_points`` neighbours in their own cell."""
    axes = sites.axes
    sites_df = sites.table
    spatial_index = sites.cells
    columns = sites_df.columns

    def flag_crowded(cell_probes: pa.Table, candidates: pa.Table) -> pa.Table:
        probe_coords = as_matrix(cell_probes, axes)
        candidate_coords = as_matrix(candidates, axes)
        row_counts = candidates["rows"].to_numpy()
        is_crowded = np.zeros(len(probe_coords), bool)
        order = np.lexsort(candidate_coords.T)
        for step in dict.fromkeys(
            max(1, int(len(candidate_coords) / n)) for n in _WITNESS_LIMITS
        ):
            pending = np.flatnonzero(~is_crowded)
            sample = order[::step]
            neighbour_counts = np.zeros(len(pending), np.int64)
            weights = row_counts[sample]
            for probe_idx, sample_idx in iter_pairs_within_radius(
                probe_coords[pending], candidate_coords[sample], radius
            ):
                np.add.at(neighbour_counts, probe_idx, weights[sample_idx])
            is_crowded[pending] = neighbour_counts >= min_points
        return cell_probes.select(columns).append_column("crowded", [is_crowded])

    schema = StructType([*sites_df.schema, StructField("crowded", BooleanType())])
    candidates_df = sites_df.drop("site")
    return cogroup_by_cell(
        spatial_index,
        sites_df,
        sites.n,
        candidates_df,
        flag_crowded,
        schema,
        spatial_index.stay_home,
        all_parts=False,
    )


def _with_density_flags(
    sites: DistinctPoints, radius: float, min_points: int
) -> DataFrame:
    """Return the sites with ``crowded`` and ``core`` flags."""
    flagged_df = materialise(_with_crowded_flag(sites, radius, min_points))
    pending_df = flagged_df.filter("NOT crowded")
    probes = pending_df.select(
        "site", "_space", *sites.axes, lit(radius).alias("_reach")
    )
    counts_df = _aggregate_neighbours(
        sites, probes, sites.table, "rows", radius, np.add
    )
    resolved_df = pending_df.join(
        summarise(counts_df, ["site"], core=F.sum("found") >= min_points), "site"
    )
    return materialise(
        flagged_df.filter("crowded")
        .withColumn("core", lit(True))
        .unionByName(resolved_df)
    )


def _tune_min_points(
    sites: DistinctPoints, radius: float, lower_bound: int
) -> int | None:
    """Return the ``min_points`` whose noise fraction is closest to the target, if any is in range.

    A row is noise if and only if no row within the radius has ``min_points`` neighbours. The
    maximum count around each site therefore gives the total noise for every ``min_points`` at once.
    """
    probes = sites.table.withColumn("_reach", lit(radius))
    columns = sites.table.columns
    partials_df = _aggregate_neighbours(
        sites, probes, sites.table, "rows", radius, np.add
    )
    counts_df = materialise(summarise(partials_df, columns, neighbours=F.sum("found")))
    partials_df = _aggregate_neighbours(
        sites, probes, counts_df, "neighbours", radius, np.maximum
    )
    max_counts_df = summarise(partials_df, ["site", "rows"], peak=F.max("found"))
    (low, target, high), noise_fraction = NOISE_FRACTIONS, col("n_below") / col(
        "n_total"
    )
    thresholds_df = frequency_table(max_counts_df, "peak", weight="rows").filter(
        col("value") >= lower_bound
    )
    in_range_df = thresholds_df.filter(noise_fraction.between(low, high))
    best = in_range_df.orderBy(F.abs(noise_fraction - target), "value").first()
    return best and int(best.value)


def _link_cell(
    cell_probes: pa.Table, cores: pa.Table, axes: list[str], radius: float
) -> pa.Table:
    """Return the cell-local ``group`` of each linked core ``site``, and those next to each border."""
    core_probe_ids = cell_probes["site"].filter(cell_probes["core"])
    chunks = [*cores["site"].chunks, *core_probe_ids.chunks]
    site_ids = pa.chunked_array(chunks, core_probe_ids.type).unique().sort()
    core_nodes, probe_nodes = (
        pc.index_in(side["site"], site_ids).fill_null(-1).to_numpy()
        for side in (cores, cell_probes)
    )

    roots = np.arange(len(site_ids))
    is_linked = np.zeros(len(site_ids), bool)
    border_edges = [np.empty((2, 0), int)]
    for core_idx, probe_idx in iter_pairs_within_radius(
        as_matrix(cores, axes), as_matrix(cell_probes, axes), radius
    ):
        src = core_nodes[core_idx]
        dst = probe_nodes[probe_idx]
        is_border = dst < 0
        is_linked[src] = is_linked[dst[~is_border]] = True
        roots = merge_components(roots, src[~is_border], dst[~is_border])
        border_edges.append([probe_idx[is_border], src[is_border]])

    border_rows, adjacent_nodes = np.hstack(border_edges)
    border_rows, adjacent_nodes = np.unique(
        [border_rows, roots[adjacent_nodes]], axis=1
    )
    linked_nodes = np.flatnonzero(is_linked)
    border_ids = cell_probes["site"].take(border_rows)
    return pa.table(
        {
            "site": pa.chunked_array([site_ids.take(linked_nodes), *border_ids.chunks]),
            "group": site_ids.take(
                np.concatenate([roots[linked_nodes], adjacent_nodes])
            ),
            "core": np.arange(len(linked_nodes) + len(border_ids)) < len(linked_nodes),
        }
    )


def _links(
    sites: DistinctPoints, probes: DataFrame, radius: float, route: Route | None = None
) -> DataFrame:
    """Link each probe to the core probes within the radius, cell by cell."""
    axes = sites.axes
    return cogroup_by_cell(
        sites.cells,
        probes=probes,
        n_probes=sites.n,
        residents=probes.filter("core").select("site", "_space", *axes),
        work=lambda cell_probes, cores: _link_cell(cell_probes, cores, axes, radius),
        schema=probes.select("site", col("site").alias("group"), "core").schema,
        route=route,
    )


def _assign_initial_clusters(
    sites: DistinctPoints, flagged_df: DataFrame, radius: float
) -> DataFrame:
    """Return a provisional ``cluster_id`` per core ``site``, and every adjacent one per border."""
    is_local_only = col("crowded") & (uniform("site", "scouts") >= SCOUT_SHARE)
    probes = flagged_df.withColumn("_reach", when(is_local_only, 0.0).otherwise(radius))
    links_df = _links(sites, probes.drop("rows", "crowded"), radius)
    members_df = materialise(
        summarise(links_df, ["site", "core"], groups=collect_set("group"))
    )
    is_core = col("core")
    min_group = array_min("groups")
    edges_df = members_df.filter(is_core & (size("groups") > 1)).select(
        min_group, explode("groups")
    )
    candidate_groups = when(is_core, array(min_group)).otherwise(col("groups"))
    assignments_df = members_df.select(
        "site", explode(candidate_groups).alias("cluster_id")
    )
    return materialise(
        map_nodes_to_components(
            assignments_df, "cluster_id", connected_components(edges_df)
        )
    )


def _find_missed_links(
    sites: DistinctPoints, crowded_df: DataFrame, radius: float
) -> DataFrame:
    """Find cluster pairs with neighbouring crowded sites; the smaller cluster probes the larger."""
    spatial_index = sites.cells
    cluster_as_site = col("cluster_id").alias("site")
    members_df = materialise(
        crowded_df.select(cluster_as_site, "core", "_space", *sites.axes)
    )
    # Rank clusters by the order of magnitude of their size, largest first, breaking ties by hash.
    magnitude = shiftleft(floor(log2(count("*"))), 57)
    rank = shiftrightunsigned(xxhash64("site"), 7) - magnitude
    ranked_df = materialise(with_group_statistics(members_df, ["site"], _turn=rank))
    probes = ranked_df.withColumn("_reach", lit(radius))
    min_ranks = spatial_index.minima(probes, "_turn")

    def route(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ranks = batch.column("_turn").to_numpy()
        return spatial_index.within(
            batch, lambda rows, nodes: min_ranks[nodes] < ranks[rows]
        )

    return _links(sites, probes, radius, route).select("site", "group")


def _label_sites(sites: DistinctPoints, radius: float, min_points: int) -> DataFrame:
    """Label each site with its ``role`` and ``cluster_id``."""
    flagged_df = _with_density_flags(sites, radius, min_points)
    assignments_df = _assign_initial_clusters(sites, flagged_df, radius)
    crowded_df = flagged_df.filter("crowded")
    if not crowded_df.isEmpty():
        missed_links_df = _find_missed_links(
            sites, crowded_df.join(assignments_df, "site"), radius
        )
        assignments_df = map_nodes_to_components(
            assignments_df, "cluster_id", connected_components(missed_links_df)
        )
    clusters_df = summarise(assignments_df, ["site"], cluster_id=F.min("cluster_id"))
    role = (
        when(col("core"), "core")
        .when(isnull("cluster_id"), "noise")
        .otherwise("border")
    )
    return materialise(
        flagged_df.join(clusters_df, "site", "left").withColumn("role", role)
    )


def _noise_is_in_range(labelled_df: DataFrame) -> bool:
    noise_fraction = labelled_df.selectExpr(
        "sum(rows * int(role = 'noise')) / sum(rows)"
    ).first()[0]
    return NOISE_FRACTIONS[0] <= noise_fraction <= NOISE_FRACTIONS[-1]


def _tune_density_params(
    sites: DistinctPoints, initial_radius: float
) -> tuple[float, int] | None:
    for factor in _RADIUS_FACTORS:
        if min_points := _tune_min_points(
            sites, initial_radius * factor, MIN_POINTS_FLOOR
        ):
            return initial_radius * factor, min_points
    _log.warning(
        "no radius was found that leaves a share of noise within %s",
        NOISE_FRACTIONS[::2],
    )
    return None


def density_clusters(
    points: Points, radius: float | None = None, min_points: int | None = None
) -> DataFrame:
    """Run DBSCAN and return each row's key, ``role`` and ``cluster_id``, with the parameters used.

    The role is 'core', 'border' or 'noise'. A core row has at least ``min_points`` rows, itself
    included, within the radius. A cluster's ID is its smallest core key, and a border row is
    assigned to the adjacent cluster with the smallest ID.

    By default ``min_points`` is twice the number of axes, times the typical number of rows per
    distinct point, and the radius makes most rows cores. If neither is given, both are tuned when
    the noise fraction over all rows falls outside ``NOISE_FRACTIONS``.
    """
    sites = DistinctPoints.of(points)
    auto_tune = radius is None and min_points is None
    min_points = (
        min_points or max(2 * len(points.axes), MIN_POINTS_FLOOR) * sites.typical_rows
    )
    radius = (
        _estimate_radius(points, sites, min_points) if radius is None else float(radius)
    )
    labelled_df = _label_sites(sites, radius, min_points)
    # Having both noise and a cluster needs two distinct points and more rows than a minimal cluster.
    if (
        auto_tune
        and sites.n > 1
        and points.n > MIN_POINTS_FLOOR
        and not _noise_is_in_range(labelled_df)
    ):
        if tuned_params := _tune_density_params(sites, radius):
            radius, min_points = tuned_params
            labelled_df = _label_sites(sites, radius, min_points)

    # A single-row site already has its row's key; only duplicates need a join on their coordinates.
    unique_rows_df = labelled_df.filter("rows = 1").select(
        col("site").alias(points.key), "role", "cluster_id"
    )
    lookup_df = labelled_df.filter("rows > 1").select(*sites.axes, "role", "cluster_id")
    duplicate_rows_df = join_lookup(points.rows, lookup_df, sites.axes, "inner").select(
        unique_rows_df.columns
    )
    param_columns = {"radius": lit(radius), "min_points": lit(min_points)}
    return unique_rows_df.union(duplicate_rows_df).withColumns(param_columns)
