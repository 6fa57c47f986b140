"""K-nearest-neighbour imputation using an exact search over all complete rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    getbit,
    lit,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from tamis.functions.columns import all_not_null, constant_array, alias_columns, total
from tamis.operators.batches import as_matrix
from tamis.operators.duplicates import keep_top_n_per_key
from tamis.operators.geometry import distances, iter_tiles
from tamis.operators.lookup import join_lookup, summarise
from tamis.operators.spatial import SpatialIndex, cogroup_by_cell, with_search_radius
from tamis.sources.checkpoints import checkpoint, measure

NEIGHBOURS = 10

# Round distances to this precision so that floating-point error does not decide ties.
_DECIMALS = 9


def _find_local_neighbours(
    queries: np.ndarray, donors: np.ndarray, radii: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return query indices, donor indices and distances for each query's ``k`` nearest donors.

    Only donors within the query's search radius qualify. Ties are broken by lowest donor index.
    """
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for query_idx, donor_idx in iter_tiles(queries, donors, radii, pairs=2**16):
        dists = distances(queries[query_idx], donors[donor_idx]).round(_DECIMALS)
        kth = min(k, len(donor_idx)) - 1
        cutoff = np.minimum(np.partition(dists, kth, axis=1)[:, kth], radii[query_idx])
        rows, columns = np.nonzero(dists <= cutoff[:, None])
        order = np.lexsort((donor_idx[columns], dists[rows, columns], rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        matches.append(
            (
                query_idx[rows[top_k]],
                donor_idx[columns[top_k]],
                dists[rows[top_k], columns[top_k]],
            )
        )
    return tuple(map(np.concatenate, zip(*matches)))


def _find_nearest_donors(
    queries: DataFrame,
    n_queries: int,
    donors: DataFrame,
    axes: list[str],
    spaces: list[int],
    k: int,
) -> DataFrame:
    """Return the ``k`` nearest donors for each query point, breaking ties by smallest key."""
    point_cols = ["_space", *axes]
    # Among donors with identical coordinates, only the first k by key can be selected.
    donors, n_donors = measure(
        keep_top_n_per_key(donors, point_cols, ["_key"], k), count("*")
    )
    index = SpatialIndex.fit(donors, n_donors, axes, spaces)
    bounded = with_search_radius(index, queries, n_queries, donors, k, witnesses=50 * k)
    probes = checkpoint(
        bounded.withColumn("_reach", col("_reach") + 2 * 10.0**-_DECIMALS)
    )

    def search_cell(cell_queries: pa.Table, cell_donors: pa.Table) -> pa.Table:
        cell_donors = cell_donors.sort_by("_key")
        query_idx, donor_idx, dists = _find_local_neighbours(
            as_matrix(cell_queries, axes),
            as_matrix(cell_donors, axes),
            cell_queries["_reach"].to_numpy(),
            k,
        )
        columns = {name: cell_queries[name].take(query_idx) for name in point_cols}
        columns |= {
            name: cell_donors[name].take(donor_idx) for name in ("_key", "_value")
        }
        return pa.table({**columns, "_distance": dists})

    fields = [donors.schema[name] for name in (*point_cols, "_key", "_value")]
    schema = StructType([*fields, StructField("_distance", DoubleType())])
    candidates = cogroup_by_cell(index, probes, n_queries, donors, search_cell, schema)
    return keep_top_n_per_key(candidates, point_cols, ["_distance", "_key"], k)


def with_knn_estimates(
    df: DataFrame,
    key: str,
    value: Column,
    coordinates: Sequence[Column],
    k: int = NEIGHBOURS,
    pool_col: str | None = None,
) -> DataFrame:
    """Return the rows where ``value`` is null, with ``estimate`` and ``n_neighbours`` added.

    Donors are rows whose value and coordinates are all non-null. The estimate is the mean value
    of the ``k`` nearest donors, with distance measured on the row's non-null coordinates. A row
    with no coordinates falls back to the mean of all donors and has zero neighbours.
    ``pool_col`` names a column of small integers that restricts each row to donors in its pool.
    """
    axes = {f"_x{i}": x.cast("double") for i, x in enumerate(coordinates)}
    n_masks, space = 2 ** len(axes), col("_space")
    pooled = df.withColumn(
        "_pool", (col(pool_col) if pool_col else lit(0)).cast("bigint")
    )

    # Each missingness pattern gets its own search space, with the missing coordinates set to 0.
    mask = total(
        [x.isNotNull().cast("int") * 2**bit for bit, x in enumerate(coordinates)]
    )
    recipients = pooled.filter(value.isNull()).withColumns(
        {"_space": col("_pool") * n_masks + mask}
        | {axis: zeroifnull(x) for axis, x in axes.items()}
    )
    distinct_points = (
        recipients.filter(space % n_masks > 0).select("_space", *axes).distinct()
    )
    queries, n_queries, spaces = measure(
        distinct_points, count("*"), collect_set(space)
    )

    complete_rows = pooled.filter(all_not_null([value, *coordinates])).select(
        "_pool", *alias_columns({"_key": key, "_value": value.cast("double"), **axes})
    )
    donors = (
        complete_rows.withColumn("_space", explode(constant_array(spaces, "bigint")))
        .filter(floor(space / n_masks) == col("_pool"))
        .withColumns(
            {x: col(x) * getbit(space, lit(bit)) for bit, x in enumerate(axes)}
        )
        .drop("_pool")
    )
    nearest = _find_nearest_donors(
        queries, n_queries, donors, list(axes), spaces or [0], k
    )
    knn_means = summarise(
        nearest, ["_space", *axes], _local=avg("_value"), _found=count("*")
    )
    pool_means = summarise(complete_rows, ["_pool"], _overall=avg("_value"))
    return join_lookup(
        join_lookup(recipients, knn_means, ["_space", *axes]), pool_means, ["_pool"]
    ).select(
        *df.columns,
        coalesce("_local", "_overall").alias("estimate"),
        zeroifnull("_found").cast("int").alias("n_neighbours"),
    )
