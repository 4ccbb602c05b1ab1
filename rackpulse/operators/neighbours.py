"""Exact k-nearest-neighbour search for low-dimensional points, without an all-pairs comparison.

Oversized cells are recursively split at quantiles of their widest axis until every cell is small.
Each point first searches its own cell, which gives an upper bound on the distance to its
neighbours, and then only the other cells within that radius. A cell is identified by its path,
such as ``root/3/0``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc,
    col,
    collect_list,
    concat_ws,
    count,
    explode_outer,
    get,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)

from rackpulse.functions.numbers import sum_columns
from rackpulse.operators.joins import join_summary, checkpoint_with_size
from rackpulse.operators.skew import top_k_per_group
from rackpulse.sources.workspace import materialize, materialize_iteration

_FAN_OUT = 8
_QUERY_BLOCK_SIZE = 256
_NEIGHBOURS_SCHEMA = "vector array<double>, peer string, distance double"

# Widen search radii by this factor so rounding error cannot exclude a neighbour on the boundary.
_TOLERANCE_FACTOR = 1 + 1e-9


def _compute_cell_splits(
    targets: DataFrame, dimensions: int, cell_size: int
) -> DataFrame:
    """Compute each oversized cell's split ``axis``, ``cuts``, ``top`` and ``diameter`` bound."""
    quantiles = [i / _FAN_OUT for i in range(1, _FAN_OUT)]
    coordinates = [col("vector")[axis] for axis in range(dimensions)]
    widths = [F.max(x) - F.min(x) for x in coordinates]
    candidate_splits = (
        struct(
            width.alias("width"),
            lit(axis).alias("axis"),
            percentile_approx(x, quantiles, 100).alias("cuts"),
            F.max(x).alias("top"),
        )
        for axis, (x, width) in enumerate(zip(coordinates, widths))
    )
    return (
        targets.groupBy("cell")
        .agg(
            count("*").alias("points"),
            array_max(array(*candidate_splits)).alias("widest"),
            sum_columns(widths).alias("diameter"),
        )
        .where((col("points") > cell_size) & (col("widest.width") > 0))
        .select("cell", "widest.axis", "widest.cuts", "widest.top", "diameter")
    )


def _child_cell_index(x: Column) -> Column:
    """Return a coordinate's child cell index. The minimum and maximum never share a child."""
    return size(F.filter("cuts", lambda boundary: (x > boundary) | (x >= col("top"))))


def _assign_to_child_cells(
    df: DataFrame, splits: DataFrame, reach: Column
) -> DataFrame:
    """Assign rows in split cells to every child within ``reach``; other rows keep their cell."""
    x = get("vector", col("axis"))
    children = when(
        x.isNotNull(),
        sequence(_child_cell_index(x - reach), _child_cell_index(x + reach)),
    )
    return (
        df.join(splits, "cell", "left")
        .withColumn("child", explode_outer(children))
        .withColumn("cell", concat_ws("/", "cell", "child"))
    )


def _search_cells(queries: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest targets in each query's cell, breaking ties by lowest peer ID."""

    def search_cell(
        cell_queries: pd.DataFrame, cell_targets: pd.DataFrame
    ) -> pd.DataFrame:
        if cell_queries.empty or cell_targets.empty:
            return pd.DataFrame()
        cell_targets = cell_targets.sort_values("peer")
        target_vectors = np.stack(cell_targets["vector"])
        results = []
        for start in range(0, len(cell_queries), _QUERY_BLOCK_SIZE):
            query_vectors = cell_queries["vector"].to_numpy()[
                start : start + _QUERY_BLOCK_SIZE
            ]
            distances = np.linalg.norm(
                np.stack(query_vectors)[:, None] - target_vectors[None], axis=2
            )
            nearest_indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
            columns = {
                "vector": query_vectors.repeat(nearest_indices.shape[1]),
                "peer": cell_targets["peer"].to_numpy()[nearest_indices.ravel()],
                "distance": np.take_along_axis(
                    distances, nearest_indices, axis=1
                ).ravel(),
            }
            results.append(pd.DataFrame(columns))
        return pd.concat(results)

    query_points = queries.select(
        col("cell").alias("asked_cell"), col("vector").alias("vector")
    )
    target_points = targets.select("cell", "peer", "vector")
    cogrouped = query_points.groupBy("asked_cell").cogroup(
        target_points.groupBy("cell")
    )
    return cogrouped.applyInPandas(search_cell, _NEIGHBOURS_SCHEMA)


def _partition_into_cells(
    targets: DataFrame, dimensions: int, cell_size: int
) -> tuple[DataFrame, Sequence[DataFrame]]:
    """Return the targets assigned to leaf cells, and the splits at each level."""
    targets = materialize(targets)
    splits_by_level = []
    while True:
        splits = checkpoint_with_size(
            _compute_cell_splits(targets, dimensions, cell_size)
        )
        if not splits.count:
            return targets, splits_by_level
        splits_by_level.append(splits.for_join())
        # An oversized cell contains enough neighbours, so its diameter bounds the search radius.
        assigned = _assign_to_child_cells(targets, splits_by_level[-1], reach=lit(0.0))
        with_radius = assigned.withColumn("radius", least("radius", "diameter"))
        targets = materialize_iteration(with_radius.select(*targets.columns))


def nearest_neighbours(
    points: DataFrame, dimensions: int, k: int, cell_size: int = 1024
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours, given a unique string ``id`` and finite ``vector``.

    Returns ``id``, ``place``, ``peer`` and the Euclidean ``distance``; ties go to the lowest peer ID.
    Duplicate vectors are queried once, and only the first k + 1 of them are neighbour candidates.
    """
    points = materialize(points.select("id", "vector"))
    eligible_points = top_k_per_group(points, ["vector"], [asc("id")], k + 1).select(
        col("id").alias("peer"),
        "vector",
        (col("place") == 1).alias("asks"),
        lit("root").alias("cell"),
        lit(None).cast("double").alias("radius"),
    )
    targets, splits_by_level = _partition_into_cells(
        eligible_points, dimensions, max(cell_size, k + 1)
    )
    queries = targets.where("asks").select("vector", "cell", "radius")
    candidates = _search_cells(queries, targets, k + 1)

    if splits_by_level:
        candidates = materialize(candidates)
        max_distance = when(count("*") > k, F.max("distance")).alias("farthest")
        radius_queries = queries.join(
            candidates.groupBy("vector").agg(max_distance), "vector"
        ).select(
            "vector",
            col("cell").alias("home"),
            substring_index("cell", "/", 1).alias("cell"),
            (least("radius", "farthest") * _TOLERANCE_FACTOR).alias("reach"),
        )
        for splits in splits_by_level:
            radius_queries = _assign_to_child_cells(
                radius_queries, splits, col("reach")
            ).select(*radius_queries.columns)
        cross_cell_candidates = _search_cells(
            radius_queries.where(col("cell") != col("home")), targets, k + 1
        )
        candidates = candidates.unionByName(cross_cell_candidates)

    nearest = (
        top_k_per_group(candidates, ["vector"], [asc("distance"), asc("peer")], k + 1)
        .groupBy("vector")
        .agg(sort_array(collect_list(struct("distance", "peer"))).alias("nearest"))
    )
    nearest_excluding_self = F.slice(
        F.filter("nearest", lambda entry: entry.peer != col("id")), 1, k
    )
    return (
        join_summary(points, nearest, ["vector"])
        .select("id", posexplode(nearest_excluding_self))
        .select("id", (col("pos") + 1).alias("place"), "col.peer", "col.distance")
    )
