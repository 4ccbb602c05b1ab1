"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from rackpulse.operators.joins import broadcast_if_small, checkpoint_with_size
from rackpulse.sources.workspace import materialize_iteration

# Edges often point to a group's smallest node. Ordering by node ID contracts such a star in one
# step, whereas a random order only halves it per step, so the first steps order by node ID.
_ORDERED_STEPS = 2


def _find_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Map each ``member`` to a ``leader``: the lowest-ranked of itself and its neighbours."""

    def sort_key(node_column: str) -> Column:
        priority = lit(0) if step < _ORDERED_STEPS else xxhash64(node_column, lit(step))
        return struct(priority.alias("lot"), col(node_column).alias("node"))

    representative = F.min(least(sort_key("a"), sort_key("b")))["node"].alias("leader")
    return edges.groupBy(col("a").alias("member")).agg(representative)


def _replace_with_representatives(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace nodes with their representatives; fully contracted components are unchanged."""
    joined = df.join(representatives.toDF(column, "_next"), column, "left")
    return joined.withColumn(column, coalesce("_next", column)).select(*df.columns)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a`` to ``b`` with a member of its ``component``.

    Each step merges nodes into their representatives and removes a constant fraction of them, so
    even a path graph takes a logarithmic number of steps. The per-step mappings are then composed
    in reverse, starting from the smallest, so the full node set is joined only once.
    """
    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    is_not_self_loop = col("a") != col("b")
    edges = materialize_iteration(
        input_edges.filter(is_not_self_loop).select(inline(both_directions)).distinct()
    )
    mappings = []
    while not (mappings and edges.isEmpty()):
        mappings.append(
            checkpoint_with_size(_find_representatives(edges, len(mappings)))
        )
        representatives = mappings[-1].for_join()
        contracted = _replace_with_representatives(
            _replace_with_representatives(edges, "a", representatives),
            "b",
            representatives,
        )
        edges = materialize_iteration(contracted.filter(is_not_self_loop).distinct())

    labels = mappings[-1].rows
    size = mappings[-1].size
    for mapping in reversed(mappings[:-1]):
        labels = _replace_with_representatives(
            mapping.rows, "leader", broadcast_if_small(labels, size)
        )
        size = mapping.size
    return labels.toDF("node", "component")
