"""Per-group operators that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rackpulse.operators.joins import checkpoint_with_size
from rackpulse.operators.windows import AggregateFunction

# Maximum number of rows per group held in a single task's memory.
MAX_GROUP_ROWS = 200_000


def split_large_groups(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in task memory and larger groups (None if there are none)."""
    group_counts = rows.groupBy(*keys).count()
    large_groups = checkpoint_with_size(
        group_counts.filter(col("count") > MAX_GROUP_ROWS).drop("count")
    )
    if not large_groups.count:
        return rows, None
    hot_keys = large_groups.for_join()
    return rows.join(hot_keys, list(keys), "left_anti"), rows.join(
        hot_keys, list(keys), "left_semi"
    )


def fold_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    folds: Mapping[str, tuple[AggregateFunction, str]],
    distinct_order: bool = False,
) -> DataFrame:
    """Add per-key running aggregates over the strictly preceding rows in ``order``.

    ``folds`` maps each output column to an aggregate (``F.sum``, ``F.min`` or ``F.max``) and its
    input column; the output is null if no row precedes it. ``order`` names a non-null integer
    column or, with ``distinct_order``, a non-null column of any type that is unique within a key.
    ``block`` is an integer expression that is non-decreasing in ``order``.

    A window partitioned by key alone would sort all the key's rows in one task. Instead, each
    window partition covers one block, preceded by an extra row holding the aggregate of all
    earlier blocks, and only the per-block aggregates are partitioned by key alone.
    """
    with_block = rows.withColumn("_block", block)
    source_columns = {f"_{name}": col(source) for name, (_, source) in folds.items()}

    def aggregate_preceding(window: WindowSpec, prefix: str) -> list[Column]:
        frame_between = window.rowsBetween if distinct_order else window.rangeBetween
        preceding = frame_between(Window.unboundedPreceding, -1)
        return [
            agg_func(f"_{name}").over(preceding).alias(prefix + name)
            for name, (agg_func, _) in folds.items()
        ]

    prefix_aggregates = (
        with_block.groupBy(*keys, "_block")
        .agg(
            *(
                agg_func(source).alias(f"_{name}")
                for name, (agg_func, source) in folds.items()
            )
        )
        .select(
            *keys,
            "_block",
            *aggregate_preceding(Window.partitionBy(*keys).orderBy("_block"), "_"),
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(
        col(order).asc_nulls_first()
    )
    return (
        with_block.withColumns(source_columns)
        .unionByName(prefix_aggregates, allowMissingColumns=True)
        .select(*rows.columns, *aggregate_preceding(block_window, ""))
        .filter(col(order).isNotNull())
    )


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key by ``order``, with a 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle, so no group is shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= k)
