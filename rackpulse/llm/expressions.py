"""Shared helpers implemented entirely with native DataFrame operations."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from rackpulse.operators.skew import fold_preceding
from rackpulse.sources.workspace import materialize_iteration

# Matches any character except a space, tab, line ending, vertical tab or form feed.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"

_MIN_BLOCKS = 1_024
_BLOCK_ROWS = 250_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it for reuse in ``body``.

    Spark would otherwise re-evaluate it at every reference, and once per element inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array of integers in ``[0, count)``, which is empty if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def join_skewed_aggregate(
    df: DataFrame, aggregates: DataFrame, join_keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to its per-key aggregates when the join keys may be heavily skewed.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle, with no aggregation in between. The aggregates are therefore materialized first. They
    are never broadcast.
    """
    return df.join(materialize_iteration(aggregates).hint("merge"), join_keys, how)


def with_shuffled_row_number(
    df: DataFrame,
    output_col: str,
    partition_cols: Sequence[str],
    id_cols: Sequence[str],
    row_count: int,
    level: Column | None = None,
) -> DataFrame:
    """Add a zero-based row number within each group, in deterministic pseudorandom order.

    ``id_cols`` must uniquely identify rows. Rows with a lower ``level`` (a small integer) come
    first. Groups are numbered in blocks to handle arbitrary skew, with ``row_count`` as a hint for
    the number of blocks. The input is read twice.
    """
    num_blocks = max(_MIN_BLOCKS, row_count // _BLOCK_ROWS)
    level = lit(0) if level is None else level
    row_hash = shiftrightunsigned(xxhash64(lit(output_col), *id_cols), 32)
    block_id = level.cast("long") * num_blocks + shiftright(row_hash * num_blocks, 32)
    sort_key = struct(level.alias("level"), row_hash.alias("lot"), *id_cols)
    keyed = df.withColumns({"_order": sort_key, "_one": lit(1).cast("long")})
    aggregations = {output_col: (F.sum, "_one")}
    numbered = fold_preceding(
        keyed, partition_cols, "_order", block_id, aggregations, distinct_order=True
    )
    return numbered.select(*df.columns, coalesce(output_col, lit(0)).alias(output_col))
