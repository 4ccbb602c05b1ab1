"""Size-aware joins: the smaller side grows with the data, so it is measured before broadcasting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)

from rackpulse.sources.workspace import materialize

BROADCAST_BYTES = 64 * 1024 * 1024

_NUM_SALT_BUCKETS = 8
_FIELD_BYTES = 16


def estimate_size_bytes(rows: DataFrame) -> Column:
    """Return an aggregate that estimates in-memory size, counting strings and arrays in full."""
    text_bytes = octet_length(struct(*rows.columns).cast("string"))
    return coalesce(F.sum(text_bytes + _FIELD_BYTES * len(rows.columns)), lit(0))


def broadcast_if_small(rows: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if ``size``, in bytes, is within the broadcast threshold."""
    return broadcast(rows) if size <= BROADCAST_BYTES else rows


@dataclass(frozen=True)
class SizedDataFrame:
    """A checkpointed DataFrame with its row count and estimated size in bytes."""

    rows: DataFrame
    count: int
    size: int

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return broadcast_if_small(self.rows, self.size)


def checkpoint_with_size(rows: DataFrame) -> SizedDataFrame:
    """Checkpoint a DataFrame and collect its row count and size in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation,
        F.count("*").alias("count"),
        estimate_size_bytes(rows).alias("size"),
    )
    return SizedDataFrame(materialize(observed), **observation.get)


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join rows with a summary that has one row per key; the summary is computed eagerly.

    A small summary is broadcast to avoid shuffling the rows. Otherwise the rows are salted by
    source partition ID, which spreads a hot key even if all its rows are duplicates, and adaptive
    query execution splits any partition that is still too large.
    """
    sized_summary = checkpoint_with_size(summary)
    if sized_summary.size <= BROADCAST_BYTES:
        return rows.join(sized_summary.for_join(), list(keys), how)
    salted = rows.withColumn("_salt", spark_partition_id() % _NUM_SALT_BUCKETS)
    replicated_summary = sized_summary.rows.withColumn(
        "_salt", explode(lit(list(range(_NUM_SALT_BUCKETS))))
    )
    return salted.join(replicated_summary, [*keys, "_salt"], how).drop("_salt")
