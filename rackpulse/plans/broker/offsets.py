"""Audit topic partitions for missing offsets, redelivered records and load skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    greatest,
    lag,
    length,
    lit,
    pmod,
    regexp_extract_all,
    shiftright,
    size,
)

from rackpulse.operators.commits import PARTITION_KEYS
from rackpulse.sources.tables import read_table

# Aggregate in stages: bitmap words of 2^6 offsets, blocks of 2^22 offsets, then whole partitions.
_WORD_BITS = 6
_BLOCK_BITS = 22


def _summarise_offset_bitmaps(messages: DataFrame) -> DataFrame:
    """Summarise each range of 64 consecutive offsets that contains at least one message.

    Observed offsets are packed into a bigint bitmap, which deduplicates them and shrinks the log
    by a factor of 64 before the shuffle.
    """
    offset = col("msg_offset")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(offset, 64).cast("int")
    )
    inner_gaps = regexp_extract_all(F.bin("present"), lit("(0+)1"))
    return (
        messages.groupBy(*PARTITION_KEYS, shiftright(offset, _WORD_BITS))
        .agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            count("*").alias("rows"),
            bit_or(bit_mask).alias("present"),
        )
        .withColumns(
            {
                "messages": bit_count("present"),
                "holes": size(inner_gaps),
                "longest_hole": length(array_max(inner_gaps)).cast("long"),
            }
        )
    )


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge summaries of disjoint offset ranges per key, including the gaps between ranges."""
    offset_window = Window.partitionBy(*keys).orderBy("first_offset")
    preceding_gap = col("first_offset") - lag("last_offset").over(offset_window) - 1
    return (
        spans.withColumn("hole_before", preceding_gap)
        .groupBy(*keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("rows").alias("rows"),
            F.sum("messages").alias("messages"),
            (F.sum("holes") + count_if(col("hole_before") > 0)).alias("holes"),
            F.max(greatest("longest_hole", "hole_before", lit(0))).alias(
                "longest_hole"
            ),
        )
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's offset range, offset gaps and share of its topic's messages."""
    bitmaps = _summarise_offset_bitmaps(messages).withColumn(
        "block", shiftright("first_offset", _BLOCK_BITS)
    )
    partitions = _merge_spans(
        _merge_spans(bitmaps, [*PARTITION_KEYS, "block"]), PARTITION_KEYS
    )
    distinct_count = col("messages")
    return partitions.select(
        *PARTITION_KEYS,
        "first_offset",
        "last_offset",
        distinct_count,
        (col("rows") - distinct_count).alias("redelivered"),
        "holes",
        (col("last_offset") - col("first_offset") + 1 - distinct_count).alias(
            "missing_offsets"
        ),
        "longest_hole",
        (
            distinct_count / F.sum(distinct_count).over(Window.partitionBy("topic"))
        ).alias("topic_share"),
    )


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, redelivered records and load for each topic partition."""
    return audit_offsets(read_table(spark, data_dir, "topic_messages"))
