"""Producer traffic reports: throughput, heavy hitters and delivery delays."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)

from rackpulse.functions.times import MINUTE, SECOND, as_micros, as_timestamp, floor_to
from rackpulse.model import STANDARD_WINDOW
from rackpulse.operators.messages import MESSAGE_ID_COLUMNS, decode_readings
from rackpulse.operators.quantiles import LOWER_MEDIAN, exact_percentiles
from rackpulse.sources.tables import read_repartitioned, read_table
from rackpulse.sources.workspace import materialize

CANDIDATE_DRIFTS = (1, 10, 60, 120, 300, 600, 1800)

_SKETCHES_PER_TOPIC = 256


def throughput(messages: DataFrame) -> DataFrame:
    """Return distinct messages, bytes, active partitions and peak rate per topic and minute."""
    second_us = floor_to(as_micros("broker_time"), SECOND).alias("second_us")
    payload_bytes = coalesce(octet_length("payload"), lit(0)).alias("bytes")
    messages_per_second = F.sum("messages").over(
        Window.partitionBy("topic", "minute_start", "second_us")
    )
    return (
        messages.select(*MESSAGE_ID_COLUMNS, second_us, payload_bytes)
        .distinct()
        .groupBy("topic", "partition_id", "second_us")
        .agg(count("*").alias("messages"), F.sum("bytes").alias("bytes"))
        .withColumn("minute_start", as_timestamp(floor_to("second_us", MINUTE)))
        .repartition("topic", "minute_start")
        .withColumn("in_second", messages_per_second)
        .groupBy("topic", "minute_start")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("bytes").alias("payload_bytes"),
            count_distinct("partition_id").alias("active_partitions"),
            F.max("in_second").alias("peak_per_second"),
        )
    )


def frequent_keys(messages: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all keys with at least ``min_share`` of a topic's keyed rows, none below half that.

    Each topic uses a fixed-size frequent-items sketch with an error below a quarter of
    ``min_share``, so a cutoff midway between the two bounds is safe. Sketches are merged in two
    stages so that no single task has to read all of a topic's partial sketches.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    merged_sketch = expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
        "sketch"
    )
    top_keys = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return (
        messages.filter(col("msg_key") != "")
        .select(
            "topic",
            "msg_key",
            (spark_partition_id() % _SKETCHES_PER_TOPIC).alias("part"),
        )
        .groupBy("topic", "part")
        .agg(
            expr(f"approx_top_k_accumulate(msg_key, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("topic_rows"),
        )
        .groupBy("topic")
        .agg(merged_sketch, F.sum("topic_rows").alias("topic_rows"))
        .select("topic", top_keys.alias("msg_key", "estimated_rows"), "topic_rows")
        .filter(col("estimated_rows") >= 0.75 * min_share * col("topic_rows"))
    )


def delivery_delays(
    messages: DataFrame, tolerance_seconds: float = STANDARD_WINDOW.slide_seconds
) -> DataFrame:
    """Summarise each server's delay from event time to broker time in seconds, and flag skew."""
    delay = ((col("broker_us") - col("event_us")) / SECOND).alias("delay")
    deduplicated = (
        decode_readings(messages)
        .select(*MESSAGE_ID_COLUMNS, "server_id", delay)
        .distinct()
    )
    delays = materialize(deduplicated.drop(*MESSAGE_ID_COLUMNS))
    percentiles = {"min_delay": 0, "median_delay": LOWER_MEDIAN, "max_delay": 100}
    return (
        exact_percentiles(delays, ["server_id"], ["delay"], percentiles)
        .select("server_id", col("n").alias("messages"), *percentiles)
        .withColumn("skewed", F.abs("median_delay") > tolerance_seconds)
    )


def sweep_drifts(
    messages: DataFrame, drift_tolerances: Sequence[int] = CANDIDATE_DRIFTS
) -> DataFrame:
    """Count distinct messages streaming jobs would drop, per topic and tolerance in seconds."""
    delay_us = col("broker_us") - col("event_us")
    early_count = col("too_far_ahead")
    late_count = col("too_far_behind")

    def count_dropped(tolerance_seconds: int) -> Column:
        return struct(
            lit(tolerance_seconds).alias("drift_seconds"),
            count("*").alias("usable_messages"),
            count_if(delay_us < -tolerance_seconds * SECOND).alias("too_far_ahead"),
            count_if(delay_us > tolerance_seconds * SECOND).alias("too_far_behind"),
        )

    return (
        decode_readings(messages)
        .select(*MESSAGE_ID_COLUMNS, "server_id", "broker_us", "event_us")
        .distinct()
        .groupBy("topic", "server_id")
        .agg(inline(array(*map(count_dropped, drift_tolerances))))
        .groupBy("topic", "drift_seconds")
        .agg(
            F.sum("usable_messages").alias("usable_messages"),
            F.sum(early_count).alias("too_far_ahead"),
            F.sum(late_count).alias("too_far_behind"),
            count_if(early_count + late_count > 0).alias("servers_affected"),
        )
    )


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages and bytes per topic and minute for broker and consumer capacity planning."""
    return throughput(read_table(spark, data_dir, "topic_messages"))


def heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's highest-volume producers without counting every key."""
    return frequent_keys(read_table(spark, data_dir, "topic_messages"))


def server_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag servers whose clock skew or delivery delay puts readings in the wrong windows."""
    return delivery_delays(read_repartitioned(spark, data_dir, "topic_messages"))


def drift_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streaming data loss per candidate drift tolerance, to weigh against alert latency."""
    return sweep_drifts(read_repartitioned(spark, data_dir, "topic_messages"))
