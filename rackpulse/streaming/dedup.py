"""Streaming deduplication of samples repeated by producer retries or consumer redelivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from rackpulse.functions.times import as_timestamp
from rackpulse.model import TOPIC_NAMES, TOPICS
from rackpulse.operators.messages import MESSAGE_ID_COLUMNS, decode_readings
from rackpulse.sources.message_log import MessageLog
from rackpulse.sources.outputs import read_if_present
from rackpulse.streaming.event_time import (
    DEFAULT_TOLERANCE,
    Tolerance,
    filter_within_drift,
    with_event_time,
)
from rackpulse.streaming.replay import replay_table
from rackpulse.streaming.runner import (
    DRAIN,
    Pace,
    append_batch,
    start_foreach_batch,
    stateful_session,
)

_SAMPLES_SCHEMA = (
    "topic string, server_id string, event_time timestamp_ntz, partition_id bigint, "
    "msg_offset bigint, payload string"
)


def start_dedup(
    spark: SparkSession,
    log: MessageLog,
    output: str,
    pace: Pace = DRAIN,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> StreamingQuery:
    """Append the first message per topic, server and event time to ``<output>/samples``.

    A sample is emitted in the micro-batch it arrives in. Its state is evicted once any duplicate
    would be dropped by the drift filter anyway. Unlike ``dropDuplicates``, an aggregation combines
    duplicates before the shuffle. A sample is new if its first and last batch timestamps match.
    """
    readings = decode_readings(log.stream(stateful_session(spark), TOPIC_NAMES)).select(
        *MESSAGE_ID_COLUMNS, "server_id", "event_us", "broker_us", "payload"
    )
    message_cols = ("partition_id", "msg_offset", "payload")
    dedup_state = (
        with_event_time(filter_within_drift(readings, tolerance), tolerance)
        .withColumn("batch_time", current_timestamp())
        .groupBy("topic", "server_id", "event_time")
        .agg(
            F.min(struct("batch_time", "broker_us", *message_cols)).alias("first"),
            F.max("batch_time").alias("last_time"),
        )
    )

    def write_new_samples(updates: DataFrame, batch_id: int) -> None:
        event_time = as_timestamp(unix_micros("event_time")).alias("event_time")
        new_rows = updates.filter(col("first.batch_time") == col("last_time"))
        samples = new_rows.select(
            "topic", "server_id", event_time, *(f"first.{c}" for c in message_cols)
        )
        append_batch(samples, f"{output}/samples", batch_id)

    return start_foreach_batch(
        dedup_state, output, write_new_samples, pace, mode="update"
    )


def read_distinct_samples(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated samples written so far by :func:`start_dedup`."""
    return read_if_present(spark, f"{output}/samples", _SAMPLES_SCHEMA)


def stream_dedup_readings(
    spark: SparkSession, data_dir: str, batch_messages: int | None = None
) -> DataFrame:
    """Replay stored messages and return them deduplicated by topic, server and event time."""
    replay = replay_table(spark, data_dir, TOPICS, batch_messages)
    replay.finish(start_dedup(replay.spark, replay.log, replay.output))
    return read_distinct_samples(spark, replay.output)
