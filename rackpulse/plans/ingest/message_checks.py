"""Schema validation and event-time inference for individual broker messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rackpulse.functions.logic import is_true
from rackpulse.functions.times import (
    DAY,
    as_micros,
    as_timestamp,
    dated_instant_us,
    floor_to,
    is_time_of_day,
    nearest_instant_us,
)
from rackpulse.model import METRICS, TOPIC_NAMES, TOPICS
from rackpulse.operators.messages import (
    MESSAGE_ID_COLUMNS,
    all_topic_metrics_match,
    decode_messages,
    has_key,
    is_well_typed,
)
from rackpulse.sources.outputs import write_and_read_parquet
from rackpulse.sources.tables import read_repartitioned
from rackpulse.sources.workspace import unique_folder_path


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return distinct messages that violate their topic's schema, with the first ``reason``."""
    has_keys = (
        has_key("ts") & has_key("server_id") & all_topic_metrics_match(TOPICS, has_key)
    )
    reason = (
        when(~col("topic").isin(*TOPIC_NAMES), "unknown_topic")
        .when(~is_true(col("payload") != ""), "empty_payload")
        .when(~col("is_object"), "not_json_object")
        .when(~has_keys, "missing_key")
        .when(~is_true(col("server_id") != ""), "bad_server")
        .when(~is_true(is_time_of_day("ts")), "bad_ts")
        .when(~all_topic_metrics_match(TOPICS, is_well_typed), "bad_metric")
    )
    return (
        decode_messages(messages, METRICS)
        .select(*MESSAGE_ID_COLUMNS, reason.alias("reason"), "payload")
        .dropna(subset="reason")
        .distinct()
    )


def infer_event_times(messages: DataFrame) -> DataFrame:
    """Infer ``event_time`` and ``day_shift`` for each distinct message with a string ``ts``.

    A time of day gets the date that puts it closest to the broker timestamp; a full timestamp is
    used as is. ``day_shift`` is the number of days from the broker date to the event date.
    """
    nearest_us = nearest_instant_us("ts", col("broker_us"))
    event_us = when(is_time_of_day("ts"), nearest_us).otherwise(dated_instant_us("ts"))
    day_shift = (floor_to("event_us", DAY) - floor_to("broker_us", DAY)) / DAY
    return (
        decode_messages(messages)
        .dropna(subset="ts")
        .withColumn("broker_us", as_micros("broker_time"))
        .select(*MESSAGE_ID_COLUMNS, "broker_us", event_us.alias("event_us"))
        .distinct()
        .select(
            *MESSAGE_ID_COLUMNS,
            as_timestamp("event_us").alias("event_time"),
            day_shift.cast("int").alias("day_shift"),
        )
    )


def quarantine_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write invalid messages and their rejection reasons to a quarantine table, and return it."""
    invalid = find_invalid_messages(
        read_repartitioned(spark, data_dir, "topic_messages")
    )
    return write_and_read_parquet(
        invalid, output or unique_folder_path(spark, "quarantine")
    )


def date_message_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve time-of-day values in messages to full timestamps, handling midnight rollover."""
    return infer_event_times(read_repartitioned(spark, data_dir, "topic_messages"))
