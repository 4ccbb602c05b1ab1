"""Sessionize messages to track when each server starts and stops reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, count, session_window, unix_micros
from pyspark.sql.streaming import StreamingQuery

from rackpulse.functions.logic import case_by_value
from rackpulse.functions.times import as_timestamp
from rackpulse.model import TOPIC_NAMES, TOPICS
from rackpulse.operators.messages import MESSAGE_ID_COLUMNS, decode_readings
from rackpulse.sources.message_log import MessageLog
from rackpulse.sources.outputs import read_if_present
from rackpulse.streaming.event_time import (
    DEFAULT_TOLERANCE,
    Tolerance,
    distinct_after_watermark,
    filter_within_drift,
    with_event_time,
)
from rackpulse.streaming.replay import replay_table
from rackpulse.streaming.runner import (
    DRAIN,
    Pace,
    start_append_stream,
    stateful_session,
)

_SESSIONS_SCHEMA = (
    "server_id string, first_seen timestamp_ntz, last_seen timestamp_ntz, messages bigint, "
    "topics_seen int"
)


def start_sessions(
    spark: SparkSession,
    log: MessageLog,
    output: str,
    pace: Pace = DRAIN,
    silence_seconds: int = 90,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> StreamingQuery:
    """Append each completed session to ``<output>/sessions``.

    A session ends when the server sends nothing on any topic for more than ``silence_seconds``.
    """
    messages = log.stream_to_end(stateful_session(spark), TOPICS)
    readings = with_event_time(
        filter_within_drift(decode_readings(messages), tolerance), tolerance
    )
    topic_bit = case_by_value(
        "topic", {name: 1 << bit for bit, name in enumerate(TOPIC_NAMES)}
    )
    sessions = (
        distinct_after_watermark(
            readings.select(*MESSAGE_ID_COLUMNS, "server_id", "event_time")
        )
        .groupBy(
            "server_id", session_window("event_time", f"{silence_seconds} seconds")
        )
        .agg(
            as_timestamp(unix_micros(F.min("event_time"))).alias("first_seen"),
            as_timestamp(unix_micros(F.max("event_time"))).alias("last_seen"),
            count("*").alias("messages"),
            bit_count(bit_or(topic_bit)).alias("topics_seen"),
        )
        .drop("session_window")
    )
    return start_append_stream(sessions, output, "sessions", pace)


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read the sessions that :func:`start_sessions` has written so far."""
    return read_if_present(spark, f"{output}/sessions", _SESSIONS_SCHEMA)


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, batch_messages: int | None = None
) -> DataFrame:
    """Return each server's reporting sessions, split on gaps of more than 90 seconds."""
    replay = replay_table(spark, data_dir, TOPICS, batch_messages)
    replay.finish(start_sessions(replay.spark, replay.log, replay.output))
    return read_sessions(spark, replay.output)
