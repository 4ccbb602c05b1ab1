"""Report messages whose match on the other topic does not arrive in time.

A stream-stream outer join would produce a Cartesian product of each sample's resends. Instead, the
last few minutes of messages are kept as state between batches, and candidate matches are
aggregated into the broker-time intervals they cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from rackpulse.functions.logic import all_of
from rackpulse.functions.times import SECOND, as_timestamp, floor_to
from rackpulse.model import CPU_MEM, Topic
from rackpulse.operators.messages import MESSAGE_ID_COLUMNS, decode_readings
from rackpulse.session import cached, run_concurrently
from rackpulse.sources.message_log import MessageLog
from rackpulse.sources.outputs import read_if_present
from rackpulse.sources.versioned import VersionedTable
from rackpulse.streaming.event_time import DEFAULT_TOLERANCE, Tolerance
from rackpulse.streaming.replay import replay_table
from rackpulse.streaming.runner import DRAIN, Pace, append_batch, start_foreach_batch

_MESSAGE_COLUMNS = (*MESSAGE_ID_COLUMNS, "server_id", "event_us", "broker_us")
_IDENTITY_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, server_id string"
)
_RECENT_SCHEMA = (
    f"{_IDENTITY_SCHEMA}, event_us bigint, broker_us bigint, judged boolean"
)
_UNPAIRED_SCHEMA = f"{_IDENTITY_SCHEMA}, event_time timestamp_ntz"


def find_unpaired_messages(
    expired: DataFrame, candidates: DataFrame, wait_us: int
) -> DataFrame:
    """Return the expired messages that have no match on the other topic within ``wait_us``.

    Candidates are grouped into broker-time buckets of width ``wait_us``. Each group covers one
    contiguous interval that extends into both adjacent buckets, so a message is compared with at
    most three intervals from the other topic.
    """
    bucket_us = floor_to("broker_us", wait_us).alias("stretch_us")
    nearby_buckets = array(*(col("stretch_us") + step * wait_us for step in (-1, 0, 1)))
    intervals = (
        candidates.groupBy("topic", "server_id", "event_us", bucket_us)
        .agg(
            (F.min("broker_us") - wait_us).alias("from_us"),
            (F.max("broker_us") + wait_us).alias("to_us"),
        )
        .withColumn("stretch_us", explode(nearby_buckets))
    )
    keys_match = all_of(
        col(f"due.{name}") == col(f"span.{name}")
        for name in ("server_id", "event_us", "stretch_us")
    )
    join_condition = (
        keys_match
        & (col("due.topic") != col("span.topic"))
        & col("broker_us").between(col("from_us"), col("to_us"))
    )
    return (
        expired.select("*", bucket_us)
        .alias("due")
        .join(intervals.alias("span"), join_condition, "left_anti")
    )


def start_unpaired(
    spark: SparkSession,
    log: MessageLog,
    output: str,
    pace: Pace = DRAIN,
    topics: tuple[Topic, Topic] = CPU_MEM.topics,
    wait_seconds: int = 60,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> StreamingQuery:
    """Append each unpaired message to ``<output>/unpaired`` once its match window has expired."""
    state_table = VersionedTable(f"{output}/recent", _RECENT_SCHEMA)
    wait_us = wait_seconds * SECOND

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        session = batch.sparkSession
        batch_with_state = (
            state_table.read(session, before=batch_no)
            .unionByName(batch.withColumn("judged", lit(False)))
            .groupBy(*_MESSAGE_COLUMNS)
            .agg(bool_or("judged").alias("judged"))
        )
        with cached(batch_with_state):
            max_broker_us = batch_with_state.agg(F.max("broker_us")).first()[0]
            if max_broker_us is None:
                return
            expiry_cutoff_us = (
                max_broker_us - tolerance.disorder_seconds * SECOND - wait_us
            )
            is_expired = col("broker_us") < expiry_cutoff_us
            newly_expired = batch_with_state.filter(is_expired & ~col("judged"))
            unpaired = find_unpaired_messages(
                newly_expired, batch_with_state, wait_us
            ).select(
                *MESSAGE_ID_COLUMNS,
                "server_id",
                as_timestamp("event_us").alias("event_time"),
            )
            next_state = batch_with_state.filter(
                col("broker_us") >= expiry_cutoff_us - wait_us
            )
            writes = (
                lambda: append_batch(unpaired, f"{output}/unpaired", batch_no),
                lambda: state_table.replace(
                    next_state.withColumn("judged", is_expired), batch_no
                ),
            )
            run_concurrently(session, writes)

    messages = decode_readings(log.stream_to_end(spark, topics), topics).select(
        *_MESSAGE_COLUMNS
    )
    return start_foreach_batch(messages, output, process_batch, pace)


def read_unpaired(spark: SparkSession, output: str) -> DataFrame:
    """Read the unpaired messages that :func:`start_unpaired` has written so far."""
    return read_if_present(spark, f"{output}/unpaired", _UNPAIRED_SCHEMA)


def stream_unpaired_messages(
    spark: SparkSession, data_dir: str, batch_messages: int | None = None
) -> DataFrame:
    """Return the CPU and memory messages with no match on the other topic within a minute."""
    replay = replay_table(spark, data_dir, CPU_MEM.topics, batch_messages)
    replay.finish(start_unpaired(replay.spark, replay.log, replay.output))
    return read_unpaired(spark, replay.output)
