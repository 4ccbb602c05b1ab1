"""Windowed disk metrics with allowed lateness; late messages are counted and sent to a side output.

Lateness is measured against each server's latest event time. Spark's watermark is global to the
stream and advances only between batches, so using it would make the result depend on other servers'
clocks and on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, when
from pyspark.sql.streaming import StreamingQuery

from rackpulse.functions.logic import is_true
from rackpulse.functions.times import MILLISECOND, SECOND, as_timestamp, floor_to
from rackpulse.model import DISK
from rackpulse.operators.messages import MESSAGE_ID_COLUMNS, decode_readings
from rackpulse.operators.skew import fold_preceding
from rackpulse.operators.windows import peak, sliding_windows, total
from rackpulse.session import cached, run_concurrently
from rackpulse.sources.message_log import MessageLog
from rackpulse.sources.outputs import read_if_present
from rackpulse.sources.versioned import VersionedTable
from rackpulse.streaming.event_time import (
    DEFAULT_TOLERANCE,
    Tolerance,
    distinct_after_watermark,
)
from rackpulse.streaming.replay import replay_table
from rackpulse.streaming.runner import (
    DRAIN,
    Pace,
    append_batch,
    start_foreach_batch,
    stateful_session,
)

_CLOCKS_SCHEMA = "server_id string, broker_us bigint, event_us bigint"
_LATE_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, server_id string, "
    "event_time timestamp_ntz, disk_io double"
)
_WINDOWS_SCHEMA = (
    "server_id string, start_us bigint, on_time_messages bigint, late_messages bigint, "
    "max_disk_io double"
)

# Small enough to split a hot server's rows even when a batch spans only a few seconds.
_BLOCK_US = 100 * MILLISECOND


def _flag_late_messages(batch_with_state: DataFrame, lateness_us: int) -> DataFrame:
    """Return the messages with a ``late`` flag, dropping the state rows from earlier batches."""
    with_running_max = fold_preceding(
        batch_with_state,
        keys=["server_id"],
        order="broker_us",
        block=floor_to("broker_us", _BLOCK_US),
        folds={"newest_us": (F.max, "event_us")},
    )
    is_late = is_true(col("event_us") < col("newest_us") - lateness_us)
    return with_running_max.dropna(subset="msg_offset").withColumn("late", is_late)


def _aggregate_server_clocks(batch_with_state: DataFrame) -> DataFrame:
    """Return each server's latest broker time and event time, as state for the next batch."""
    max_times = (F.max(name).alias(name) for name in ("broker_us", "event_us"))
    return batch_with_state.groupBy("server_id").agg(*max_times)


def _window_counts(messages: DataFrame) -> DataFrame:
    is_late = col("late")
    measures = {
        "on_time_messages": total((~is_late).cast("long")),
        "late_messages": total(is_late.cast("long")),
        "max_disk_io": peak(when(~is_late, col("disk_io"))),
    }
    return sliding_windows(messages, measures)


def start_late_data(
    spark: SparkSession,
    log: MessageLog,
    output: str,
    pace: Pace = DRAIN,
    lateness_seconds: int = 60,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> StreamingQuery:
    """Append late messages to ``<output>/late`` and each batch's counts to ``<output>/windows``.

    A message is late if its event time is more than ``lateness_seconds`` behind the latest one the
    broker had already received from that server. Windows are never finalized, because any of them
    can still receive a late message.
    """
    clocks_table = VersionedTable(f"{output}/clocks", _CLOCKS_SCHEMA)

    def write_outputs(batch_with_state: DataFrame, batch_no: int) -> None:
        with cached(
            _flag_late_messages(batch_with_state, lateness_seconds * SECOND)
        ) as flagged:
            append_batch(_window_counts(flagged), f"{output}/windows", batch_no)
            late_messages = flagged.filter("late").select(
                *MESSAGE_ID_COLUMNS,
                "server_id",
                as_timestamp("event_us").alias("event_time"),
                "disk_io",
            )
            writes = (
                lambda: append_batch(late_messages, f"{output}/late", batch_no),
                lambda: clocks_table.replace(
                    _aggregate_server_clocks(batch_with_state), batch_no
                ),
            )
            run_concurrently(batch_with_state.sparkSession, writes)

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        with cached(batch):
            if batch.count():
                previous_state = clocks_table.read(batch.sparkSession, before=batch_no)
                write_outputs(
                    batch.unionByName(previous_state, allowMissingColumns=True),
                    batch_no,
                )

    # Messages are emitted once the broker-time watermark passes them, so batches arrive in order.
    messages = log.stream_to_end(stateful_session(spark), [DISK])
    readings = (
        decode_readings(messages, [DISK], DISK.metrics, absent_is_zero=True)
        .select(*MESSAGE_ID_COLUMNS, "server_id", "event_us", "broker_us", "disk_io")
        .withColumn("arrival", timestamp_micros("broker_us"))
        .withWatermark("arrival", f"{tolerance.disorder_seconds + 1} seconds")
    )
    return start_foreach_batch(
        distinct_after_watermark(readings).drop("arrival"), output, process_batch, pace
    )


def read_late_messages(spark: SparkSession, output: str) -> DataFrame:
    """Read the late messages that :func:`start_late_data` has written so far."""
    return read_if_present(spark, f"{output}/late", _LATE_SCHEMA)


def read_windows(spark: SparkSession, output: str) -> DataFrame:
    """Return each window's message counts and maximum on-time disk I/O across all batches."""
    return (
        read_if_present(spark, f"{output}/windows", _WINDOWS_SCHEMA)
        .groupBy("server_id", as_timestamp("start_us").alias("window_start"))
        .agg(
            F.sum("on_time_messages").alias("on_time_messages"),
            F.sum("late_messages").alias("late_messages"),
            F.max("max_disk_io").alias("max_disk_io"),
        )
    )


def stream_late_data(
    spark: SparkSession, data_dir: str, batch_messages: int | None = None
) -> DataFrame:
    """Replay the disk topic and return its windows with separate on-time and late counts."""
    replay = replay_table(spark, data_dir, [DISK], batch_messages)
    replay.finish(start_late_data(replay.spark, replay.log, replay.output))
    return read_windows(spark, replay.output)
