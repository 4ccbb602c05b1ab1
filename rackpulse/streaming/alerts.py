"""Streaming alerts and per-server alert state transitions, computed directly from the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from rackpulse.functions.times import SECOND, as_timestamp
from rackpulse.model import CPU_MEM, NET_DISK, AlertSpec
from rackpulse.operators.messages import decode_alert_sides
from rackpulse.operators.pairing import alert_measures, pair_readings
from rackpulse.operators.verdicts import alert_label, breach_flags, label_breaches
from rackpulse.operators.windows import server_window_spec
from rackpulse.session import cached
from rackpulse.sources.message_log import MessageLog
from rackpulse.sources.outputs import read_if_present
from rackpulse.sources.versioned import VersionedTable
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
    start_append_stream,
    start_foreach_batch,
    stateful_session,
)

NORMAL = "normal"
_STATES_SCHEMA = "server_id string, start_us bigint, state string"
_TRANSITIONS_SCHEMA = (
    "server_id string, window_start timestamp_ntz, old_state string, new_state string"
)


def closed_windows(
    messages: DataFrame, spec: AlertSpec, tolerance: Tolerance
) -> DataFrame:
    """Aggregate a stream into an alert's clock-aligned windows, each emitted once it is final.

    Readings are paired by aggregating on event time instead of using a stream-stream join. This
    keeps one state row of totals per timestamp regardless of duplicates, and allows partial
    aggregation before the shuffle. Values are first downcast to their landing table type.
    """
    first, second = (
        col("value").cast(topic.value_type).cast("double") for topic in spec.topics
    )
    readings = filter_within_drift(
        decode_alert_sides(messages, spec), tolerance
    ).withColumn("value", when(col("is_first"), first).otherwise(second))
    window = F.window(
        "event_time",
        f"{spec.window.seconds} seconds",
        f"{spec.window.slide_seconds} seconds",
    )
    measures = alert_measures(spec)
    return (
        pair_readings(with_event_time(readings, tolerance), "event_time")
        .groupBy("server_id", window)
        .agg(*(measure.in_one_step().alias(name) for name, measure in measures.items()))
        .select("server_id", unix_micros("window.start").alias("start_us"), *measures)
    )


def start_alerts(
    spark: SparkSession,
    log: MessageLog,
    output: str,
    pace: Pace = DRAIN,
    spec: AlertSpec = CPU_MEM,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> StreamingQuery:
    """Append every closed window, with its alert label, to ``<output>/alerts``."""
    messages = log.stream_to_end(stateful_session(spark), spec.topics)
    alerts = closed_windows(messages, spec, tolerance).select(
        "server_id",
        as_timestamp("start_us").alias("window_start"),
        as_timestamp(col("start_us") + spec.window.seconds * SECOND).alias(
            "window_end"
        ),
        spec.first.column,
        spec.second.column,
        alert_label(spec).alias("alert"),
    )
    return start_append_stream(alerts, output, "alerts", pace)


def read_alerts(
    spark: SparkSession, output: str, spec: AlertSpec = CPU_MEM
) -> DataFrame:
    """Read the windows written so far by :func:`start_alerts`."""
    schema = (
        "server_id string, window_start timestamp_ntz, window_end timestamp_ntz, "
        f"{spec.first.column} double, {spec.second.column} double, alert string"
    )
    return read_if_present(spark, f"{output}/alerts", schema)


def start_transitions(
    spark: SparkSession,
    log: MessageLog,
    output: str,
    pace: Pace = DRAIN,
    spec: AlertSpec = CPU_MEM,
    states: tuple[str, str, str] = ("both", "cpu", "memory"),
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> StreamingQuery:
    """Append each window in which a server's alert state changes to ``<output>/transitions``.

    ``states`` holds the labels for breaching both thresholds, only the first and only the second.
    """
    state_table = VersionedTable(f"{output}/states", _STATES_SCHEMA)

    def process_batch(windows: DataFrame, batch_id: int) -> None:
        session = windows.sparkSession
        prev_states = state_table.read(session, before=batch_id).withColumn(
            "is_new", lit(False)
        )
        history = prev_states.unionByName(
            windows.withColumn("is_new", lit(True))
        ).withColumns(
            {
                "old_state": lag("state", default=NORMAL).over(server_window_spec()),
                "is_last": lead("state").over(server_window_spec()).isNull(),
            }
        )
        with cached(history):
            transitions = history.filter(
                col("is_new") & (col("old_state") != col("state"))
            ).select(
                "server_id",
                as_timestamp("start_us").alias("window_start"),
                "old_state",
                col("state").alias("new_state"),
            )
            append_batch(transitions, f"{output}/transitions", batch_id)
            latest_states = history.filter("is_last").select(
                "server_id", "start_us", "state"
            )
            state_table.replace(latest_states, batch_id)

    messages = log.stream_to_end(stateful_session(spark), spec.topics)
    state = (
        label_breaches(*breach_flags(spec), *states).otherwise(NORMAL).alias("state")
    )
    window_states = closed_windows(messages, spec, tolerance).select(
        "server_id", "start_us", state
    )
    return start_foreach_batch(window_states, output, process_batch, pace)


def read_transitions(spark: SparkSession, output: str) -> DataFrame:
    """Read the state transitions written so far by :func:`start_transitions`."""
    return read_if_present(spark, f"{output}/transitions", _TRANSITIONS_SCHEMA)


def _replay_alerts(
    spark: SparkSession, data_dir: str, spec: AlertSpec, batch_messages: int | None
) -> DataFrame:
    replay = replay_table(spark, data_dir, spec.topics, batch_messages)
    replay.finish(start_alerts(replay.spark, replay.log, replay.output, spec=spec))
    return read_alerts(spark, replay.output, spec)


def stream_cpu_mem_alerts(
    spark: SparkSession, data_dir: str, batch_messages: int | None = None
) -> DataFrame:
    """Replay stored messages and return the streaming job's labelled CPU and memory windows."""
    return _replay_alerts(spark, data_dir, CPU_MEM, batch_messages)


def stream_net_disk_alerts(
    spark: SparkSession, data_dir: str, batch_messages: int | None = None
) -> DataFrame:
    """Replay stored messages and return the streaming job's labelled network and disk windows."""
    return _replay_alerts(spark, data_dir, NET_DISK, batch_messages)


def stream_alert_transitions(
    spark: SparkSession, data_dir: str, batch_messages: int | None = None
) -> DataFrame:
    """Return the windows in which a server's CPU and memory alert is raised, changes or clears."""
    replay = replay_table(spark, data_dir, CPU_MEM.topics, batch_messages)
    replay.finish(start_transitions(replay.spark, replay.log, replay.output))
    return read_transitions(spark, replay.output)
