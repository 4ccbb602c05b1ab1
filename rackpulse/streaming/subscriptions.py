"""Deliver messages to consumer groups from their committed, earliest or latest offsets.

A positions table holds the next offset to read per group, topic and partition. A group subscribes
to every topic it has a row for; partitions without a row are read from the earliest offset. As
with any consumer, delivery assumes that each partition's messages arrive in offset order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rackpulse.functions.logic import is_true
from rackpulse.functions.times import as_timestamp, epoch_us
from rackpulse.model import TOPIC_NAMES
from rackpulse.operators.commits import (
    GROUP_PARTITION_KEYS,
    PARTITION_KEYS,
    latest_committed_offset,
)
from rackpulse.operators.joins import join_summary
from rackpulse.operators.messages import MESSAGE_ID_COLUMNS
from rackpulse.session import cached
from rackpulse.sources.message_log import MessageLog
from rackpulse.sources.outputs import empty_dataframe, read_if_present
from rackpulse.sources.tables import MESSAGE_SCHEMA, read_table
from rackpulse.sources.versioned import VersionedTable
from rackpulse.sources.workspace import materialize
from rackpulse.streaming.replay import OFFSET_ORDER, Replay
from rackpulse.streaming.runner import DRAIN, Pace, append_batch, start_foreach_batch

_PARTITION_SCHEMA = "group_id string, topic string, partition_id bigint"
_POSITIONS_SCHEMA = f"{_PARTITION_SCHEMA}, next_offset bigint, from_commit boolean"
_DELIVERED_SCHEMA = (
    f"{_PARTITION_SCHEMA}, msg_offset bigint, payload string, from_commit boolean"
)


def _at_or_before(time_column: str, cutoff: datetime) -> Column:
    return col(time_column) <= as_timestamp(lit(epoch_us(cutoff)))


def _log_end_offset_at(as_of: datetime | None) -> Column:
    if as_of is None:
        return F.max("msg_offset") + 1
    return F.max(when(_at_or_before("broker_time", as_of), col("msg_offset"))) + 1


def committed_positions(
    commits: DataFrame,
    messages: DataFrame,
    stopped_at: datetime,
    restarted_at: datetime | None = None,
) -> DataFrame:
    """Return each group's resume positions: its last commit, else the log end offset at restart.

    By default groups restart after all ``messages``, which then only needs to contain the last
    offset of each partition.
    """
    committed_offsets = (
        commits.filter(_at_or_before("commit_time", stopped_at))
        .groupBy(*GROUP_PARTITION_KEYS)
        .agg(latest_committed_offset().alias("committed"))
    )
    end_offsets = messages.groupBy(*PARTITION_KEYS).agg(
        _log_end_offset_at(restarted_at).alias("log_end")
    )
    return (
        committed_offsets.select("group_id", "topic")
        .distinct()
        .join(end_offsets, "topic")
        .join(committed_offsets, list(GROUP_PARTITION_KEYS), "full")
        .select(
            *GROUP_PARTITION_KEYS,
            coalesce("committed", "log_end").alias("next_offset"),
            col("committed").isNotNull().alias("from_commit"),
        )
    )


def initial_positions(
    messages: DataFrame,
    group_id: str,
    topic_names: Sequence[str],
    start: Literal["earliest", "latest"],
    subscribed_at: datetime | None = None,
) -> DataFrame:
    """Return a new group's positions: the earliest offsets, or the log end offsets at subscription.

    By default the group subscribes after all ``messages``.
    """
    earliest_offset = F.min("msg_offset")
    start_offset = {
        "earliest": earliest_offset,
        "latest": coalesce(_log_end_offset_at(subscribed_at), earliest_offset),
    }[start]
    # A row with a null partition subscribes the group to a topic even if it has no messages yet.
    topics = messages.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(topic_names))).alias("topic")
    )
    return (
        messages.filter(col("topic").isin(*topic_names))
        .groupBy(*PARTITION_KEYS)
        .agg(start_offset.alias("next_offset"))
        .unionByName(topics, allowMissingColumns=True)
        .withColumns({"group_id": lit(group_id), "from_commit": lit(False)})
    )


def initial_positions_from_log(
    spark: SparkSession,
    log: MessageLog,
    group_id: str,
    topic_names: Sequence[str],
    start: Literal["earliest", "latest"],
    subscribed_at: datetime | None = None,
) -> DataFrame:
    """Return :func:`initial_positions` for a live log, scanning it only to resolve a timestamp."""
    if start == "earliest":
        messages = empty_dataframe(spark, MESSAGE_SCHEMA)
    elif subscribed_at is None:
        messages = log.last_offsets(spark, topic_names)
    else:
        messages = log.snapshot(spark, topic_names)
    return initial_positions(messages, group_id, topic_names, start, subscribed_at)


def positions_table(output: str) -> VersionedTable:
    """Return the positions table: version 0 is the initial state and n + 1 follows batch n."""
    return VersionedTable(f"{output}/positions", _POSITIONS_SCHEMA)


def _filter_pending_messages(batch: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each group's deduplicated messages at or after its position.

    Positions are read from files, so Spark knows their size and broadcasts them if small enough.
    """
    return (
        batch.join(positions.select("group_id", "topic").distinct(), "topic")
        .join(positions, list(GROUP_PARTITION_KEYS), "left")
        .filter(~is_true(col("msg_offset") < col("next_offset")))
        .select("group_id", *MESSAGE_ID_COLUMNS, "payload", "from_commit")
        .fillna({"from_commit": False})
        .distinct()
    )


def _max_positions(positions: DataFrame) -> DataFrame:
    return positions.groupBy(*GROUP_PARTITION_KEYS, "from_commit").agg(
        F.max("next_offset").alias("next_offset")
    )


def start_delivery(
    spark: SparkSession,
    log: MessageLog,
    output: str,
    start: DataFrame,
    pace: Pace = DRAIN,
    receive: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Append each group's pending messages to ``<output>/delivered``, then update its positions.

    The ``start`` positions are used only if the output folder has none stored. If ``receive`` is
    given, it is called with each batch's messages and number instead of appending them. It must be
    idempotent, because the last batch may be reprocessed.
    """
    positions = positions_table(output)
    if not positions.versions(spark):
        positions.replace(start, 0)

    def deliver_batch(batch: DataFrame, batch_no: int) -> None:
        with cached(
            _filter_pending_messages(
                batch, positions.read(batch.sparkSession, batch_no + 1)
            )
        ) as pending:
            if receive:
                receive(pending, batch_no)
            else:
                append_batch(pending, f"{output}/delivered", batch_no)
            next_offset = (col("msg_offset") + 1).alias("next_offset")
            position_updates = pending.select(
                *GROUP_PARTITION_KEYS, next_offset, "from_commit"
            )
            positions.upsert(position_updates, batch_no + 1, _max_positions)

    return start_foreach_batch(
        log.stream(spark).select(*MESSAGE_ID_COLUMNS, "payload"),
        output,
        deliver_batch,
        pace,
    )


def read_delivered(spark: SparkSession, output: str) -> DataFrame:
    """Read the messages that :func:`start_delivery` has delivered so far."""
    return read_if_present(spark, f"{output}/delivered", _DELIVERED_SCHEMA)


def _replay_pending_messages(
    messages: DataFrame, start: DataFrame, batch_messages: int | None
) -> DataFrame:
    """Replay stored messages from the ``start`` positions, without copying those no group needs."""
    min_offset = F.min(struct("next_offset"))["next_offset"].alias("next_offset")
    joined = join_summary(
        messages, start.groupBy(*PARTITION_KEYS).agg(min_offset), PARTITION_KEYS
    )
    pending = joined.filter(~is_true(col("msg_offset") < col("next_offset"))).drop(
        "next_offset"
    )
    replay = Replay(pending, OFFSET_ORDER, batch_messages)
    replay.finish(start_delivery(replay.spark, replay.log, replay.output, start))
    return read_delivered(messages.sparkSession, replay.output)


def resume_from_commits(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = datetime(2025, 3, 13, 0, 20),
    downtime: timedelta = timedelta(minutes=10),
    batch_messages: int | None = None,
) -> DataFrame:
    """Return the messages each consumer group receives when it resumes after downtime."""
    messages = read_table(spark, data_dir, "topic_messages")
    commits = read_table(spark, data_dir, "offset_commits")
    start = materialize(
        committed_positions(commits, messages, stopped_at, stopped_at + downtime)
    )
    return _replay_pending_messages(messages, start, batch_messages)


def subscribe_from_latest(
    spark: SparkSession,
    data_dir: str,
    subscribed_at: datetime = datetime(2025, 3, 12, 23, 0),
    start: Literal["earliest", "latest"] = "latest",
    batch_messages: int | None = None,
) -> DataFrame:
    """Return a new consumer's start offset and skipped and delivered counts per partition."""
    messages = read_table(spark, data_dir, "topic_messages")
    positions = materialize(
        initial_positions(messages, "subscriber", TOPIC_NAMES, start, subscribed_at)
    )
    total_counts = messages.groupBy(*PARTITION_KEYS).agg(
        count_distinct("msg_offset").alias("messages")
    )
    delivered_counts = (
        _replay_pending_messages(messages, positions, batch_messages)
        .groupBy(*PARTITION_KEYS)
        .count()
    )
    num_delivered = coalesce("count", lit(0))
    return (
        positions.join(total_counts, list(PARTITION_KEYS))
        .join(delivered_counts, list(PARTITION_KEYS), "left")
        .select(
            *PARTITION_KEYS,
            col("next_offset").alias("start_offset"),
            (col("messages") - num_delivered).alias("skipped"),
            num_delivered.alias("delivered"),
        )
    )
