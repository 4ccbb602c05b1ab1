"""Named consumer groups that ingest the same log concurrently into separate directories.

Each group fetches its unconsumed messages into a staging log (``inbox``) and ingests from there.
Staged files have a bounded size, which enforces the group's batch limit regardless of the source
log's file layout or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from itertools import chain
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, explode, lit
from pyspark.sql.streaming import StreamingQuery

from rackpulse.model import DISK, NET, TOPICS, Topic
from rackpulse.operators.commits import PARTITION_KEYS
from rackpulse.operators.joins import join_summary
from rackpulse.operators.messages import MESSAGE_ID_COLUMNS, filter_by_topics
from rackpulse.operators.readings import union_all
from rackpulse.session import run_concurrently
from rackpulse.sources.message_log import FolderLog, MessageLog
from rackpulse.sources.outputs import read_if_present
from rackpulse.sources.tables import read_table
from rackpulse.sources.workspace import materialize
from rackpulse.streaming.landing import read_landing, start_landing
from rackpulse.streaming.replay import BATCH_MESSAGES_PER_CORE, OFFSET_ORDER, Replay
from rackpulse.streaming.runner import DRAIN, Pace, await_all
from rackpulse.streaming.subscriptions import (
    initial_positions,
    initial_positions_from_log,
    start_delivery,
)

_MIN_BATCH_MESSAGES = 1_000
_MIN_BATCHES = 3


@dataclass(frozen=True)
class ConsumerGroup:
    """Consumer group settings: name, topics, zero-filling of missing metrics and max batch size.

    ``subscribed_at`` is the timestamp used to resolve "latest" offsets. It defaults to the time
    the group first starts.
    """

    name: str
    topics: tuple[Topic, ...]
    absent_is_zero: bool = False
    batch_messages: int = 1_000_000
    subscribed_at: datetime | None = None

    @property
    def topic_names(self) -> list[str]:
        """The names of the group's topics."""
        return [topic.name for topic in self.topics]

    def positions(
        self, messages: DataFrame, start: Literal["earliest", "latest"]
    ) -> DataFrame:
        """Return the group's starting offset for each partition of the stored messages."""
        return initial_positions(
            messages, self.name, self.topic_names, start, self.subscribed_at
        )


GROUPS = (
    ConsumerGroup("consumer1-group", TOPICS),
    ConsumerGroup("consumer2-net-group", (NET,), absent_is_zero=True),
    ConsumerGroup("consumer2-disk-group", (DISK,), absent_is_zero=True),
)

# The same groups, with their subscription times from the night the messages were recorded.
RECORDED_GROUPS = tuple(
    replace(group, subscribed_at=datetime(2025, 3, 12, 23, minute))
    for group, minute in zip(GROUPS, (0, 5, 5))
)


def start_consumer_groups(
    spark: SparkSession,
    log: MessageLog,
    output: str,
    pace: Pace = DRAIN,
    groups: Sequence[ConsumerGroup] = GROUPS,
    start: Literal["earliest", "latest"] = "latest",
) -> list[StreamingQuery]:
    """Ingest each group's topics into ``<output>/<group>/<topic>`` and return the queries.

    A group's directory also holds its offsets, commits and rejected messages. ``start`` applies
    only to a group without stored offsets. Redelivered messages are written only once.
    """

    def start_group(group: ConsumerGroup) -> list[StreamingQuery]:
        group_dir = f"{output}/{group.name}"
        num_cores = spark.sparkContext.defaultParallelism
        staging_log = FolderLog.in_batches(
            f"{group_dir}/inbox", group.batch_messages, num_cores
        )

        def stage_batch(messages: DataFrame, batch_id: int) -> None:
            staging_log.append(
                messages.orderBy(*MESSAGE_ID_COLUMNS), f"batch-{batch_id}"
            )

        offsets = initial_positions_from_log(
            spark, log, group.name, group.topic_names, start, group.subscribed_at
        )
        fetch_query = start_delivery(
            spark, log, f"{group_dir}/fetch", offsets, pace, stage_batch
        )
        if not pace.follow:
            await_all(fetch_query)
        landing_query = start_landing(
            spark,
            staging_log,
            group_dir,
            pace,
            group.topics,
            group.absent_is_zero,
            group_id=group.name,
        )
        return [fetch_query, landing_query]

    return list(
        chain(
            *run_concurrently(spark, (partial(start_group, group) for group in groups))
        )
    )


def summarise_landed(
    spark: SparkSession, output: str, group: ConsumerGroup
) -> DataFrame:
    """Summarise a group's output files by topic.

    Each row has the rejected and landed counts, the mean value and the group's largest batch size.
    """
    group_dir = f"{output}/{group.name}"
    topic_names = group.topic_names
    value = coalesce(*(topic.metrics[0] for topic in group.topics)).alias("value")
    landed = read_landing(spark, group_dir, group.topics).select("topic", value)
    rejected = read_if_present(spark, f"{group_dir}/rejected", "topic string")
    commits = read_if_present(
        spark, f"{group_dir}/commits", "messages bigint, batch bigint"
    )
    batch_sizes = commits.groupBy("batch").agg(F.sum("messages").alias("messages"))
    max_batch_size = batch_sizes.agg(
        coalesce(F.max("messages"), lit(0)).alias("largest")
    )
    dfs = (
        max_batch_size.withColumn("topic", explode(lit(topic_names))),
        landed.withColumn("is_landed", lit(True)),
        rejected.withColumn("is_landed", lit(False)),
    )
    return (
        union_all(dfs)
        .groupBy(lit(group.name).alias("group_id"), "topic")
        .agg(
            count_if(~col("is_landed")).alias("rejected"),
            count_if("is_landed").alias("landed"),
            avg("value").alias("mean_value"),
            F.max("largest").alias("largest_batch"),
        )
    )


def run_consumer_groups(
    spark: SparkSession,
    data_dir: str,
    groups: Sequence[ConsumerGroup] = RECORDED_GROUPS,
    start: Literal["earliest", "latest"] = "latest",
    batch_messages: int | None = None,
) -> DataFrame:
    """Replay the log and report skipped, rejected and landed counts per group and topic."""
    messages = filter_by_topics(read_table(spark, data_dir, "topic_messages"), TOPICS)
    offsets = union_all(group.positions(messages, start) for group in groups)
    is_skipped = col("msg_offset") < col("next_offset")
    counts = materialize(
        join_summary(
            messages.select(*MESSAGE_ID_COLUMNS).distinct(), offsets, PARTITION_KEYS
        )
        .groupBy("group_id", "topic")
        .agg(count_if(is_skipped).alias("skipped"), count_if(~is_skipped).alias("owed"))
    )
    backlog_by_group = dict(counts.groupBy("group_id").sum("owed").collect())
    max_batch_size = spark.sparkContext.defaultParallelism * BATCH_MESSAGES_PER_CORE

    def with_batch_limit(group: ConsumerGroup) -> ConsumerGroup:
        batch_size = max(
            _MIN_BATCH_MESSAGES, backlog_by_group.get(group.name, 0) // _MIN_BATCHES
        )
        return replace(
            group, batch_messages=batch_messages or min(batch_size, max_batch_size)
        )

    replay = Replay(messages, OFFSET_ORDER, max_batch_size)
    limited_groups = list(map(with_batch_limit, groups))
    replay.finish(
        *start_consumer_groups(
            replay.spark, replay.log, replay.output, DRAIN, limited_groups, start
        )
    )
    summary = union_all(
        summarise_landed(spark, replay.output, group) for group in groups
    )
    join_keys = ["group_id", "topic"]
    skipped = coalesce("skipped", lit(0)).alias("skipped")
    return summary.join(counts, join_keys, "left").select(
        *join_keys, skipped, *summary.columns[2:]
    )
