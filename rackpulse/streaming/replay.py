"""Replay stored messages through a streaming job to backfill its tables or test new settings."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from rackpulse.model import Topic
from rackpulse.operators.messages import MESSAGE_ID_COLUMNS, filter_by_topics
from rackpulse.session import derive_session
from rackpulse.sources import files
from rackpulse.sources.message_log import FolderLog, end_record
from rackpulse.sources.tables import read_table
from rackpulse.sources.workspace import unique_folder_path
from rackpulse.streaming.runner import await_all

# Supported delivery orders for a replay.
BROKER_ORDER = ("broker_time",)
OFFSET_ORDER = MESSAGE_ID_COLUMNS
ANY_ORDER = ()

# The default batch size is capped both as a fraction of all messages and as a count per core.
_BATCH_SHARE = 0.4
BATCH_MESSAGES_PER_CORE = 2_000_000

# Range partition boundaries come from sampling, so leave headroom below the per-file message limit.
_RANGE_FILL = 0.85

# On a local filesystem the default checkpoint manager spawns several processes per file rename.
_LOCAL_FS_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


class Replay:
    """A temporary ``log`` of messages, a session sized for it, and an ``output`` folder for a job.

    The log delivers messages in ``order``, at most ``batch_messages`` per batch regardless of the
    source file layout. An ordered log requires a shuffle and includes an end-of-stream record.
    """

    def __init__(
        self,
        messages: DataFrame,
        order: Sequence[str] = BROKER_ORDER,
        batch_messages: int | None = None,
    ) -> None:
        spark = messages.sparkSession
        count = max(messages.count(), 1)
        cores = spark.sparkContext.defaultParallelism
        if batch_messages is None:
            batch_messages = min(
                math.ceil(_BATCH_SHARE * count), cores * BATCH_MESSAGES_PER_CORE
            )
        replay_dir = unique_folder_path(spark, "replay")
        self.log = FolderLog.in_batches(f"{replay_dir}/log", batch_messages, cores)
        self.output = f"{replay_dir}/output"
        if order:
            # The row ID tiebreaker lets a large group of equal sort keys span several partitions.
            num_partitions = math.ceil(count / (_RANGE_FILL * self.log.file_messages))
            with_end_record = messages.unionByName(end_record(spark))
            with_row_id = with_end_record.withColumn(
                "row_id", monotonically_increasing_id()
            )
            messages = with_row_id.repartitionByRange(
                num_partitions, *order, "row_id"
            ).drop("row_id")
        self.log.append(messages)

        settings = {
            # AQE does not resize stateful stages, so match the partition count to the batch size.
            "spark.sql.shuffle.partitions": str(self.log.batch_files),
            # One task per file: files of duplicate messages are small but just as costly to decode.
            "spark.sql.files.openCostInBytes": spark.conf.get(
                "spark.sql.files.maxPartitionBytes"
            ),
        }
        if files.is_local(spark, replay_dir):
            settings |= _LOCAL_FS_SETTINGS
        self.spark = derive_session(spark, settings)

    def finish(self, *queries: StreamingQuery) -> None:
        """Wait for the queries to terminate, then delete the temporary log."""
        await_all(*queries)
        files.remove(self.spark, self.log.path)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    topics: Sequence[Topic],
    batch_messages: int | None,
    order: Sequence[str] = BROKER_ORDER,
) -> Replay:
    """Create a replay of the given topics from the ``topic_messages`` table."""
    messages = filter_by_topics(read_table(spark, data_dir, "topic_messages"), topics)
    return Replay(messages, order, batch_messages)
