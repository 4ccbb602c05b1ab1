"""Per-batch tracking of consumer progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from rackpulse.model import TOPIC_NAMES, TOPICS
from rackpulse.sources.message_log import MessageLog
from rackpulse.sources.outputs import read_if_present
from rackpulse.streaming.replay import ANY_ORDER, replay_table
from rackpulse.streaming.runner import DRAIN, Pace, append_batch, start_foreach_batch

_PROGRESS_SCHEMA = (
    "topic string, partition_id bigint, rows_read bigint, first_offset bigint, next_offset bigint, "
    "newest_broker_time timestamp_ntz, batch bigint"
)


def start_progress(
    spark: SparkSession, log: MessageLog, output: str, pace: Pace = DRAIN
) -> StreamingQuery:
    """Append each batch's row count and offsets per topic partition to ``<output>/progress``.

    ``log`` sets the batch size and ``pace`` sets the trigger interval.
    """

    def record_progress(batch: DataFrame, batch_no: int) -> None:
        progress = batch.groupBy("topic", "partition_id").agg(
            count("*").alias("rows_read"),
            F.min("msg_offset").alias("first_offset"),
            (F.max("msg_offset") + 1).alias("next_offset"),
            F.max("broker_time").alias("newest_broker_time"),
        )
        append_batch(progress, f"{output}/progress", batch_no)

    message_metadata = log.stream(spark, TOPIC_NAMES).drop("msg_key", "payload")
    return start_foreach_batch(message_metadata, output, record_progress, pace)


def read_progress(spark: SparkSession, output: str) -> DataFrame:
    """Return the progress per topic partition, aggregated across all recorded batches."""
    return (
        read_if_present(spark, f"{output}/progress", _PROGRESS_SCHEMA)
        .groupBy("topic", "partition_id")
        .agg(
            F.sum("rows_read").alias("rows_read"),
            F.max("next_offset").alias("next_offset"),
            F.max("newest_broker_time").alias("newest_broker_time"),
            count("batch").alias("batches"),
            F.max("rows_read").alias("largest_batch"),
        )
    )


def stream_progress(
    spark: SparkSession, data_dir: str, batch_messages: int | None = None
) -> DataFrame:
    """Replay all four topics and return the consumer's row and batch counts per partition."""
    replay = replay_table(spark, data_dir, TOPICS, batch_messages, ANY_ORDER)
    replay.finish(start_progress(replay.spark, replay.log, replay.output))
    return read_progress(spark, replay.output)
