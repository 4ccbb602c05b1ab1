"""The message log, backed by either a Kafka cluster or a directory of Parquet files.

Both backends return rows of ``topic``, ``partition_id``, ``msg_offset``, ``broker_time``,
``msg_key`` and ``payload``, so every job runs unchanged on either.
"""

from __future__ import annotations

import json
import math
import re
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    unix_micros,
    when,
)

from rackpulse.functions.times import as_timestamp, utc_now
from rackpulse.model import METRICS, Topic
from rackpulse.operators.commits import PARTITION_KEYS
from rackpulse.operators.messages import encode_messages
from rackpulse.session import derive_session
from rackpulse.sources import files
from rackpulse.sources.outputs import read_if_present
from rackpulse.sources.tables import MESSAGE_SCHEMA
from rackpulse.sources.workspace import unique_folder_path

# A sentinel record on this topic marks the end of the stream.
END_TOPIC = "rackpulse-end"
_END_TIME = "TIMESTAMP_NTZ '9000-01-01 00:00:00'"
_END_PAYLOAD = json.dumps(
    {"ts": "00:00:00", "server_id": END_TOPIC, **dict.fromkeys(METRICS)}
)

# monotonically_increasing_id() stores the row index in this many low bits, below the partition ID.
_ROW_ID_BITS = 33

# Fewer messages than this do not justify the overhead of a separate file and task.
_MIN_FILE_MESSAGES = 24_000

# Aggregate pushdown lets Spark read a column's maximum from Parquet footers without scanning rows.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def _task_number(part_file: str) -> int:
    return int(part_file.rpartition("/")[2].split("-")[1])


def resolve_publication_name(name: str | None) -> str:
    """Return ``name`` after validating it for use in a path, or generate one if none is given."""
    if name and not re.fullmatch(r"[\w-]+", name):
        raise ValueError(f"A name may hold letters, digits, '_' and '-' only: {name!r}")
    return name or uuid.uuid4().hex


def end_record(spark: SparkSession) -> DataFrame:
    """Build the end-of-stream sentinel record that closes a log."""
    return spark.range(1, numPartitions=1).select(
        lit(END_TOPIC).alias("topic"),
        col("id").alias("partition_id"),
        col("id").alias("msg_offset"),
        expr(_END_TIME).alias("broker_time"),
        lit(END_TOPIC).alias("msg_key"),
        lit(_END_PAYLOAD).alias("payload"),
    )


class MessageLog(ABC):
    """Interface for publishing samples and reading messages."""

    @abstractmethod
    def publish(self, samples: DataFrame, name: str | None = None) -> None:
        """Publish each wide sample as one message per topic, blocking until all are written."""

    @abstractmethod
    def close(self, spark: SparkSession) -> None:
        """Signal the end of the input so that streams emit their final windows."""

    @abstractmethod
    def snapshot(
        self, spark: SparkSession, topic_names: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the current messages in the given topics (default: all) as a batch DataFrame."""

    @abstractmethod
    def stream(
        self, spark: SparkSession, topic_names: Sequence[str] | None = None
    ) -> DataFrame:
        """Stream messages from the given topics (default: all) in bounded micro-batches."""

    def last_offsets(
        self, spark: SparkSession, topic_names: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the highest ``msg_offset`` in each partition of the given topics (default: all)."""
        partitions = self.snapshot(spark, topic_names).groupBy(*PARTITION_KEYS)
        return partitions.agg(F.max("msg_offset").alias("msg_offset"))

    def stream_to_end(self, spark: SparkSession, topics: Sequence[Topic]) -> DataFrame:
        """Like :meth:`stream`, but include the end-of-stream sentinel as a far-future reading.

        The sentinel advances the watermark past every real window. Its own window never closes, so
        it never appears in the output.
        """
        messages = self.stream(spark, [*(topic.name for topic in topics), END_TOPIC])
        is_sentinel = col("topic") == END_TOPIC
        return messages.withColumns(
            {
                "topic": when(is_sentinel, topics[0].name).otherwise(col("topic")),
                "broker_time": when(is_sentinel, expr(_END_TIME)).otherwise(
                    col("broker_time")
                ),
            }
        )


@dataclass(frozen=True)
class FolderLog(MessageLog):
    """A log backed by a Parquet directory, read oldest first, up to ``batch_files`` files per batch.

    If ``batch_bytes`` is set, batches are limited by size instead but contain at least one file.
    Only one process may write at a time. Files hold at most ``file_messages`` (0 means no limit).
    Files from external writers need Parquet column statistics, which determine the next offset.
    """

    path: str
    batch_files: int = 1000
    file_messages: int = 0
    batch_bytes: int | None = None

    @classmethod
    def in_batches(cls, path: str, batch_messages: int, cores: int) -> FolderLog:
        """Create a log whose appended records stream in batches of at most ``batch_messages``."""
        if batch_messages < 1:
            raise ValueError("A batch must hold at least one message")
        batch_files = min(cores, math.ceil(batch_messages / _MIN_FILE_MESSAGES))
        return cls(path, batch_files, batch_messages // batch_files)

    def append(self, records: DataFrame, name: str | None = None) -> None:
        """Append records that already have offsets; they are delivered in partition order.

        Appends are idempotent per ``name``: reusing a name only completes the earlier append, so an
        interrupted job can be safely rerun. A closed log rejects new appends.
        """
        spark = records.sparkSession
        name = resolve_publication_name(name)
        staging_dir = f"{self.path}/_appends/{name}"
        if not files.exists(spark, f"{staging_dir}/_SUCCESS"):
            if name != END_TOPIC and files.exists(
                spark, f"{self.path}/_appends/{END_TOPIC}"
            ):
                raise ValueError(f"The log {self.path} is closed")
            options = {
                "maxRecordsPerFile": self.file_messages,
                **files.SUCCESS_MARKER_OPTIONS,
            }
            records.write.options(**options).parquet(staging_dir, "overwrite")
        # Spark's file source orders files by modification time.
        mtime_ms = 0
        for part_file in sorted(
            files.find(spark, staging_dir, "part-*"), key=_task_number
        ):
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
            files.move(
                spark,
                part_file,
                f"{self.path}/{part_file.rpartition('/')[2]}",
                mtime_ms,
            )

    def highest_offset(self, spark: SparkSession) -> DataFrame:
        """Return one row with the highest offset across partitions, reading only Parquet footers."""
        records = read_if_present(
            derive_session(spark, _AGGREGATE_PUSHDOWN_SETTINGS),
            self.path,
            MESSAGE_SCHEMA,
        )
        return records.agg(F.max("msg_offset").alias("msg_offset"))

    def publish(self, samples: DataFrame, name: str | None = None) -> None:
        """Publish samples without a shuffle: each task writes one partition of every topic."""
        max_offset = self.highest_offset(samples.sparkSession).first()[0]
        first_offset = 0 if max_offset is None else max_offset + 1
        samples_with_id = samples.withColumn("row_id", monotonically_increasing_id())
        records = encode_messages(samples_with_id, keep=["row_id"]).select(
            "topic",
            shiftright("row_id", _ROW_ID_BITS).alias("partition_id"),
            (col("row_id") % 2**_ROW_ID_BITS + first_offset).alias("msg_offset"),
            utc_now().alias("broker_time"),
            "msg_key",
            "payload",
        )
        self.append(records, name)

    def close(self, spark: SparkSession) -> None:
        self.append(end_record(spark), END_TOPIC)

    def snapshot(
        self, spark: SparkSession, topic_names: Sequence[str] | None = None
    ) -> DataFrame:
        return self._of(read_if_present(spark, self.path, MESSAGE_SCHEMA), topic_names)

    def stream(
        self, spark: SparkSession, topic_names: Sequence[str] | None = None
    ) -> DataFrame:
        files.make_folder(spark, self.path)
        if self.batch_bytes:
            reader = spark.readStream.option("maxBytesPerTrigger", self.batch_bytes)
        else:
            reader = spark.readStream.option("maxFilesPerTrigger", self.batch_files)
        return self._of(reader.schema(MESSAGE_SCHEMA).parquet(self.path), topic_names)

    @staticmethod
    def _of(records: DataFrame, topic_names: Sequence[str] | None) -> DataFrame:
        if topic_names is None:
            return records.filter(col("topic") != END_TOPIC)
        return records.filter(col("topic").isin(*topic_names))


@dataclass(frozen=True)
class KafkaLog(MessageLog):
    """A Kafka-backed log, read at most ``batch_messages`` per batch; needs Spark's Kafka connector.

    ``start`` applies only to streams without a checkpoint. ``client_options`` are Kafka client
    properties such as ``compression.type`` or ``acks``. Publishing has at-least-once semantics.
    """

    servers: str
    batch_messages: int = 1_000_000
    start: Literal["earliest", "latest"] = "earliest"
    client_options: Mapping[str, str] = field(default_factory=dict)

    def connection_options(self) -> dict[str, str]:
        """Return the connector options shared by readers and writers."""
        properties = {"bootstrap.servers": self.servers, **self.client_options}
        return {f"kafka.{name}": value for name, value in properties.items()}

    def read_options(
        self, topic_names: Sequence[str] | None, tasks: int
    ) -> dict[str, str]:
        """Return read options that split large partitions and allow topics that do not exist yet."""
        all_topics_pattern = f"(?!{END_TOPIC}$).*"
        pattern = (
            all_topics_pattern
            if topic_names is None
            else "|".join(map(re.escape, topic_names))
        )
        subscription = {"subscribePattern": pattern, "minPartitions": str(tasks)}
        return {**self.connection_options(), **subscription}

    def stream_options(
        self, topic_names: Sequence[str] | None, tasks: int
    ) -> dict[str, str]:
        """Return the options for streaming topics in bounded micro-batches."""
        return {
            **self.read_options(topic_names, tasks),
            "startingOffsets": self.start,
            "maxOffsetsPerTrigger": str(self.batch_messages),
        }

    def publish(self, samples: DataFrame, name: str | None = None) -> None:
        if not self.snapshot(samples.sparkSession, [END_TOPIC]).isEmpty():
            raise ValueError(f"The log at {self.servers} is closed")
        self._send(encode_messages(samples))

    def close(self, spark: SparkSession) -> None:
        self._send(end_record(spark))

    def snapshot(
        self, spark: SparkSession, topic_names: Sequence[str] | None = None
    ) -> DataFrame:
        options = self.read_options(topic_names, spark.sparkContext.defaultParallelism)
        return from_kafka_records(spark.read.load(format="kafka", **options))

    def stream(
        self, spark: SparkSession, topic_names: Sequence[str] | None = None
    ) -> DataFrame:
        options = self.stream_options(
            topic_names, spark.sparkContext.defaultParallelism
        )
        return from_kafka_records(spark.readStream.load(format="kafka", **options))

    def last_offsets(
        self, spark: SparkSession, topic_names: Sequence[str] | None = None
    ) -> DataFrame:
        """Get the last offsets without fetching messages by starting a stream at ``latest``."""
        return get_end_offsets(replace(self, start="latest").stream(spark, topic_names))

    def _send(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.save(
            format="kafka", **self.connection_options()
        )


def get_end_offsets(records: DataFrame) -> DataFrame:
    """Drain a Kafka stream and return the last ``msg_offset`` in each partition.

    Query progress reports the next offset to read, so an empty partition yields -1.
    """
    spark = records.sparkSession
    writer = records.writeStream.option(
        "checkpointLocation", unique_folder_path(spark, "offsets")
    )
    query = writer.format("noop").trigger(availableNow=True).start()
    query.awaitTermination()
    (source_progress,) = json.loads(query.lastProgress.json)["sources"]
    rows = [
        (topic, int(partition), next_offset - 1)
        for topic, partitions in (source_progress["endOffset"] or {}).items()
        for partition, next_offset in partitions.items()
    ]
    return spark.createDataFrame(
        rows, "topic string, partition_id bigint, msg_offset bigint"
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by the Kafka sink."""
    return messages.select(
        "topic", col("msg_key").alias("key"), col("payload").alias("value")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.select(
        "topic",
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        as_timestamp(unix_micros("timestamp")).alias("broker_time"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )
