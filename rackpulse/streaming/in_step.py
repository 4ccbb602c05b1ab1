"""Align unevenly consumed partitions by broker time.

Spark keeps one global watermark per stream, which the fastest partition advances. A relay is
therefore placed upstream of each event-time job. While any partition has a backlog, the relay
forwards messages up to the slowest such partition's broker time and buffers the rest. The
end-of-stream marker is held until every partition has been fully consumed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from rackpulse.functions.logic import is_true
from rackpulse.functions.times import SECOND, as_micros
from rackpulse.model import Topic
from rackpulse.operators.commits import PARTITION_KEYS
from rackpulse.session import cached, run_concurrently
from rackpulse.sources.message_log import END_TOPIC, FolderLog, MessageLog
from rackpulse.sources.outputs import read_if_present
from rackpulse.sources.tables import MESSAGE_SCHEMA
from rackpulse.sources.versioned import VersionedTable
from rackpulse.sources.workspace import materialize
from rackpulse.streaming.event_time import DEFAULT_TOLERANCE, Tolerance
from rackpulse.streaming.runner import (
    DRAIN,
    Pace,
    append_batch,
    await_all,
    start_foreach_batch,
)

# Read progress per partition. Every row also stores the broker time forwarded so far (passed_us).
_PROGRESS_SCHEMA = "topic string, partition_id bigint, msg_offset bigint, broker_us bigint, passed_us bigint"
_MIN_TIME_US = -(2**62)


class _Relay:
    def __init__(
        self,
        spark: SparkSession,
        log: MessageLog,
        topic_names: Sequence[str],
        output: str,
        tolerance: Tolerance,
    ) -> None:
        self.ordered = FolderLog(f"{output}/relay/log")
        self._spark = spark
        self._log = log
        self._names = topic_names
        self._output = output
        self._disorder_us = tolerance.disorder_seconds * SECOND
        self._waiting = VersionedTable(f"{output}/relay/waiting", MESSAGE_SCHEMA)
        self._progress = VersionedTable(f"{output}/relay/progress", _PROGRESS_SCHEMA)
        self._ends = self._current_ends()

    def _current_ends(self) -> DataFrame:
        partitions = self._log.snapshot(self._spark, self._names).groupBy(
            *PARTITION_KEYS
        )
        return materialize(partitions.agg(F.max("msg_offset").alias("last_offset")))

    def _slowest_us(self, progress: DataFrame) -> int | None:
        """Return the minimum broker time reached by lagging partitions, or None if none lag."""
        offsets = progress.join(self._ends, list(PARTITION_KEYS), "right")
        lagging = offsets.filter(~is_true(col("msg_offset") >= col("last_offset")))
        return lagging.agg(F.min(coalesce("broker_us", lit(_MIN_TIME_US)))).first()[0]

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        broker_us = as_micros("broker_time")
        is_end = col("topic") == END_TOPIC
        progress = (
            batch.select(*PARTITION_KEYS, "msg_offset", broker_us.alias("broker_us"))
            .unionByName(self._progress.read(spark, batch_id), allowMissingColumns=True)
            .groupBy(*PARTITION_KEYS)
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("msg_offset", "broker_us", "passed_us")
                )
            )
        )
        with cached(batch), cached(progress):
            prev_cutoff_us, latest_us, is_closed = progress.agg(
                coalesce(F.max("passed_us"), lit(_MIN_TIME_US)),
                coalesce(F.max(when(~is_end, col("broker_us"))), lit(_MIN_TIME_US)),
                bool_or(is_end),
            ).first()
            slowest_us = self._slowest_us(progress)
            if is_closed and slowest_us is None:
                self._ends = self._current_ends()
                slowest_us = self._slowest_us(progress)
            cutoff_us = max(
                prev_cutoff_us, latest_us if slowest_us is None else slowest_us
            )

            is_late = broker_us < prev_cutoff_us - self._disorder_us
            pending = batch.filter(~is_end & ~is_late).union(
                self._waiting.read(spark, batch_id)
            )
            ready = pending.filter(broker_us <= cutoff_us).repartitionByRange(
                "broker_time"
            )
            updated_progress = progress.withColumn(
                "passed_us", lit(cutoff_us).cast("long")
            )
            writes = (
                lambda: append_batch(
                    batch.filter(is_late), f"{self._output}/missed", batch_id
                ),
                lambda: self.ordered.append(ready, f"batch-{batch_id}"),
                lambda: self._waiting.replace(
                    pending.filter(broker_us > cutoff_us), batch_id
                ),
                lambda: self._progress.replace(updated_progress, batch_id),
            )
            run_concurrently(spark, writes)
        if is_closed and slowest_us is None:
            self.ordered.close(spark)


def start_in_step(
    start_job: Callable[..., StreamingQuery],
    topics: Sequence[Topic],
    spark: SparkSession,
    log: MessageLog,
    output: str,
    pace: Pace = DRAIN,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> list[StreamingQuery]:
    """Start a relay for the topics and a downstream event-time job, and return both queries.

    The job produces the same result as on sorted input, however unevenly the initial backlog is
    consumed. Later messages that exceed the out-of-order tolerance go to ``<output>/missed``.
    """
    topic_names = [topic.name for topic in topics]
    relay = _Relay(spark, log, topic_names, output, tolerance)
    messages = log.stream(spark, [*topic_names, END_TOPIC])
    relay_query = start_foreach_batch(messages, f"{output}/relay", relay.handle, pace)
    if not pace.follow:
        await_all(relay_query)
    return [
        relay_query,
        start_job(spark, relay.ordered, output, pace, tolerance=tolerance),
    ]


def read_missed_messages(spark: SparkSession, output: str) -> DataFrame:
    """Read the messages that arrived too late for the job started by :func:`start_in_step`."""
    return read_if_present(spark, f"{output}/missed", MESSAGE_SCHEMA)
