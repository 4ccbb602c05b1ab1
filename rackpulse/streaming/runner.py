"""Helpers for starting, triggering and stopping streaming queries.

Each streaming job owns one output folder containing its tables and checkpoint, so they are
retained, moved and deleted together. Restarting the job on the same folder resumes it.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rackpulse.session import derive_session

log = logging.getLogger(__name__)

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# State grows with the number of servers, so store it off-heap in RocksDB and disable row count
# tracking, which costs an extra lookup per write. Merge session windows locally before the shuffle
# so that one server's messages are not all sent to a single task.
_STATEFUL_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger at a fixed interval if ``follow`` is set, else process available data and stop."""

    follow: bool = False
    interval_seconds: float = 5

    def trigger(self) -> dict[str, object]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        if self.follow:
            return {
                "processingTime": f"{round(self.interval_seconds * 1000)} milliseconds"
            }
        return {"availableNow": True}


DRAIN = Pace()


def stateful_session(spark: SparkSession) -> SparkSession:
    """Derive a session with stateful streaming defaults, preserving the caller's settings."""
    missing_defaults = {
        name: value
        for name, value in _STATEFUL_DEFAULTS.items()
        if spark.conf.get(name, None) is None
    }
    return derive_session(spark, missing_defaults)


def _start(writer: DataStreamWriter, checkpoint: str, pace: Pace) -> StreamingQuery:
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**pace.trigger())
        .start()
    )


def start_append_stream(
    rows: DataFrame, output: str, table: str, pace: Pace
) -> StreamingQuery:
    """Append a stream's rows exactly once to a Parquet table in the output folder."""
    writer = rows.writeStream.format("parquet").option("path", f"{output}/{table}")
    return _start(writer, f"{output}/_checkpoint", pace)


def start_foreach_batch(
    rows: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    pace: Pace,
    checkpoint: str = "_checkpoint",
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its number.

    A batch is committed only after the callback returns, so it is reprocessed after a crash.
    """
    writer = rows.writeStream.outputMode(mode).foreachBatch(process_batch)
    return _start(writer, f"{output}/{checkpoint}", pace)


def append_batch(
    rows: DataFrame,
    table: str,
    batch_no: int,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Append a batch to a table idempotently by overwriting that batch's partition."""
    rows.write.save(f"{table}/batch={batch_no}", file_format, "overwrite", **options)


def _warn_of_dropped_rows(query: StreamingQuery, after_batch: int) -> int:
    """Log how many rows the watermark dropped in batches after ``after_batch``.

    Return the ID of the last non-empty batch checked, or ``after_batch`` if there is none.
    """
    batches = [batch for batch in query.recentProgress if batch.batchId > after_batch]
    state_operators = (op for batch in batches for op in batch.stateOperators)
    if num_dropped := sum(op.numRowsDroppedByWatermark for op in state_operators):
        log.warning(
            "Dropped %d rows that came further out of order than tolerated", num_dropped
        )
    return max(
        (batch.batchId for batch in batches if batch.numInputRows), default=after_batch
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, or on an interrupt, stop them all."""
    last_checked_batches = [-1] * len(queries)
    try:
        for poll_count in itertools.count(1):
            terminated = [query.awaitTermination(1) for query in queries]
            if all(terminated) or poll_count % 60 == 0:
                last_checked_batches = list(
                    map(_warn_of_dropped_rows, queries, last_checked_batches)
                )
            if all(terminated):
                return
    finally:
        for query in queries:
            query.stop()
