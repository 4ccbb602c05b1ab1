"""Event-time watermarks that never drop messages within the configured tolerance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros

from rackpulse.functions.times import SECOND


@dataclass(frozen=True)
class Tolerance:
    """Limits on clock drift and out-of-order arrival. Smaller values reduce latency and state size.

    ``drift_seconds`` is the maximum absolute difference between event time and broker time.
    ``disorder_seconds`` is how far a message's broker time may lag the latest one already read.
    """

    drift_seconds: int = 600
    disorder_seconds: int = 60


DEFAULT_TOLERANCE = Tolerance()


def filter_within_drift(readings: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Keep readings whose event time is within the allowed drift of their broker time."""
    drift_us = F.abs(col("event_us") - col("broker_us"))
    return readings.filter(drift_us <= tolerance.drift_seconds * SECOND)


def with_event_time(readings: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Add a watermarked ``event_time`` column to readings from :func:`filter_within_drift`.

    A producer that is ahead by the maximum drift advances the watermark while another may be
    equally far behind, so the watermark delay must cover twice the drift.
    """
    delay_seconds = 2 * tolerance.drift_seconds + tolerance.disorder_seconds + 1
    timestamped = readings.withColumn("event_time", timestamp_micros("event_us"))
    return timestamped.withWatermark("event_time", f"{delay_seconds} seconds")


def distinct_after_watermark(df: DataFrame) -> DataFrame:
    """Deduplicate a watermarked stream, emitting each row once the watermark has passed it.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to the same task. An aggregation
    combines duplicates before the shuffle.
    """
    return df.groupBy(*df.columns).count().drop("count")
