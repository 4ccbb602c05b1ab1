"""Sliding-window statistics aligned to the clock, or to a server's or the fleet's first reading."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rackpulse.functions.numbers import finite
from rackpulse.functions.times import SECOND, as_timestamp
from rackpulse.model import (
    CPU_MEM,
    DEFAULT_DAY,
    DISK,
    METRICS,
    STANDARD_WINDOW,
    AlertSpec,
    WindowShape,
)
from rackpulse.operators.pairing import (
    alert_measures,
    pair_count,
    pair_readings,
    union_sides,
)
from rackpulse.operators.windows import (
    Anchor,
    minimum,
    mean,
    peak,
    rank_windows,
    row_count,
    sliding_windows,
    trim_warmup,
)
from rackpulse.sources.tables import read_alert_inputs, read_readings, read_samples


def window_stats(
    samples: DataFrame,
    metrics: Sequence[str] = METRICS,
    window_spec: WindowShape = STANDARD_WINDOW,
) -> DataFrame:
    """Return reading count and each metric's mean and max per server and clock-aligned window."""
    measures = {"readings": row_count()}
    for metric in metrics:
        value = finite(metric)
        measures |= {f"avg_{metric}": mean(value), f"max_{metric}": peak(value)}
    return sliding_windows(samples, measures, window_spec).select(
        "server_id",
        as_timestamp("start_us").alias("window_start"),
        as_timestamp(col("start_us") + window_spec.seconds * SECOND).alias(
            "window_end"
        ),
        *measures,
    )


def windows_from_first_reading(
    readings: DataFrame, metric: str, window_spec: WindowShape = STANDARD_WINDOW
) -> DataFrame:
    """Return windows aligned to each server's first reading, truncated to the second.

    Windows are numbered from 1 by slide, so gaps in the data leave gaps in the numbering.
    """
    measures = {"readings": row_count(), f"max_{metric}": peak(finite(metric))}
    windows = sliding_windows(
        readings,
        {**measures, "first_us": minimum(col("event_us"))},
        window_spec,
        Anchor.FIRST_READING_OF_SERVER,
    )
    slide_index = (col("start_us") - col("since_us")) / (
        window_spec.slide_seconds * SECOND
    )
    return trim_warmup(windows).select(
        "server_id",
        as_timestamp("start_us").alias("window_start"),
        (slide_index.cast("long") + 1).alias("window_no"),
        *measures,
    )


def windows_after_warmup(
    first_df: DataFrame, second_df: DataFrame, spec: AlertSpec
) -> DataFrame:
    """Aggregate finite values over an alert's windows, from each server's first paired reading."""
    pairs = pair_readings(
        union_sides(first_df, second_df, spec).withColumn("value", finite("value"))
    )
    measures = {"pairs": pair_count(), **alert_measures(spec)}
    all_measures = {**measures, "first_us": minimum(col("event_us"))}
    windows = sliding_windows(pairs, all_measures, spec.window, Anchor.FIRST_READING)
    return trim_warmup(rank_windows(windows)).select(
        "server_id",
        as_timestamp("start_us").alias("window_start"),
        col("window_rank").cast("long"),
        *measures,
    )


def sliding_window_stats(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Compute mean and max of all five metrics per server over clock-aligned sliding windows."""
    return window_stats(read_samples(spark, data_dir, day))


def server_aligned_windows(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Compute peak disk I/O over windows aligned to each server's first reading."""
    return windows_from_first_reading(
        read_readings(spark, data_dir, DISK, day), "disk_io"
    )


def trim_warmup_windows(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return CPU and memory windows, excluding partial warm-up windows, with no maximum rank."""
    return windows_after_warmup(
        *read_alert_inputs(spark, data_dir, CPU_MEM, day), CPU_MEM
    )
