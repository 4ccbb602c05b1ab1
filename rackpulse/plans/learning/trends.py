"""Per-server load trends: exponential smoothing, change point detection and extrapolation.

Smoothing and change point detection process each server's series sequentially. Spark first
aggregates the readings to slot or minute means, which bounds the number of points per day.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    regr_slope,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from rackpulse.functions.numbers import is_finite
from rackpulse.functions.times import HOUR, as_timestamp, epoch_us
from rackpulse.model import CPU, DEFAULT_DAY, METRIC_THRESHOLDS, MEM
from rackpulse.operators.series import map_series
from rackpulse.operators.windows import slot_means
from rackpulse.sources.tables import read_readings, read_samples

# Floating-point tolerances, so that summation order cannot affect an alert or a split point.
_ALERT_MARGIN = 1e-9
_GAIN_MARGIN = 1e-6


def smooth(
    readings: DataFrame,
    metric: str,
    threshold: float,
    alpha: float = 0.2,
    slot_seconds: int = 10,
) -> DataFrame:
    """Return each slot's mean and its exponential moving average with smoothing factor ``alpha``."""

    def compute_ewma(means: np.ndarray) -> np.ndarray:
        return pd.Series(means).ewm(alpha=alpha, adjust=False).mean().to_numpy()

    slots = slot_means(readings, metric, slot_seconds)
    return map_series(slots, "slot_mean", compute_ewma, "smoothed").select(
        "server_id",
        as_timestamp("start_us").alias("slot_start"),
        "slot_mean",
        "smoothed",
        (col("smoothed") - threshold > _ALERT_MARGIN).alias("alerting"),
    )


def assign_segments(points: np.ndarray, min_gain: float, min_points: int) -> np.ndarray:
    """Return each point's segment number, using binary segmentation with a least-squares cost."""
    is_segment_start = np.zeros(len(points))
    pending = [(0, len(points))]
    while pending:
        start, end = pending.pop()
        size = end - start
        left_sizes = np.arange(min_points, size - min_points + 1)
        left_sums = np.cumsum(points[start:end] - points[start:end].mean())[
            left_sizes - 1
        ]
        gains = left_sums**2 * size / (left_sizes * (size - left_sizes))
        if len(gains) and gains.max() > min_gain:
            split_index = (
                start + left_sizes[np.argmax(gains >= gains.max() - _GAIN_MARGIN)]
            )
            is_segment_start[split_index] = 1
            pending += [(start, split_index), (split_index, end)]
    return np.cumsum(is_segment_start)


def find_steady_segments(
    readings: DataFrame, metric: str, min_gain: float = 300, min_points: int = 3
) -> DataFrame:
    """Split each server's minute means where that reduces squared error by over ``min_gain``."""
    minute_means = slot_means(readings, metric, slot_seconds=60)
    segmented = map_series(
        minute_means,
        "slot_mean",
        lambda means: assign_segments(means, min_gain, min_points),
        "segment",
    )
    return (
        segmented.groupBy("server_id", "segment")
        .agg(
            as_timestamp(F.min("start_us")).alias("first_minute"),
            as_timestamp(F.max("start_us")).alias("last_minute"),
            count("*").alias("points"),
            avg("slot_mean").alias("mean_value"),
        )
        .drop("segment")
    )


def time_to_limit(
    readings: DataFrame,
    metric: str,
    limit: float,
    reference_day: date = DEFAULT_DAY,
    min_timestamps: int = 30,
    min_slope: float = 0.01,
) -> DataFrame:
    """Fit a least-squares trend per server and, if it is rising, estimate the hours to ``limit``.

    Time is measured from ``reference_day``, which should be near the readings to preserve precision.
    """
    value = col(metric).cast("double")
    hours = (col("event_us") - epoch_us(reference_day)) / HOUR
    is_constant = F.min(value) == F.max(value)
    fitted_slope = when(is_constant, 0.0).otherwise(regr_slope(value, hours))
    slope = col("slope_per_hour")
    current = col("fitted_now")
    hours_to_limit = when(current >= limit, 0.0).when(
        slope > min_slope, (limit - current) / slope
    )
    # The theta sketch is exact up to its capacity and avoids shuffling all distinct timestamps.
    timestamp_sketch = theta_sketch_agg(
        "event_us", max(4, min_timestamps.bit_length() + 1)
    )
    return (
        readings.where(is_finite(metric))
        .groupBy("server_id")
        .agg(
            count("*").alias("readings"),
            fitted_slope.alias("slope_per_hour"),
            (avg(value) + fitted_slope * (F.max(hours) - avg(hours))).alias(
                "fitted_now"
            ),
            theta_sketch_estimate(timestamp_sketch).alias("times"),
        )
        .where(col("times") >= min_timestamps)
        .withColumn("hours_to_limit", hours_to_limit)
        .drop("times")
    )


def smoothed_cpu_load(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Smooth CPU load exponentially so that alerts fire on sustained load, not brief spikes."""
    return smooth(
        read_readings(spark, data_dir, CPU, day),
        "cpu_pct",
        METRIC_THRESHOLDS["cpu_pct"],
    )


def load_change_points(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Split each server's CPU history into steady segments to locate sustained level shifts."""
    segments = find_steady_segments(read_samples(spark, data_dir, day), "cpu_pct")
    return segments.withColumnRenamed("mean_value", "mean_cpu")


def memory_saturation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each server's memory trend and forecast when a slow leak will reach the memory limit."""
    return time_to_limit(
        read_readings(spark, data_dir, MEM), "mem_pct", METRIC_THRESHOLDS["mem_pct"]
    )
