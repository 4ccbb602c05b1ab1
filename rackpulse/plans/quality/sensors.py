"""Sensor fault detection: reporting gaps and stuck metrics.

Both checks compare consecutive readings. To limit skew, they partition by server and minute and
then merge across minutes, so no single task sorts all of a high-volume server's readings.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from rackpulse.functions.numbers import finite
from rackpulse.functions.times import MINUTE, SECOND, as_timestamp, floor_to
from rackpulse.model import DEFAULT_DAY, METRICS
from rackpulse.operators.quantiles import LOWER_MEDIAN, histogram_percentiles
from rackpulse.operators.skew import fold_preceding
from rackpulse.operators.windows import assign_run_numbers
from rackpulse.sources.tables import read_samples
from rackpulse.sources.workspace import materialize


def find_gaps(
    readings: DataFrame, min_seconds: int = 30, median_multiplier: float = 3
) -> DataFrame:
    """Find intervals between a server's readings that exceed absolute and relative thresholds.

    The relative threshold is ``median_multiplier`` times the lower median of the server's intervals.
    """
    timestamps = fold_preceding(
        readings.select("server_id", "event_us").distinct(),
        keys=["server_id"],
        order="event_us",
        block=floor_to("event_us", MINUTE),
        folds={"previous_us": (F.max, "event_us")},
    )
    # Only long intervals keep their start time; the rest are aggregated to counts per duration.
    duration_us = col("value")
    start_us = when(duration_us > min_seconds * SECOND, col("previous_us")).alias(
        "start_us"
    )
    intervals = materialize(
        timestamps.withColumn("value", col("event_us") - col("previous_us"))
        .dropna(subset="value")
        .groupBy("server_id", "value", start_us)
        .agg(count("*").alias("copies"))
    )
    median_intervals = histogram_percentiles(
        intervals, ["server_id"], {"usual_us": LOWER_MEDIAN}
    )
    return (
        intervals.dropna(subset="start_us")
        .join(median_intervals, "server_id")
        .filter(duration_us > median_multiplier * col("usual_us"))
        .select(
            "server_id",
            as_timestamp("start_us").alias("gap_start"),
            as_timestamp(col("start_us") + duration_us).alias("gap_end"),
            (duration_us / SECOND).alias("gap_seconds"),
            (col("usual_us") / SECOND).alias("usual_seconds"),
        )
    )


def _stuck_run_candidates(samples: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot metrics to points with the previous non-null (``before``) and next (``after``) value.

    Both lookups are limited to the same minute. Points that differ from both values are filtered
    out, which removes nearly all points of a healthy sensor.
    """
    minute_window = Window.partitionBy("server_id", "minute_us").orderBy("event_us")
    preceding_window = minute_window.rowsBetween(Window.unboundedPreceding, -1)

    def build_point(metric: str) -> Column:
        return struct(
            lit(metric).alias("metric"),
            col(metric).alias("value"),
            last(metric, ignorenulls=True).over(preceding_window).alias("before"),
            lead(metric).over(minute_window).alias("after"),
        )

    value = col("value")
    return (
        samples.groupBy("server_id", "event_us")
        .agg(*(F.max(finite(metric)).alias(metric) for metric in metrics))
        .withColumn("minute_us", floor_to("event_us", MINUTE))
        .withColumn("points", array(*map(build_point, metrics)))
        .select("server_id", "minute_us", "event_us", inline("points"))
        .filter(
            (value == coalesce("before", value)) | (value == coalesce("after", value))
        )
    )


def find_stuck_runs(
    samples: DataFrame,
    metrics: Sequence[str] = METRICS,
    min_points: int = 6,
    min_seconds: int = 30,
) -> DataFrame:
    """Find long runs in which a server's metric repeats exactly the same value.

    A point is the maximum finite value at a timestamp. Only runs at a minute boundary can extend
    into another minute, so short interior runs are dropped before merging across minutes.
    """
    series_keys = ["server_id", "metric"]
    is_long_run = (col("points") >= min_points) & (
        col("last_us") - col("first_us") >= min_seconds * SECOND
    )

    points = _stuck_run_candidates(samples, metrics)
    minute_window = Window.partitionBy(*series_keys, "minute_us").orderBy("event_us")
    partial_runs = (
        assign_run_numbers(
            points, minute_window, continues=col("before") == col("value")
        )
        .groupBy(*series_keys, "minute_us", "run_no", "value")
        .agg(
            F.min("event_us").alias("first_us"),
            F.max("event_us").alias("last_us"),
            count("*").alias("points"),
            bool_or(isnull("before")).alias("opens_minute"),
            bool_or(isnull("after")).alias("may_close_minute"),
        )
        .filter(col("opens_minute") | col("may_close_minute") | is_long_run)
    )

    series_window = Window.partitionBy(*series_keys).orderBy("first_us")
    continues_run = col("opens_minute") & (
        lag("value").over(series_window) == col("value")
    )
    return (
        assign_run_numbers(partial_runs, series_window, continues_run)
        .groupBy(*series_keys, "run_no", "value")
        .agg(
            F.min("first_us").alias("first_us"),
            F.max("last_us").alias("last_us"),
            F.sum("points").alias("points"),
        )
        .filter(is_long_run)
        .select(
            *series_keys,
            as_timestamp("first_us").alias("run_start"),
            as_timestamp("last_us").alias("run_end"),
            "points",
            col("value").alias("stuck_value"),
        )
    )


def reporting_gaps(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Find gaps in each server's readings relative to its median reporting interval."""
    return find_gaps(read_samples(spark, data_dir, day))


def stuck_metrics(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Find metrics that are stuck at the same value for 30 seconds or more."""
    return find_stuck_runs(read_samples(spark, data_dir, day))
