"""Cleaning of the landed tables: deduplication, pivoting to wide format and resampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    struct,
    when,
)

from rackpulse.functions.numbers import finite, is_finite
from rackpulse.functions.times import SECOND, as_timestamp, ceil_to, grid_between
from rackpulse.model import DEFAULT_DAY, MEM, NET, Topic
from rackpulse.operators.readings import union_all
from rackpulse.operators.windows import server_window_spec
from rackpulse.sources.tables import read_all_readings, read_readings


def deduplicate_readings(readings: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return one row per server and timestamp, with a ``copies`` count and ``conflicting`` flag.

    On conflict the greatest row is kept intact, so the result does not depend on row order.
    """
    values = struct(*metrics)
    return (
        readings.groupBy("server_id", "event_us")
        .agg(
            F.max(values).alias("kept"),
            count("*").alias("copies"),
            (F.min(values) != F.max(values)).alias("conflicting"),
        )
        .select(
            "server_id",
            as_timestamp("event_us").alias("event_time"),
            "kept.*",
            "copies",
            "conflicting",
        )
    )


def pivot_readings(readings: Mapping[Topic, DataFrame]) -> DataFrame:
    """Merge all topics into one row per server and timestamp, with each metric's finite maximum.

    A single aggregation over the unioned tables replaces a chain of full outer joins.
    """
    unioned = union_all(
        df.withColumn("topic_bit", lit(1 << bit))
        for bit, df in enumerate(readings.values())
    )
    metrics = [metric for topic in readings for metric in topic.metrics]
    return (
        unioned.groupBy("server_id", "event_us")
        .agg(
            *(F.max(finite(metric)).alias(metric) for metric in metrics),
            bit_count(bit_or("topic_bit")).alias("topics_present"),
        )
        .withColumn("event_time", as_timestamp("event_us"))
        .select("server_id", "event_time", *metrics, "topics_present")
    )


def resample(
    readings: DataFrame, metric: str, step_seconds: int = 5, max_age_seconds: int = 30
) -> DataFrame:
    """Forward-fill finite values onto a regular grid between each server's first and last reading.

    Values older than ``max_age_seconds`` become null. Only the last reading at or before each grid
    time is needed, so the others are dropped before the rows are partitioned by server.
    """
    step_us = step_seconds * SECOND
    until_us = coalesce(
        lead("start_us").over(server_window_spec()) - 1, col("event_us")
    )
    grid_times = grid_between(col("start_us"), col("until_us"), step_us)
    is_fresh = col("grid_us") - col("event_us") <= max_age_seconds * SECOND
    return (
        readings.filter(is_finite(metric))
        .groupBy("server_id", ceil_to("event_us", step_us).alias("start_us"))
        .agg(F.max(struct("event_us", metric)).alias("latest"))
        .select("server_id", "start_us", "latest.*")
        .withColumn("until_us", until_us)
        .withColumn("grid_us", explode(grid_times))
        .select(
            "server_id",
            as_timestamp("grid_us").alias("grid_time"),
            as_timestamp("event_us").alias("source_time"),
            when(is_fresh, col(metric)).alias(metric),
        )
    )


def dedup_readings(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Deduplicate the network readings and flag duplicates with conflicting values."""
    return deduplicate_readings(read_readings(spark, data_dir, NET, day), NET.metrics)


def rebuild_wide_metrics(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Merge the four landed tables into one wide table, keeping samples missing from some topics."""
    return pivot_readings(read_all_readings(spark, data_dir, day))


def resample_readings(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Resample memory usage to a five-second grid, forward-filling for up to 30 seconds."""
    return resample(read_readings(spark, data_dir, MEM, day), "mem_pct")
