"""Minute, ten-minute and hourly rollups. Coarser grains are built from the minute aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from rackpulse.functions.times import MINUTE, SECOND, as_timestamp, floor_to
from rackpulse.model import DEFAULT_DAY
from rackpulse.operators.readings import aggregate_by_slot, add_fleet_rows
from rackpulse.sources.outputs import write_and_read_parquet
from rackpulse.sources.tables import read_samples
from rackpulse.sources.workspace import unique_folder_path

GRAINS = (60, 600, 3600)

# 2^14 registers give a standard error below 1% in at most 16 KiB per minute.
_SKETCH_BITS = 14


def _explode_grains(minute_df: DataFrame, grains: Sequence[int]) -> DataFrame:
    """Replicate each minute's rows per grain, adding ``grain_seconds`` and ``period_start``."""
    if any(grain <= 0 or grain % 60 for grain in grains):
        raise ValueError(f"Grains must be whole minutes, in seconds: {grains}")
    period_us = floor_to("slot_us", col("grain_seconds").cast("long") * SECOND)
    exploded_df = minute_df.withColumn("grain_seconds", explode(lit(list(grains))))
    return exploded_df.withColumn("period_start", as_timestamp(period_us))


def roll_up(samples: DataFrame, grains: Sequence[int] = GRAINS) -> DataFrame:
    """Compute each metric's count, min, max and mean by period, per server and fleet-wide."""
    return (
        add_fleet_rows(
            _explode_grains(aggregate_by_slot(samples, slot_seconds=60), grains)
        )
        .groupBy("grain_seconds", "period_start", "metric", "server_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            (F.sum("total") / F.sum("readings")).alias("mean_value"),
        )
    )


def build_minute_sketches(samples: DataFrame) -> DataFrame:
    """Return the reading count and a HyperLogLog sketch of server IDs for each minute."""
    return samples.groupBy(floor_to("event_us", MINUTE).alias("slot_us")).agg(
        count("*").alias("readings"),
        hll_sketch_agg("server_id", _SKETCH_BITS).alias("servers"),
    )


def estimate_active_servers(
    sketches: DataFrame, grains: Sequence[int] = GRAINS
) -> DataFrame:
    """Count readings and estimate distinct servers per period using only the minute sketches."""
    return (
        _explode_grains(sketches, grains)
        .groupBy("grain_seconds", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(hll_union_agg("servers")).alias("active_servers"),
        )
    )


def metric_rollups(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    output: str | None = None,
) -> DataFrame:
    """Write the rollups of all metrics as a table partitioned by grain, and return it."""
    rollups = roll_up(read_samples(spark, data_dir, day))
    return write_and_read_parquet(
        rollups,
        output or unique_folder_path(spark, "rollups"),
        partition_by=["grain_seconds"],
    )


def approx_active_servers(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    output: str | None = None,
) -> DataFrame:
    """Write per-minute sketches and use them to estimate the active server count per period."""
    sketches = build_minute_sketches(read_samples(spark, data_dir, day))
    return estimate_active_servers(
        write_and_read_parquet(
            sketches, output or unique_folder_path(spark, "server-sketches")
        )
    )
