"""Summary reports: combined server health, the fleet alert timeline and top alerting servers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, lag, when

from rackpulse.functions.logic import is_true
from rackpulse.functions.numbers import sum_columns
from rackpulse.functions.times import SECOND, as_timestamp
from rackpulse.model import ALERTS, CPU_MEM, DEFAULT_DAY, NET_DISK, AlertSpec, Topic
from rackpulse.operators.pairing import alert_measures, pair_readings, union_sides
from rackpulse.operators.readings import union_all
from rackpulse.operators.skew import top_k_per_group
from rackpulse.operators.verdicts import breach_flags, evaluate_alert_windows
from rackpulse.operators.windows import server_window_spec, sliding_windows
from rackpulse.sources.tables import read_alert_inputs, read_all_readings


def server_health(
    readings: Mapping[Topic, DataFrame], specs: Sequence[AlertSpec] = ALERTS
) -> DataFrame:
    """Return per-metric breach flags and a breach count for each server and clock-aligned window.

    An alert's flags are null where it has no paired readings or cannot be evaluated. All alerts
    share a single window aggregation, which avoids joining their windows.
    """
    paired_dfs, measures, flags = [], {}, {}
    for spec in specs:
        prefix = f"{spec.name}_"
        combined_readings = union_sides(
            *(readings[topic] for topic in spec.topics), spec
        )
        paired_dfs.append(pair_readings(combined_readings, prefix=prefix))
        measures |= alert_measures(spec, prefix)
        for watch, is_breached in zip(spec.watches, breach_flags(spec, prefix)):
            flags[f"{watch.metric.partition('_')[0]}_high"] = is_breached
    return sliding_windows(union_all(paired_dfs), measures, specs[0].window).select(
        "server_id",
        as_timestamp("start_us").alias("window_start"),
        *(flag.alias(name) for name, flag in flags.items()),
        sum_columns(is_true(flag).cast("int") for flag in flags.values()).alias(
            "breaches"
        ),
    )


def alert_timeline(windows: DataFrame, spec: AlertSpec) -> DataFrame:
    """Count the evaluated, alerting and newly alerting servers in each window."""
    alert = col("alert")
    is_alerting = alert != ""
    prev_alert_us = lag(when(is_alerting, col("start_us"))).over(server_window_spec())
    was_alerting = is_true(
        prev_alert_us == col("start_us") - spec.window.slide_seconds * SECOND
    )
    return (
        windows.withColumn("is_new", is_alerting & ~was_alerting)
        .groupBy(as_timestamp("start_us").alias("window_start"))
        .agg(
            count("*").alias("servers"),
            count_if(alert == spec.both_label).alias("both_high"),
            count_if(alert == spec.first.label).alias("first_only"),
            count_if(alert == spec.second.label).alias("second_only"),
            count_if("is_new").alias("newly_alerting"),
            (count_if(is_alerting) / count("*")).alias("alert_share"),
        )
    )


def most_alerting(windows: DataFrame, top_k: int = 20) -> DataFrame:
    """Return the ``top_k`` servers by window count for each alert label."""
    total_windows = F.sum("alert_windows").over(Window.partitionBy("server_id"))
    counts = (
        windows.groupBy("server_id", "alert")
        .agg(count("*").alias("alert_windows"))
        .withColumn("alert_share", col("alert_windows") / total_windows)
        .filter(col("alert") != "")
    )
    ranking = top_k_per_group(
        counts, ["alert"], [desc("alert_windows"), asc("server_id")], top_k
    )
    return ranking.select("alert", "place", "server_id", "alert_windows", "alert_share")


def combined_server_health(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the breach flags of both alerts, with one row per server and window."""
    return server_health(read_all_readings(spark, data_dir, day))


def fleet_alert_timeline(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Count network and disk alerts per window to separate fleet-wide floods from isolated issues."""
    windows = evaluate_alert_windows(
        *read_alert_inputs(spark, data_dir, NET_DISK, day), NET_DISK
    )
    timeline = alert_timeline(windows, NET_DISK)
    return timeline.withColumnsRenamed(
        {"first_only": "net_only", "second_only": "disk_only"}
    )


def top_alerting_servers(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the top 20 servers by window count for each CPU and memory alert label."""
    return most_alerting(
        evaluate_alert_windows(
            *read_alert_inputs(spark, data_dir, CPU_MEM, day), CPU_MEM
        )
    )
