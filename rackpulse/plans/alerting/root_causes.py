"""Rank the servers and metrics most likely to be the root cause of an alert storm.

A breach is a period in which one metric on one server keeps exceeding its threshold. A storm is a
period in which significantly more breaches start than usual, across multiple servers. Each breach
in a storm is scored on earliness, severity relative to its threshold, and rarity. The score ranks
candidates for an operator to investigate; it does not prove causation.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    exp,
    greatest,
    lag,
    least,
    lit,
    ln,
    when,
)

from rackpulse.functions.logic import case_by_value
from rackpulse.functions.numbers import sum_columns
from rackpulse.functions.times import DAY, SECOND, as_timestamp, floor_to
from rackpulse.model import DEFAULT_DAY, METRIC_THRESHOLDS
from rackpulse.operators.joins import join_summary
from rackpulse.operators.readings import is_out_of_range, unpivot_metrics
from rackpulse.operators.skew import top_k_per_group
from rackpulse.operators.windows import assign_run_numbers
from rackpulse.sources.tables import read_samples
from rackpulse.sources.workspace import materialize

WEIGHTS = {"earliness": 0.6, "severity": 0.25, "rarity": 0.15}

_SLOT_US = 10 * SECOND
_BREACH_GAP_US = 60 * SECOND
_STORM_RADIUS_US = 20 * SECOND
_MAX_P_VALUE = 0.05


def find_breaches(
    samples: DataFrame, thresholds: Mapping[str, float] = METRIC_THRESHOLDS
) -> DataFrame:
    """Return each breach's onset time, peak-to-threshold ratio and its series' breach count."""
    series_keys = ["server_id", "metric"]
    series_window = Window.partitionBy(*series_keys).orderBy("slot_us")
    continues = col("slot_us") - lag("slot_us").over(series_window) <= _BREACH_GAP_US
    breach_aggs = (
        F.min("onset_us").alias("onset_us"),
        F.max("peak_ratio").alias("peak_ratio"),
    )
    breach_slots = (
        unpivot_metrics(samples, ["server_id", "event_us"], list(thresholds))
        .withColumn("peak_ratio", col("value") / case_by_value("metric", thresholds))
        .filter((col("peak_ratio") > 1) & ~is_out_of_range(col("metric"), col("value")))
        .withColumnRenamed("event_us", "onset_us")
        .groupBy(*series_keys, floor_to("onset_us", _SLOT_US).alias("slot_us"))
        .agg(*breach_aggs)
    )
    return (
        assign_run_numbers(breach_slots, series_window, continues)
        .groupBy(*series_keys, "run_no")
        .agg(F.min("slot_us").alias("slot_us"), *breach_aggs)
        .withColumn("breaches", count("*").over(Window.partitionBy(*series_keys)))
        .drop("run_no")
    )


def find_storms(breaches: DataFrame) -> DataFrame:
    """Return the slots in each storm, with its first and last onset and p-value (``chance``).

    The p-value is an upper bound on the probability that onsets at the day's mean rate cluster this
    densely in or around any slot of the day. A slot belongs to a storm if its p-value is below 5%.
    The window functions run on one row per slot, at most 8,640 a day.
    """
    day_window = Window.partitionBy("day_us")
    ordered_window = day_window.orderBy("slot_us")
    num_slots = (
        F.max("slot_us").over(day_window) - F.min("slot_us").over(day_window)
    ) / _SLOT_US + 1
    radii_us = (0, _STORM_RADIUS_US)

    def estimate_p_value(radius_us: int) -> Column:
        observed = F.sum("onsets").over(
            ordered_window.rangeBetween(-radius_us, radius_us)
        )
        frame_slots = 2 * radius_us // _SLOT_US + 1
        # Estimate the rate from the rest of the day so a storm does not inflate its own baseline.
        baseline_onsets = F.sum("onsets").over(day_window) - observed + 1
        expected = baseline_onsets * frame_slots / greatest(num_slots, lit(frame_slots))
        # The Poisson tail is bounded above by a geometric series with the same first term.
        log_factorial = (
            observed * ln(observed) - observed + ln(2 * math.pi * observed) / 2
        )
        first_term = exp(observed * ln(expected) - expected - log_factorial)
        tail_bound = when(
            observed > expected, first_term / (1 - expected / (observed + 1))
        )
        return tail_bound * num_slots * len(radii_us)

    storm_slots = (
        breaches.groupBy("slot_us")
        .agg(
            count("*").alias("onsets"),
            F.min("onset_us").alias("first_us"),
            F.max("onset_us").alias("last_us"),
        )
        .withColumn("day_us", floor_to("slot_us", DAY))
        .withColumn("chance", least(*map(estimate_p_value, radii_us)))
        .filter(col("chance") < _MAX_P_VALUE)
    )
    continues = col("slot_us") - lag("slot_us").over(ordered_window) <= _STORM_RADIUS_US
    storm_window = Window.partitionBy("day_us", "run_no")
    return assign_run_numbers(storm_slots, ordered_window, continues).select(
        "slot_us",
        F.min("first_us").over(storm_window).alias("storm_us"),
        F.max("last_us").over(storm_window).alias("storm_end_us"),
        F.min("chance").over(storm_window).alias("chance"),
    )


def rank_causes(samples: DataFrame, top_k: int = 5) -> DataFrame:
    """Return the ``top_k`` likely causes of each multi-server storm, scored from 0 to 1."""
    breaches = materialize(find_breaches(samples))
    storm_breaches = join_summary(breaches, find_storms(breaches), ["slot_us"])
    storm_sizes = (
        storm_breaches.groupBy("storm_us")
        .agg(count_distinct("server_id").alias("servers"), count("*").alias("alerts"))
        .filter(col("servers") > 1)
    )
    lag_us = col("onset_us") - col("storm_us")
    signals = {
        "earliness": 1 - lag_us / (col("storm_end_us") - col("storm_us") + _SLOT_US),
        "severity": 1 - 1 / col("peak_ratio"),
        "rarity": 1 / col("breaches"),
    }
    scored = join_summary(storm_breaches, storm_sizes, ["storm_us"]).withColumn(
        "score", sum_columns(WEIGHTS[name] * signal for name, signal in signals.items())
    )
    sort_order = [desc("score"), asc("onset_us"), asc("server_id"), asc("metric")]
    return top_k_per_group(scored, ["storm_us"], sort_order, top_k).select(
        as_timestamp("storm_us").alias("storm_start"),
        "servers",
        "alerts",
        "place",
        "server_id",
        "metric",
        as_timestamp("onset_us").alias("onset"),
        "peak_ratio",
        "score",
        col("chance").alias("storm_chance"),
    )


def alert_root_causes(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the top five root cause candidates (server and metric) for each alert storm."""
    return rank_causes(read_samples(spark, data_dir, day))
