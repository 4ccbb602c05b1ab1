"""Test alert joins, windowing, labeling and trimming against directly computed results."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from statistics import fmean

import pytest
from pyspark.sql.functions import col, floor, lit, when

from rackpulse.functions.times import HOUR, SECOND
from rackpulse.model import CPU_MEM, NET_DISK, WindowShape
from rackpulse.operators.verdicts import alert_label, evaluate_alert_windows
from rackpulse.operators.windows import Anchor
from rackpulse.plans.alerting.jobs import build_alert_table
from tests.comparing import assert_rows, make_df, collect_rows


def create_readings_df(spark, metric: str, rows: list[tuple]):
    return make_df(spark, f"server_id string, event_us bigint, {metric} double", rows)


def mean_of(values) -> float | None:
    non_null = [value for value in values if value is not None]
    return fmean(non_null) if non_null else None


@pytest.mark.parametrize(
    ("shape", "anchor"),
    [
        (WindowShape(45, 20), Anchor.CLOCK),
        (WindowShape(7, 7), Anchor.FIRST_READING),
        (WindowShape(45, 20), Anchor.FIRST_READING),
        (WindowShape(30, 10), Anchor.FIRST_READING_OF_SERVER),
    ],
)
def test_window_averages_match_naive_inner_join(spark, shape, anchor):
    rng = random.Random(1)
    timestamps = [
        rng.randrange(3 * SECOND, 200 * SECOND, SECOND // 2) for _ in range(40)
    ]
    cpu, mem = (
        [
            (rng.choice("ab"), rng.choice(timestamps), rng.choice([None, 1.0, 7.5]))
            for _ in range(150)
        ]
        for _ in range(2)
    )
    joined = [
        (s, t, a, b) for s, t, a in cpu for s2, t2, b in mem if (s, t) == (s2, t2)
    ]
    windows = defaultdict(list)
    for server, event_us, *values in joined:
        origin = {
            Anchor.CLOCK: 0,
            Anchor.FIRST_READING: min(t for _, t, *_ in joined) // SECOND,
            Anchor.FIRST_READING_OF_SERVER: min(t for s, t, *_ in joined if s == server)
            // SECOND,
        }[anchor]
        for start in range(origin - 20 * shape.slide_seconds, 200, shape.slide_seconds):
            if start <= event_us / SECOND < start + shape.seconds:
                windows[server, start * SECOND].append(values)

    input_dfs = create_readings_df(spark, "cpu_pct", cpu), create_readings_df(
        spark, "mem_pct", mem
    )
    result = evaluate_alert_windows(
        *input_dfs, replace(CPU_MEM, window=shape), anchor
    ).drop("alert")
    assert_rows(
        result, [(*key, *map(mean_of, zip(*rows))) for key, rows in windows.items()]
    )


def test_labels_require_both_metrics_and_use_exclusive_thresholds(spark):
    cases = [
        (83.46, 78.93, "High CPU + Memory stress"),
        (83.46, 78.92, "CPU spike suspected"),
        (83.45, 78.93, "Memory saturation suspected"),
        (83.45, 78.92, ""),
        (99.0, None, ""),
        (None, 99.0, ""),
        (math.nan, 1.0, "CPU spike suspected"),
    ]
    windows = make_df(
        spark, "avg_cpu double, avg_mem double", [case[:2] for case in cases]
    )
    assert_rows(windows.withColumn("alert", alert_label(CPU_MEM)), cases)


def test_label_uses_unrounded_values_and_times_wrap_at_midnight(spark):
    event_us = 24 * HOUR - 3 * SECOND
    net = create_readings_df(spark, "net_in", [("a", event_us, 4149.794)])
    disk = create_readings_df(spark, "disk_io", [("a", event_us, 2.675)])
    expected = [("a", "23:59:57", "00:00:27", 4149.79, 2.68, "Possible DDoS")]
    assert_rows(build_alert_table(net, disk, NET_DISK), expected)


def test_twenty_servers_over_two_hours_get_720_windows_each(spark):
    samples = spark.range(20 * 1440).select(
        (col("id") % 20).cast("string").alias("server_id"),
        (20 * HOUR + (7 + 5 * floor(col("id") / 20)) * SECOND).alias("event_us"),
        lit(50.0).alias("cpu_pct"),
        lit(50.0).alias("mem_pct"),
    )
    rows = collect_rows(build_alert_table(samples, samples, CPU_MEM))
    assert list(Counter(row[0] for row in rows).values()) == [720] * 20
    assert min(rows) == ("0", "20:00:07", "20:00:37", 50.0, 50.0, "")


def test_duplicate_keys_are_weighted_without_join_explosion(spark):
    duplicates = spark.range(1_000_001).select(
        lit("a").alias("server_id"),
        (col("id") == 0).cast("long").alias("event_us"),
        when(col("id") == 0, 1e12 + 1).otherwise(0.0).alias("cpu_pct"),
        lit(5.0).alias("mem_pct"),
    )
    windows = evaluate_alert_windows(duplicates, duplicates, CPU_MEM)
    assert_rows(windows.select("avg_cpu", "avg_mem"), [(1.0, 5.0)] * 3)


@pytest.mark.parametrize("shape", [(30, 0), (10, 30)])
def test_rejects_invalid_window_specs(shape):
    with pytest.raises(ValueError, match="slide"):
        WindowShape(*shape)
