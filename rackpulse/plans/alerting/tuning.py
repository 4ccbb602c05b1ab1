"""Evaluate alert quality: threshold sweeps, accuracy against incidents, and duplicate impact."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from rackpulse.functions.numbers import sum_columns
from rackpulse.functions.times import SECOND, as_micros, as_timestamp
from rackpulse.model import ALERTS, CPU_MEM, DEFAULT_DAY, NET_DISK, AlertSpec
from rackpulse.operators.incidents import get_incident_windows
from rackpulse.operators.joins import join_summary
from rackpulse.operators.pairing import (
    alert_measures,
    is_paired,
    pair_count,
    side_aggregates,
    union_sides,
)
from rackpulse.operators.readings import union_all
from rackpulse.operators.verdicts import (
    alert_label,
    is_evaluable,
    evaluate_alert_windows,
)
from rackpulse.operators.windows import Anchor, sliding_windows, trim_by_rank
from rackpulse.sources.tables import read_alert_inputs, read_table
from rackpulse.sources.workspace import materialize

CANDIDATE_CPU_LIMITS = (70.0, 75.0, 80.0, 83.45, 90.0, 95.0)
CANDIDATE_MEM_LIMITS = (70.0, 75.0, 78.92, 85.0, 90.0)
NET_DISK_KINDS = ("network", "disk", "network_disk")


def sweep_limits(
    windows: DataFrame,
    spec: AlertSpec,
    first_thresholds: Sequence[float],
    second_thresholds: Sequence[float],
) -> DataFrame:
    """Count windows by alert outcome, and alerted servers, for each pair of thresholds.

    A window's outcomes depend only on its bucket: the number of thresholds it exceeds on each
    side. Windows are counted per bucket and each server in the bucket of its maximum values, so
    all threshold pairs can be evaluated from one small histogram.
    """
    thresholds = {
        "first": sorted(first_thresholds),
        "second": sorted(second_thresholds),
    }
    bucket_cols = (
        sum_columns(
            (col(watch.column) > threshold).cast("int")
            for threshold in thresholds[side]
        ).alias(side)
        for side, watch in zip(thresholds, spec.watches)
    )
    window_buckets = collect_list(
        struct("first", "second", "windows", lit(0).alias("servers"))
    )
    server_bucket = struct(
        F.max("first").alias("first"),
        F.max("second").alias("second"),
        lit(0).cast("long").alias("windows"),
        lit(1).alias("servers"),
    )
    histogram = (
        windows.filter(is_evaluable(spec))
        .groupBy("server_id", *bucket_cols)
        .agg(count("*").alias("windows"))
        .groupBy("server_id")
        .agg(inline(array_append(window_buckets, server_bucket)))
        .groupBy("first", "second")
        .agg(F.sum("windows").alias("windows"), F.sum("servers").alias("servers"))
        .agg(
            collect_list(struct("first", "second", "windows", "servers")).alias("cells")
        )
    )

    def sum_buckets(field: str, first_high: bool, second_high: bool) -> Column:
        def add_bucket(acc: Column, bucket: Column) -> Column:
            first_matches = (bucket["first"] > col("first_index")) == first_high
            second_matches = (bucket["second"] > col("second_index")) == second_high
            return when(first_matches & second_matches, acc + bucket[field]).otherwise(
                acc
            )

        return aggregate("cells", lit(0).cast("long"), add_bucket)

    alerts = {
        "both_high": (True, True),
        "first_only": (True, False),
        "second_only": (False, True),
    }
    for side, values in thresholds.items():
        indexed_thresholds = posexplode(lit(values).cast("array<double>"))
        histogram = histogram.select(
            "*", indexed_thresholds.alias(f"{side}_index", f"{side}_limit")
        )
    return histogram.select(
        "first_limit",
        "second_limit",
        *(sum_buckets("windows", *flags).alias(name) for name, flags in alerts.items()),
        sum_buckets("windows", False, False).alias("normal"),
        sum_columns(sum_buckets("servers", *flags) for flags in alerts.values()).alias(
            "alerted_servers"
        ),
    )


def detection_delays(
    windows: DataFrame, incidents: DataFrame, spec: AlertSpec
) -> DataFrame:
    """Return the overlapping alert window count and detection delay for each valid incident.

    Each incident is joined to a single row holding its server's alert window start times (at most
    one per slide). This avoids a range join between all incidents and all windows.
    """
    length_us = spec.window.seconds * SECOND
    began_us = col("began_us")
    ended_us = col("ended_us")
    alerts = (
        windows.filter(col("alert") != "")
        .groupBy("server_id")
        .agg(collect_list("start_us").alias("starts"))
    )
    valid_incidents = incidents.filter(
        col("server_id").isNotNull() & (col("began_at") <= col("ended_at"))
    ).withColumns(
        {"began_us": as_micros("began_at"), "ended_us": as_micros("ended_at")}
    )
    overlapping_starts = F.filter(
        "starts", lambda start: (start <= ended_us) & (start + length_us > began_us)
    )
    detected_us = array_min("starts") + length_us
    return (
        join_summary(valid_incidents, alerts, ["server_id"], how="left")
        .withColumn("starts", overlapping_starts)
        .select(
            "incident_id",
            "server_id",
            "kind",
            coalesce(array_size("starts"), lit(0)).cast("long").alias("alert_windows"),
            as_timestamp(detected_us).alias("detected_at"),
            ((detected_us - began_us) / SECOND).alias("delay_seconds"),
        )
    )


def count_false_alarms(
    windows: DataFrame, incidents: DataFrame, spec: AlertSpec, day: date
) -> DataFrame:
    """Count alert windows and false alarms for each of an alert's three labels.

    An alert is a false alarm unless its window's midpoint falls within an incident of any kind on
    the same server. All windows must be aligned to the same grid. ``false_share`` is null for a
    label that never fires.
    """
    alerts = materialize(
        windows.select("server_id", "start_us", "alert").filter("alert != ''")
    )
    origin_us = alerts.agg(F.min("start_us")).first()[0] or 0
    incident_windows = get_incident_windows(
        incidents, spec.window, day, origin_us=origin_us
    )
    label_col = explode(lit([spec.first.label, spec.second.label, spec.both_label]))
    labels = windows.sparkSession.range(1, numPartitions=1).select(
        label_col.alias("alert")
    )
    is_false_alarm = when(isnotnull("start_us"), isnull("in_incident"))
    return (
        union_all(
            [alerts.join(incident_windows, ["server_id", "start_us"], "left"), labels]
        )
        .groupBy(lit(spec.name).alias("job"), "alert")
        .agg(
            count("start_us").alias("alert_windows"),
            count_if(is_false_alarm).alias("false_windows"),
            avg(is_false_alarm.cast("int")).alias("false_share"),
            count_distinct(when(is_false_alarm, col("server_id"))).alias(
                "noisy_servers"
            ),
        )
    )


def measure_duplicate_impact(
    first_df: DataFrame, second_df: DataFrame, spec: AlertSpec
) -> DataFrame:
    """Compare raw and deduplicated results for windows where duplicates change the pair count."""
    raw_prefix, clean_prefix = "raw_", "clean_"
    paired_readings = (
        union_sides(first_df, second_df, spec)
        .groupBy("server_id", "event_us", "is_first", "value")
        .agg(count("*").alias("copies"))
        .groupBy("server_id", "event_us")
        .agg(
            *side_aggregates(col("copies"), raw_prefix),
            *side_aggregates(1, clean_prefix),
        )
        .filter(is_paired(raw_prefix))
    )
    measures = {}
    for prefix in (raw_prefix, clean_prefix):
        measures |= {
            f"{prefix}pairs": pair_count(prefix),
            **alert_measures(spec, prefix),
        }
    comparison_cols = ("pairs", spec.first.column, spec.second.column)
    return (
        sliding_windows(paired_readings, measures, spec.window, Anchor.FIRST_READING)
        .filter(col("raw_pairs") != col("clean_pairs"))
        .select(
            "server_id",
            as_timestamp("start_us").alias("window_start"),
            *(
                prefix + name
                for name in comparison_cols
                for prefix in (raw_prefix, clean_prefix)
            ),
            (alert_label(spec, raw_prefix) != alert_label(spec, clean_prefix)).alias(
                "alert_changed"
            ),
        )
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CPU and memory alerts that each of 30 threshold pairs would have raised."""
    windows = evaluate_alert_windows(
        *read_alert_inputs(spark, data_dir, CPU_MEM), CPU_MEM
    )
    return sweep_limits(
        windows, CPU_MEM, CANDIDATE_CPU_LIMITS, CANDIDATE_MEM_LIMITS
    ).withColumnsRenamed(
        {
            "first_limit": "cpu_limit",
            "second_limit": "mem_limit",
            "first_only": "cpu_only",
            "second_only": "mem_only",
        }
    )


def incident_detection_delay(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Report whether and how quickly each recorded network or disk incident was detected."""
    windows = evaluate_alert_windows(
        *read_alert_inputs(spark, data_dir, NET_DISK, day), NET_DISK
    )
    incidents = read_table(spark, data_dir, "incident_labels")
    return detection_delays(
        windows, incidents.filter(col("kind").isin(*NET_DISK_KINDS)), NET_DISK
    )


def false_alarm_rates(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Compute false alarm rates for the six alert labels over the windows the jobs write."""
    incidents = read_table(spark, data_dir, "incident_labels")

    def compute_job_rates(spec: AlertSpec) -> DataFrame:
        windows = evaluate_alert_windows(
            *read_alert_inputs(spark, data_dir, spec, day), spec
        )
        output_windows = trim_by_rank(windows, spec.first_rank, spec.last_rank)
        return count_false_alarms(output_windows, incidents, spec, day)

    return union_all(map(compute_job_rates, ALERTS))


def repeat_impact_on_alerts(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the CPU and memory windows affected by redelivered readings."""
    return measure_duplicate_impact(
        *read_alert_inputs(spark, data_dir, CPU_MEM, day), CPU_MEM
    )
