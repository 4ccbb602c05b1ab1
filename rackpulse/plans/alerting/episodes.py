"""Alert noise reduction: episode merging, hysteresis and notification cooldowns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    get,
    inline,
    lag,
    last,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rackpulse.functions.logic import is_true
from rackpulse.functions.numbers import is_finite
from rackpulse.functions.times import SECOND, as_timestamp
from rackpulse.model import (
    DEFAULT_DAY,
    DISK,
    METRIC_THRESHOLDS,
    MEM,
    NET_DISK,
    STANDARD_WINDOW,
    AlertSpec,
    WindowShape,
)
from rackpulse.operators.verdicts import evaluate_alert_windows
from rackpulse.operators.windows import (
    mean,
    assign_run_numbers,
    peak,
    rank_windows,
    server_window_spec,
    sliding_windows,
)
from rackpulse.sources.tables import read_alert_inputs, read_readings


def merge_episodes(windows: DataFrame, spec: AlertSpec) -> DataFrame:
    """Merge each server's consecutive windows with the same alert label into one episode row."""
    server_window = server_window_spec()
    step_us = col("start_us") - lag("start_us").over(server_window)
    same_label = col("alert") == lag("alert").over(server_window)
    continues = same_label & (step_us == spec.window.slide_seconds * SECOND)
    peak_aggs = {f"peak_{watch.metric}": F.max(watch.column) for watch in spec.watches}
    return (
        assign_run_numbers(windows.filter(col("alert") != ""), server_window, continues)
        .groupBy("server_id", "run_no", "alert")
        .agg(
            as_timestamp(F.min("start_us")).alias("episode_start"),
            as_timestamp(F.max("start_us") + spec.window.seconds * SECOND).alias(
                "episode_end"
            ),
            count("*").alias("windows"),
            *(column.alias(name) for name, column in peak_aggs.items()),
        )
        .select(
            "server_id", "episode_start", "episode_end", "alert", "windows", *peak_aggs
        )
    )


def apply_hysteresis(
    readings: DataFrame,
    metric: str,
    raise_above: float,
    clear_below: float,
    window_spec: WindowShape = STANDARD_WINDOW,
) -> DataFrame:
    """Return one row per alert, using separate raise and clear thresholds on the window mean.

    A window whose mean lies between the two thresholds keeps the previous window's state.
    """
    if clear_below > raise_above:
        raise ValueError("An alert must clear at or below the limit that raises it")
    server_window = server_window_spec()
    window_mean = col("level")
    end_us = col("start_us") + window_spec.seconds * SECOND
    state_update = when(window_mean > raise_above, True).when(
        window_mean < clear_below, False
    )
    states = sliding_windows(
        readings.filter(is_finite(metric)), {"level": mean(col(metric))}, window_spec
    ).withColumn(
        "raised", is_true(last(state_update, ignorenulls=True).over(server_window))
    )

    # Each run contains consecutive raised windows and the cleared windows that follow them.
    is_raised = col("raised")
    return (
        assign_run_numbers(
            states,
            server_window,
            continues=~is_raised | lag(is_raised).over(server_window),
        )
        .filter(col("run_no") > 0)
        .groupBy("server_id", "run_no")
        .agg(
            as_timestamp(F.min(end_us)).alias("raised_at"),
            as_timestamp(F.min(when(~is_raised, end_us))).alias("cleared_at"),
            count_if(is_raised).alias("windows"),
            F.max(window_mean).alias("peak_mean"),
        )
        .drop("run_no")
    )


def apply_cooldown(
    readings: DataFrame,
    metric: str,
    threshold: float,
    cooldown_seconds: int = 120,
    window_spec: WindowShape = STANDARD_WINDOW,
) -> DataFrame:
    """Return the windows that trigger a notification, with the count suppressed in each cooldown.

    Each notification depends on the previous one, so each server's alerting windows (at most one
    per slide) are processed sequentially.
    """

    def append_if_due(notifications: Column, window: Column) -> Column:
        elapsed_us = window.start_us - element_at(notifications, -1).start_us
        is_due = elapsed_us >= cooldown_seconds * SECOND
        return when(is_due, concat(notifications, array(window))).otherwise(
            notifications
        )

    def add_suppressed_count(window: Column, index: Column) -> Column:
        next_rank = coalesce(
            get("notified", index + 1).window_rank, size("windows") + 1
        )
        return window.withField("suppressed", next_rank - window.window_rank - 1)

    # Filter early: readings at or below the threshold cannot be the maximum of an alerting window.
    breaching_readings = readings.filter(is_finite(metric) & (col(metric) > threshold))
    alert_windows = rank_windows(
        sliding_windows(breaching_readings, {"peak": peak(col(metric))}, window_spec)
    )
    sorted_windows = sort_array(collect_list(struct("start_us", "window_rank", "peak")))
    return (
        alert_windows.groupBy("server_id")
        .agg(sorted_windows.alias("windows"))
        .withColumn(
            "notified", aggregate("windows", F.slice("windows", 1, 1), append_if_due)
        )
        .select("server_id", inline(transform("notified", add_suppressed_count)))
        .select(
            "server_id",
            as_timestamp("start_us").alias("window_start"),
            col("peak").alias(f"max_{metric}"),
            col("suppressed").cast("long"),
        )
    )


def alert_episodes(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Merge consecutive network and disk alert windows into episodes with their peak values."""
    windows = evaluate_alert_windows(
        *read_alert_inputs(spark, data_dir, NET_DISK, day), NET_DISK
    )
    return merge_episodes(windows, NET_DISK)


def hysteresis_alerts(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return memory alerts, raised above the threshold and cleared below 70% to avoid flapping."""
    readings = read_readings(spark, data_dir, MEM, day)
    return apply_hysteresis(
        readings, "mem_pct", raise_above=METRIC_THRESHOLDS["mem_pct"], clear_below=70.0
    )


def notification_cooldown(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return disk notifications, rate-limited to one per server every two minutes."""
    return apply_cooldown(
        read_readings(spark, data_dir, DISK, day),
        "disk_io",
        METRIC_THRESHOLDS["disk_io"],
    )
