"""Metric percentiles and pairwise correlations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    inline,
    lit,
    percentile_approx,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from rackpulse.functions.numbers import is_finite
from rackpulse.functions.times import SECOND, as_timestamp, floor_to
from rackpulse.model import DEFAULT_DAY, METRIC_THRESHOLDS, METRICS
from rackpulse.operators.quantiles import exact_percentiles
from rackpulse.operators.readings import unpivot_metrics, add_fleet_rows
from rackpulse.operators.verdicts import aggregate_monitored_metrics
from rackpulse.sources.tables import read_samples
from rackpulse.sources.workspace import materialize


def propose_limits(
    samples: DataFrame, percentiles: Sequence[int] = (95, 99)
) -> DataFrame:
    """Compute exact percentiles of the alerts' window aggregates, per server and fleet-wide."""
    windows = materialize(aggregate_monitored_metrics(samples).drop("start_us"))
    named_percentiles = {f"p{percentile}": percentile for percentile in percentiles}
    thresholds = exact_percentiles(
        add_fleet_rows(windows),
        ["server_id"],
        list(METRIC_THRESHOLDS),
        named_percentiles,
    )
    return thresholds.select(
        "metric", "server_id", col("n").alias("windows"), *named_percentiles
    )


def fleet_percentiles(
    samples: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    period_seconds: int = 600,
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate fleet-wide percentiles per metric and period, within n / ``accuracy`` ranks."""
    period_us = floor_to("event_us", period_seconds * SECOND).alias("period_us")
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        unpivot_metrics(samples, ["event_us"])
        .groupBy("metric", period_us)
        .agg(count("*").alias("readings"), estimates.alias("estimates"))
        .select(
            "metric",
            as_timestamp("period_us").alias("period_start"),
            "readings",
            *(
                col("estimates")[index].alias(f"p{p}")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def correlations(
    samples: DataFrame, metrics: Sequence[str] = METRICS, min_samples: int = 10
) -> DataFrame:
    """Compute Pearson correlation per server and metric pair, over rows where both are finite.

    The correlation is null if either metric is constant across those rows.
    """
    metric_pairs = (
        struct(
            lit(first).alias("first_metric"),
            lit(second).alias("second_metric"),
            col(first).alias("x"),
            col(second).alias("y"),
        )
        for first, second in combinations(metrics, 2)
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    clamped_pearson = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
    return (
        samples.select("server_id", inline(array(*metric_pairs)))
        .filter(is_finite("x") & is_finite("y"))
        .groupBy("server_id", "first_metric", "second_metric")
        .agg(
            count("*").alias("samples"),
            when(both_vary, clamped_pearson).alias("correlation"),
        )
        .filter(col("samples") >= min_samples)
    )


def percentile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose alert thresholds from the p95 and p99 of historical window aggregates."""
    return propose_limits(read_samples(spark, data_dir))


def approx_metric_percentiles(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Estimate each metric's fleet-wide p50, p95 and p99 per ten-minute period."""
    return fleet_percentiles(read_samples(spark, data_dir, day))


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-server correlations to identify metrics worth pairing in an alert."""
    return correlations(read_samples(spark, data_dir))
