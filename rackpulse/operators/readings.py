"""Convert raw telemetry to readings: rows with a ``server_id`` and an ``event_us``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    size,
    struct,
)

from rackpulse.functions.numbers import finite, is_finite
from rackpulse.functions.times import (
    SECOND,
    epoch_us,
    floor_to,
    is_time_of_day,
    time_of_day_us,
)
from rackpulse.model import DEFAULT_DAY, FLEET_ID, METRICS, PERCENTAGES


def is_valid_reading() -> Column:
    """Check for a non-empty server ID and a valid time of day; a null result means invalid."""
    return (col("server_id") != "") & is_time_of_day("ts")


def is_out_of_range(metric: Column, value: Column) -> Column:
    """Check whether a value is negative, or above 100 for a percentage metric."""
    return (value < 0) | (metric.isin(*PERCENTAGES) & (value > 100))


def filter_valid_readings(df: DataFrame, day: date = DEFAULT_DAY) -> DataFrame:
    """Keep valid rows and replace ``ts`` with ``event_us``, its timestamp on ``day``."""
    event_us = time_of_day_us("ts") + epoch_us(day)
    return df.filter(is_valid_reading()).withColumn("event_us", event_us).drop("ts")


def unpivot_metrics(
    df: DataFrame, id_columns: Sequence[str], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Unpivot to one row per finite value: ``id_columns``, ``metric`` and ``value`` as a double.

    Unlike ``unpivot``, this preserves the input partitioning.
    """
    metric_structs = (
        struct(lit(metric).alias("metric"), col(metric).cast("double").alias("value"))
        for metric in metrics
    )
    return df.select(*id_columns, inline(array(*metric_structs))).filter(
        is_finite("value")
    )


def collect_metric_values(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Collect any finite ``values`` per group and ``metric``; callers must check group sizes."""
    metric_structs = (
        struct(
            lit(metric).alias("metric"),
            collect_list(finite(metric).cast("double")).alias("values"),
        )
        for metric in metrics
    )
    return (
        df.groupBy(*keys).agg(inline(array(*metric_structs))).filter(size("values") > 0)
    )


def aggregate_by_slot(samples: DataFrame, slot_seconds: int) -> DataFrame:
    """Compute count, sum, min and max of finite values per server, clock slot and ``metric``.

    Samples are aggregated before unpivoting. The result is partitioned by server.
    """
    metric_stats = (
        struct(
            lit(metric).alias("metric"),
            count(value).alias("readings"),
            F.sum(value).alias("total"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        for metric, value in zip(METRICS, map(finite, METRICS))
    )
    return (
        samples.groupBy(
            "server_id", floor_to("event_us", slot_seconds * SECOND).alias("slot_us")
        )
        .agg(array(*metric_stats).alias("totals"))
        .repartition("server_id")
        .select("server_id", "slot_us", inline("totals"))
        .filter(col("readings") > 0)
    )


def add_fleet_rows(df: DataFrame) -> DataFrame:
    """Emit each row twice: once with its own ``server_id`` and once with ``FLEET_ID``."""
    return df.withColumn("server_id", explode(array("server_id", lit(FLEET_ID))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
