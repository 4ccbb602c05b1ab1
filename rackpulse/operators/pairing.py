"""Pair two metrics on server and timestamp.

The result matches a many-to-many inner join, but the joined rows are never materialized. Each
side is aggregated per server and timestamp, with partial aggregation before a single shuffle, and
the aggregates are weighted by the other side's row count. This avoids join explosion: a reading
delivered a million times on both sides costs two million input rows, not a trillion joined rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from rackpulse.model import AlertSpec
from rackpulse.operators.windows import Measure, peak, ratio, total

_OPPOSITE_SIDE = {"first": "second", "second": "first"}


def union_sides(first: DataFrame, second: DataFrame, spec: AlertSpec) -> DataFrame:
    """Union both sides' readings as ``server_id``, ``event_us``, ``is_first`` and ``value``."""

    def project_side(readings: DataFrame, metric: str, is_first: bool) -> DataFrame:
        value = col(metric).cast("double").alias("value")
        return readings.select(
            "server_id", "event_us", lit(is_first).alias("is_first"), value
        )

    return project_side(first, spec.first.metric, True).unionByName(
        project_side(second, spec.second.metric, False)
    )


def side_aggregates(weight: Column | int = 1, prefix: str = "") -> list[Column]:
    """Build per-side aggregates over unioned readings: row count, non-null count, sum and maximum.

    Each row represents ``weight`` readings. Spark prunes aggregates that are unused downstream.
    """
    aggregates = []
    for side, on_side in (("first", col("is_first")), ("second", ~col("is_first"))):
        value = when(on_side, col("value"))
        aggregates += [
            F.sum(when(on_side, weight)).alias(f"{prefix}{side}_rows"),
            F.sum(when(value.isNotNull(), weight)).alias(f"{prefix}{side}_count"),
            F.sum(value * weight).alias(f"{prefix}{side}_sum"),
            F.max(value).alias(f"{prefix}{side}_max"),
        ]
    return aggregates


def is_paired(prefix: str = "") -> Column:
    """Check whether a timestamp has readings on both sides, regardless of their values."""
    return (
        col(f"{prefix}first_rows").isNotNull() & col(f"{prefix}second_rows").isNotNull()
    )


def pair_readings(
    sides: DataFrame, time_column: str = "event_us", prefix: str = ""
) -> DataFrame:
    """Aggregate by server and timestamp, keeping groups with both sides (batch or streaming)."""
    aggregated = sides.groupBy("server_id", time_column).agg(
        *side_aggregates(prefix=prefix)
    )
    return aggregated.filter(is_paired(prefix))


def pair_count(prefix: str = "") -> Measure:
    """Return a measure that counts pairs."""
    return total(col(f"{prefix}first_rows") * col(f"{prefix}second_rows"))


def pair_mean(side: str, prefix: str = "") -> Measure:
    """Return a measure for one side's mean, weighted by the other side's row count."""
    weight = col(f"{prefix}{_OPPOSITE_SIDE[side]}_rows").cast("double")
    return ratio(
        col(f"{prefix}{side}_sum") * weight, col(f"{prefix}{side}_count") * weight
    )


def pair_peak(side: str, prefix: str = "") -> Measure:
    """Return a measure for one side's maximum over pairs."""
    return peak(col(f"{prefix}{side}_max"))


def alert_measures(spec: AlertSpec, prefix: str = "") -> dict[str, Measure]:
    """Return the two pair measures that an alert evaluates, keyed by output column name."""
    build_measure = {"avg": pair_mean, "max": pair_peak}[spec.aggregate]
    return {
        prefix + spec.first.column: build_measure("first", prefix),
        prefix + spec.second.column: build_measure("second", prefix),
    }
