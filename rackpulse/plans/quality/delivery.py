"""Delivery checks: source-to-landed reconciliation and detection of unpaired readings."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from rackpulse.functions.logic import is_true
from rackpulse.functions.numbers import finite
from rackpulse.functions.times import SECOND, as_timestamp
from rackpulse.model import ALERTS, DEFAULT_DAY, AlertSpec, Topic
from rackpulse.operators.pairing import is_paired, side_aggregates, union_sides
from rackpulse.operators.readings import union_all
from rackpulse.sources.tables import read_alert_inputs, read_all_readings, read_samples


def reconcile(source: DataFrame, landed: Mapping[Topic, DataFrame]) -> DataFrame:
    """Count missing, unexpected and duplicated landed rows per topic and server.

    All tables are counted per timestamp in one aggregation, so the source is scanned only once.
    """
    tables = {"source": source, **{topic.table: df for topic, df in landed.items()}}
    unioned = union_all(
        df.select("server_id", "event_us", lit(index).alias("table_no"))
        for index, df in enumerate(tables.values())
    )
    counts = unioned.groupBy("server_id", "event_us").agg(
        *(
            count_if(col("table_no") == index).alias(name)
            for index, name in enumerate(tables)
        )
    )

    def build_topic_stats(topic: Topic) -> Column:
        sent = col("source")
        received = col(topic.table)
        return struct(
            lit(topic.name).alias("topic"),
            "server_id",
            F.sum(sent).alias("source_rows"),
            F.sum(received).alias("landed_rows"),
            F.sum(when(sent > received, sent - received).otherwise(0)).alias(
                "lost_rows"
            ),
            F.sum(when(sent == 0, received).otherwise(0)).alias("unexpected_rows"),
            F.sum(
                when((received > sent) & (sent > 0), received - sent).otherwise(0)
            ).alias("surplus_rows"),
        )

    return (
        counts.groupBy("server_id")
        .agg(array(*map(build_topic_stats, landed)).alias("balances"))
        .select(inline("balances"))
        .filter(col("source_rows") + col("landed_rows") > 0)
    )


def find_unpaired_readings(
    first_df: DataFrame, second_df: DataFrame, spec: AlertSpec
) -> DataFrame:
    """Find server timestamps present in only one alert input, and flag threshold breaches."""
    is_first = col("first_rows").isNotNull()
    peak = coalesce("first_max", "second_max")
    threshold = when(is_first, spec.first.limit).otherwise(spec.second.limit)
    return (
        union_sides(first_df, second_df, spec)
        .withColumn("value", finite("value"))
        .groupBy("server_id", "event_us")
        .agg(*side_aggregates())
        .filter(~is_paired())
        .select(
            when(is_first, spec.first.metric)
            .otherwise(spec.second.metric)
            .alias("metric"),
            "server_id",
            as_timestamp("event_us").alias("event_time"),
            coalesce("first_rows", "second_rows").alias("copies"),
            peak.alias("peak"),
            is_true(peak > threshold).alias("over_limit"),
        )
    )


def summarise_pairing(
    first_df: DataFrame, second_df: DataFrame, spec: AlertSpec
) -> DataFrame:
    """Return one row with an alert's pairing statistics and the offset of its window grid.

    Windows start ``grid_offset_seconds`` after each epoch-aligned multiple of the slide interval.
    """
    pair_count = col("first_rows") * col("second_rows")
    first_pair_us = F.min(when(is_paired(), col("event_us")))
    offset_us = pmod(first_pair_us, spec.window.slide_seconds * SECOND)
    return (
        union_sides(first_df, second_df, spec)
        .groupBy("server_id", "event_us")
        .agg(*side_aggregates())
        .agg(
            lit(spec.name).alias("job"),
            F.sum("first_rows").alias("first_rows"),
            F.sum("second_rows").alias("second_rows"),
            F.sum(pair_count).alias("pairs"),
            count_if(is_paired()).alias("paired_instants"),
            count_if(pair_count > 1).alias("multiplied_instants"),
            count_if(~is_paired()).alias("unpaired_instants"),
            as_timestamp(first_pair_us).alias("first_pair"),
            floor(offset_us / SECOND).alias("grid_offset_seconds"),
        )
        .fillna(0, ["first_rows", "second_rows", "pairs"])
    )


def reconcile_source_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source table with the consumers' landed tables, per topic and server."""
    return reconcile(read_samples(spark, data_dir), read_all_readings(spark, data_dir))


def unpaired_readings(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the readings that the alert jobs drop because the other input has no match."""
    return union_all(
        find_unpaired_readings(*read_alert_inputs(spark, data_dir, spec, day), spec)
        for spec in ALERTS
    )


def pairing_summary(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Report the paired, fanned-out and unpaired counts and the grid offset of each alert job."""
    return union_all(
        summarise_pairing(*read_alert_inputs(spark, data_dir, spec, day), spec)
        for spec in ALERTS
    )
