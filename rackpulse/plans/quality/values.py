"""Value checks on the landed tables: data quality profiling and comparison of rounding rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    nullif,
    struct,
)

from rackpulse.functions.logic import is_true
from rackpulse.functions.numbers import finite, is_finite, round_binary, round_decimal
from rackpulse.functions.times import is_time_of_day
from rackpulse.model import NET, TOPICS
from rackpulse.operators.readings import is_out_of_range, union_all
from rackpulse.sources.tables import read_table


def profile(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Profile a raw table as one row per metric, counting each type of defect independently."""
    server_id = nullif(col("server_id"), lit(""))
    table_stats = (
        count("*").alias("total_rows"),
        count_if(~is_true(is_time_of_day("ts"))).alias("bad_ts"),
        count_if(server_id.isNull()).alias("no_server"),
        count_distinct(server_id).alias("servers"),
    )

    def build_metric_stats(metric: str) -> Column:
        value = finite(metric).cast("double")
        return struct(
            lit(metric).alias("metric"),
            *table_stats,
            count_if(isnull(metric)).alias("null_values"),
            count_if(~is_finite(metric)).alias("non_finite"),
            count_if(is_out_of_range(lit(metric), value)).alias("out_of_range"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return df.agg(array(*map(build_metric_stats, metrics)).alias("rows")).select(
        inline("rows")
    )


def compare_rounding(df: DataFrame, metric: str, digits: int = 2) -> DataFrame:
    """Compare binary and decimal half-up rounding for each distinct finite value."""
    value = col(metric)
    return (
        df.filter(is_finite(metric))
        .groupBy(metric)
        .agg(count("*").alias("readings"))
        .withColumn("binary_rounded", round_binary(value, digits))
        .withColumn("decimal_rounded", round_decimal(value, digits))
        .withColumn("differs", col("binary_rounded") != col("decimal_rounded"))
    )


def profile_landed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid times, missing servers and null, non-finite or out-of-range values per metric."""
    return union_all(
        profile(read_table(spark, data_dir, topic.table), topic.metrics)
        for topic in TOPICS
    )


def round_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two alert jobs' rounding rules on the inbound traffic values."""
    return compare_rounding(read_table(spark, data_dir, NET.table), "net_in")
