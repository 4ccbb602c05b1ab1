"""A typed, deduplicated archive of all landed readings, partitioned by metric and hour."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, to_json

from rackpulse.functions.logic import is_true
from rackpulse.functions.times import HOUR, as_timestamp, epoch_us, hour_number
from rackpulse.model import DEFAULT_DAY, TOPICS, Topic
from rackpulse.operators.readings import (
    is_valid_reading,
    unpivot_metrics,
    union_all,
    filter_valid_readings,
)
from rackpulse.session import run_concurrently
from rackpulse.sources.outputs import read_if_present
from rackpulse.sources.tables import read_table
from rackpulse.sources.workspace import unique_folder_path

_RECORDS_SCHEMA = "server_id string, event_time timestamp_ntz, value double, metric string, hour bigint"
_UNUSABLE_SCHEMA = "topic string, ts string, server_id string, metrics string, day date"


class Archive:
    """Manage the ``records`` and ``unusable`` tables under ``path``; ``hour`` is the epoch hour.

    Loads are idempotent: only new rows are appended, so a load can be repeated, split into
    batches, or retried after a failure. Concurrent loads are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.records_path = f"{path}/records"
        self.unusable_path = f"{path}/unusable"

    def records(self) -> DataFrame:
        """Read the archive, with one row per distinct metric, server, time and finite value."""
        return read_if_present(self.spark, self.records_path, _RECORDS_SCHEMA)

    def unusable(self) -> DataFrame:
        """Read the distinct rows quarantined for an invalid time or server, with JSON metrics."""
        return read_if_present(self.spark, self.unusable_path, _UNUSABLE_SCHEMA)

    def load(self, landed: Mapping[Topic, DataFrame], day: date) -> None:
        """Merge one day's raw landed rows into the archive, reading only that day's partitions."""
        steps = (
            lambda: self._add_records(landed, day),
            lambda: self._set_aside(landed, day),
        )
        run_concurrently(self.spark, steps)

    def summary(self) -> DataFrame:
        """Summarise the archived records per metric and hour."""
        return (
            self.records()
            .groupBy("metric", as_timestamp(col("hour") * HOUR).alias("hour_start"))
            .agg(
                count("*").alias("records"),
                count_distinct("server_id").alias("servers"),
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
                F.sum("value").alias("value_sum"),
            )
        )

    def _add_records(self, landed: Mapping[Topic, DataFrame], day: date) -> None:
        metric_values = union_all(
            unpivot_metrics(
                filter_valid_readings(df, day), ["server_id", "event_us"], topic.metrics
            )
            for topic, df in landed.items()
        )
        records = metric_values.distinct().select(
            "server_id",
            as_timestamp("event_us").alias("event_time"),
            "value",
            "metric",
            hour_number("event_us").alias("hour"),
        )
        first_hour = epoch_us(day) // HOUR
        existing_df = self.records().filter(
            col("hour").between(first_hour, first_hour + 23)
        )
        # Rebalance to avoid small files per metric and hour while still splitting large partitions.
        new_df = records.join(existing_df, records.columns, "left_anti").hint(
            "rebalance", "metric", "hour"
        )
        new_df.write.parquet(
            self.records_path, mode="append", partitionBy=["metric", "hour"]
        )

    def _set_aside(self, landed: Mapping[Topic, DataFrame], day: date) -> None:
        invalid_df = union_all(
            df.filter(~is_true(is_valid_reading())).select(
                lit(topic.name).alias("topic"),
                "ts",
                "server_id",
                to_json(struct(*topic.metrics)).alias("metrics"),
                lit(day).alias("day"),
            )
            for topic, df in landed.items()
        )
        new_df = invalid_df.distinct().subtract(
            self.unusable().filter(col("day") == day)
        )
        new_df.write.parquet(self.unusable_path, mode="append", partitionBy="day")


def archive_landed_readings(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    output: str | None = None,
) -> DataFrame:
    """Merge the four landed tables into the archive and summarise its updated contents."""
    archive = Archive(spark, output or unique_folder_path(spark, "archive"))
    archive.load(
        {topic: read_table(spark, data_dir, topic.table) for topic in TOPICS}, day
    )
    return archive.summary()
