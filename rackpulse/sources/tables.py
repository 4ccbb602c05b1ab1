"""Readers for the telemetry tables, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rackpulse.model import DEFAULT_DAY, TOPICS, AlertSpec, Topic
from rackpulse.operators.readings import filter_valid_readings
from rackpulse.sources import files

MESSAGE_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, broker_time timestamp_ntz, "
    "msg_key string, payload string"
)

SCHEMAS = {
    "server_metrics": (
        "ts string, server_id string, cpu_pct double, mem_pct double, net_in double, "
        "net_out double, disk_io double"
    ),
    **{topic.table: topic.schema() for topic in TOPICS},
    "topic_messages": MESSAGE_SCHEMA,
    "offset_commits": (
        "group_id string, topic string, partition_id bigint, committed_offset bigint, "
        "commit_time timestamp_ntz"
    ),
    "dataset_lines": "file_name string, line_no bigint, line_text string",
    "landed_lines": "file_name string, line_no bigint, topic string, line_text string",
    "incident_labels": (
        "incident_id bigint, server_id string, began_at timestamp_ntz, ended_at timestamp_ntz, "
        "kind string"
    ),
    "alert_rules": (
        "rule_id bigint, first_metric string, second_metric string, agg_name string, "
        "window_seconds int, slide_seconds int, first_limit double, second_limit double, "
        "both_label string, first_label string, second_label string"
    ),
}

# Half of Spark's minimum input split size.
_HALF_SPLIT_BYTES = 2 * 1024 * 1024


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job to read Parquet footers."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table with enough partitions for expensive per-row work, such as parsing.

    The table is repartitioned across all cores if its input splits would leave most of them idle.
    A large table already has enough splits, so it is never shuffled.
    """
    df = read_table(spark, data_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        files.size(spark, table_path(data_dir, table_name))
        < num_cores * _HALF_SPLIT_BYTES
    )
    return df.repartition(num_cores) if is_small else df


def read_samples(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Read valid rows from the wide source table, which has all five metrics."""
    return filter_valid_readings(read_table(spark, data_dir, "server_metrics"), day)


def read_readings(
    spark: SparkSession, data_dir: str, topic: Topic, day: date = DEFAULT_DAY
) -> DataFrame:
    """Read valid rows from one topic's landing table."""
    return filter_valid_readings(read_table(spark, data_dir, topic.table), day)


def read_all_readings(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> dict[Topic, DataFrame]:
    """Read valid rows from all four landing tables, keyed by topic."""
    return {topic: read_readings(spark, data_dir, topic, day) for topic in TOPICS}


def read_alert_inputs(
    spark: SparkSession, data_dir: str, spec: AlertSpec, day: date = DEFAULT_DAY
) -> tuple[DataFrame, DataFrame]:
    """Read valid rows from the two landing tables used by an alert."""
    first_df, second_df = (
        read_readings(spark, data_dir, topic, day) for topic in spec.topics
    )
    return first_df, second_df
