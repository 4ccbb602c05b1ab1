"""Alert jobs that read two tables of landed readings and write labelled windows as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rackpulse.functions.numbers import ROUNDING
from rackpulse.functions.times import SECOND, format_time_of_day
from rackpulse.model import CPU_MEM, NET_DISK, AlertSpec
from rackpulse.operators.readings import filter_valid_readings
from rackpulse.operators.verdicts import evaluate_alert_windows
from rackpulse.operators.windows import trim_by_rank
from rackpulse.sources.csv_files import read_landed, read_written_csv, write_csv
from rackpulse.sources.outputs import WriteResult
from rackpulse.sources.tables import read_alert_inputs
from rackpulse.sources.workspace import unique_folder_path


def build_alert_table(
    first_readings: DataFrame, second_readings: DataFrame, spec: AlertSpec
) -> DataFrame:
    """Return each server's windows in the spec's rank range, with clock times and rounded values.

    Labels are assigned before rounding. The default range skips the two windows that start before
    a server's first reading and keeps the next two hours of windows.
    """
    windows = trim_by_rank(
        evaluate_alert_windows(first_readings, second_readings, spec),
        spec.first_rank,
        spec.last_rank,
    )
    round_half_up = ROUNDING[spec.rounding]
    rounded_columns = (
        round_half_up(col(watch.column))
        .cast(watch.topic.value_type)
        .alias(watch.column)
        for watch in spec.watches
    )
    return windows.select(
        "server_id",
        format_time_of_day("start_us").alias("window_start"),
        format_time_of_day(col("start_us") + spec.window.seconds * SECOND).alias(
            "window_end"
        ),
        *rounded_columns,
        "alert",
    )


def run_alert_job(
    spark: SparkSession,
    spec: AlertSpec,
    first_path: str,
    second_path: str,
    output: str,
    single_file: bool = False,
    strict: bool = False,
    split_lines: bool = False,
) -> WriteResult:
    """Read the landed CSV for two topics and overwrite ``output`` with their alert table."""
    first_readings, second_readings = (
        filter_valid_readings(read_landed(spark, path, topic, strict, split_lines))
        for path, topic in zip((first_path, second_path), spec.topics)
    )
    return write_csv(
        build_alert_table(first_readings, second_readings, spec), output, single_file
    )


def read_alert_table(spark: SparkSession, path: str, spec: AlertSpec) -> DataFrame:
    """Read an alert table. CSV cannot distinguish '' from null, so null labels become '' (no alert)."""
    metric_fields = ", ".join(
        f"{watch.column} {watch.topic.value_type}" for watch in spec.watches
    )
    schema = f"server_id string, window_start string, window_end string, {metric_fields}, alert string"
    return read_written_csv(spark, path, schema).fillna({"alert": ""})


def write_and_read_alerts(
    spark: SparkSession, data_dir: str, spec: AlertSpec, output: str | None = None
) -> DataFrame:
    """Build an alert table from the readings in ``data_dir``, write it as CSV and read it back."""
    output = output or unique_folder_path(spark, spec.name)
    write_csv(
        build_alert_table(*read_alert_inputs(spark, data_dir, spec), spec), output
    )
    return read_alert_table(spark, output, spec)


def cpu_mem_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute mean CPU and memory usage per server and window, labelling threshold breaches."""
    return write_and_read_alerts(spark, data_dir, CPU_MEM, output)


def net_disk_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute peak inbound traffic and disk I/O per server and window, labelling breaches."""
    return write_and_read_alerts(spark, data_dir, NET_DISK, output)
