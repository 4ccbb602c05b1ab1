"""An incremental alert table whose hourly upserts correct windows affected by late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, explode, lit

from rackpulse.functions.times import HOUR, SECOND, as_timestamp, hour_number
from rackpulse.model import NET_DISK, AlertSpec
from rackpulse.operators.messages import decode_alert_sides
from rackpulse.operators.pairing import alert_measures, is_paired, side_aggregates
from rackpulse.operators.verdicts import is_alerting
from rackpulse.operators.windows import peak, sliding_windows
from rackpulse.sources.outputs import read_if_present
from rackpulse.sources.tables import read_repartitioned
from rackpulse.sources.versioned import VersionedTable
from rackpulse.sources.workspace import unique_folder_path

_SIDES_SCHEMA = "server_id string, event_us bigint, is_first boolean, value double, run bigint, hour bigint"


class HourlyAlertTable:
    """Clock-aligned windows for a max-aggregated alert, stored under ``path``.

    A run is identified by its broker time in hours since the epoch. Decoded values are staged by
    event-time hour so they can be paired with later arrivals, and each run reads and rewrites only
    the affected partitions. All values are merged with max, so reprocessing is idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: AlertSpec = NET_DISK
    ) -> None:
        if spec.aggregate != "max":
            raise ValueError(
                f"Only alerts on maxima can be kept by upserts, not {spec.name}"
            )
        self.spark = spark
        self.spec = spec
        self.sides_path = f"{path}/sides"
        self.measures = {**alert_measures(spec), "run": peak(col("run"))}
        metric_fields = ", ".join(f"{watch.column} double" for watch in spec.watches)
        schema = f"server_id string, start_us bigint, {metric_fields}, run bigint"
        self.windows = VersionedTable(f"{path}/windows", schema, hour_of="start_us")

    def last_run(self) -> int | None:
        """Return the latest completed run, or None if no run has completed."""
        return max(self.windows.versions(self.spark), default=None)

    def catch_up(self, messages: DataFrame) -> None:
        """Process one run per broker-time hour, oldest first, resuming from the last completed run.

        The last run is reprocessed because its hour may have been incomplete.
        """
        is_pending = lit(True)
        if (last_run := self.last_run()) is not None:
            messages = messages.filter(
                col("broker_time") >= as_timestamp(lit(last_run * HOUR))
            )
            is_pending = col("run") >= last_run
        partition_columns = {
            "run": hour_number("broker_us"),
            "hour": hour_number("event_us"),
        }
        decoded = (
            decode_alert_sides(messages, self.spec)
            .withColumns(partition_columns)
            .drop("broker_us")
        )
        decoded.write.parquet(
            self.sides_path, mode="append", partitionBy=list(partition_columns)
        )

        staged_readings = read_if_present(self.spark, self.sides_path, _SIDES_SCHEMA)
        for run, hours in self._touched_hours(staged_readings.filter(is_pending)):
            self._run(staged_readings, run, hours)

    def read(self) -> DataFrame:
        """Return the current windows, each with the hour of the last run that updated it."""
        return self.windows.read(self.spark).select(
            "server_id",
            as_timestamp("start_us").alias("window_start"),
            *(watch.column for watch in self.spec.watches),
            is_alerting(self.spec).alias("alerting"),
            as_timestamp(col("run") * HOUR).alias("last_run"),
        )

    def _touched_hours(self, staged_readings: DataFrame) -> list[tuple[int, list[int]]]:
        """Return each run, oldest first, with the hours in which its affected windows can start."""
        lookback_start_us = col("event_us") - self.spec.window.seconds * SECOND
        hour = explode(array("hour", hour_number(lookback_start_us))).alias("hour")
        return sorted(
            staged_readings.select("run", hour)
            .groupBy("run")
            .agg(collect_set("hour"))
            .collect()
        )

    def _run(self, staged_readings: DataFrame, run: int, hours: list[int]) -> None:
        changed_pairs = (
            staged_readings.filter(col("hour").isin(hours) & (col("run") <= run))
            .groupBy("server_id", "event_us")
            .agg(*side_aggregates(), F.max("run").alias("run"))
            .filter(is_paired() & (col("run") == run))
        )
        updates = sliding_windows(changed_pairs, self.measures, self.spec.window)
        merged = (
            self.windows.read(self.spark, before=run, hours=hours)
            .unionByName(updates)
            .groupBy("server_id", "start_us")
            .agg(*(F.max(name).alias(name) for name in self.measures))
        )
        self.windows.replace(merged, run)


def upsert_alert_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert messages into the network and disk alert table in hourly batches and return it."""
    table = HourlyAlertTable(
        spark, output or unique_folder_path(spark, "hourly-alerts")
    )
    table.catch_up(read_repartitioned(spark, data_dir, "topic_messages"))
    return table.read()
