"""Validate that the alert output tables contain every server's windows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from rackpulse.model import ALERTS, AlertSpec
from rackpulse.operators.readings import union_all
from rackpulse.plans.alerting.jobs import write_and_read_alerts
from rackpulse.session import run_concurrently
from rackpulse.sources.tables import read_alert_inputs


def check_alert_table(
    output_df: DataFrame, spec: AlertSpec, *input_dfs: DataFrame
) -> DataFrame:
    """Return each server's output window count and completeness flag, along with job totals.

    Servers that appear only in ``input_dfs`` are listed with 0 windows.
    """
    if spec.last_rank is None:
        raise ValueError(
            f"The alert {spec.name} has no fixed number of windows to check"
        )
    output_rows = col("output_rows")
    server_dfs = [output_df.select("server_id", lit(True).alias("written"))]
    server_dfs += [readings.select("server_id") for readings in input_dfs]
    server_counts = (
        union_all(server_dfs)
        .groupBy("server_id")
        .agg(count("written").alias("output_rows"))
    )
    totals = struct(
        F.sum(output_rows).alias("job_rows"),
        count_if(output_rows > 0).alias("job_servers"),
    )
    return server_counts.withColumn(
        "totals", server_counts.agg(totals).scalar()
    ).select(
        lit(spec.name).alias("job"),
        "server_id",
        output_rows,
        (output_rows == spec.last_rank - spec.first_rank + 1).alias("complete"),
        "totals.*",
    )


def validate_alert_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both alert tables, read them back and count each server's windows."""

    def validate_job(spec: AlertSpec) -> DataFrame:
        output_df = write_and_read_alerts(spark, data_dir, spec)
        return check_alert_table(
            output_df, spec, *read_alert_inputs(spark, data_dir, spec)
        )

    return union_all(
        run_concurrently(spark, (partial(validate_job, spec) for spec in ALERTS))
    )
