"""Producer that validates wide CSV exports and publishes their lines to the four metric topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count_if,
    isnull,
    lit,
    nullif,
    reverse,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from rackpulse.functions.csv_fields import split_fields
from rackpulse.functions.logic import any_of
from rackpulse.functions.numbers import parse_number
from rackpulse.model import METRICS, SAMPLE_FIELDS
from rackpulse.operators.joins import join_summary
from rackpulse.operators.messages import decode_messages
from rackpulse.operators.parsing import with_columns_once
from rackpulse.session import run_concurrently
from rackpulse.sources.message_log import (
    FolderLog,
    MessageLog,
    resolve_publication_name,
)
from rackpulse.sources.outputs import WriteResult, write_result
from rackpulse.sources.tables import read_repartitioned
from rackpulse.sources.workspace import unique_folder_path

NOT_DATA = "not_data"
INCOMPLETE = "incomplete"
BAD_NUMBER = "bad_number"
GOOD = "good"


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line number and the 1-based position of each sample field."""
    names = col("names")

    def last_position(name: Column) -> Column:
        return size(names) + 1 - nullif(array_position(reverse(names), name), lit(0))

    positions = transform(lit(list(SAMPLE_FIELDS)), last_position).cast("array<int>")
    return (
        lines.groupBy("file_name")
        .agg(F.min(struct("line_no", "line_text")).alias("header"))
        .withColumn("names", split_fields(col("header.line_text")))
        .withColumn("positions", positions)
        .select("file_name", col("header.line_no").alias("header_no"), "positions")
        .withColumn("missing_columns", size(F.filter("positions", isnull)))
    )


def parse_exports(lines: DataFrame) -> DataFrame:
    """Parse each line using its file's header, adding the seven sample fields and ``status``.

    The status is ``not_data`` for the header and for empty lines, ``incomplete`` if a field is
    missing, ``bad_number`` if a metric is not a finite decimal number, and otherwise ``good``.
    """
    with_header = join_summary(lines, _parse_headers(lines), ["file_name"])
    with_fields = with_header.withColumn("fields", split_fields(col("line_text")))
    raw_fields = {
        name: try_element_at("fields", col("positions")[index])
        for index, name in enumerate(SAMPLE_FIELDS)
    }
    values = {
        name: parse_number(raw) if name in METRICS else raw
        for name, raw in raw_fields.items()
    }
    is_truncated = size("fields") < array_max("positions")
    status = (
        when((col("line_no") == col("header_no")) | (col("line_text") == ""), NOT_DATA)
        .when((col("missing_columns") > 0) | is_truncated, INCOMPLETE)
        .when(any_of(isnull(metric) for metric in METRICS), BAD_NUMBER)
        .otherwise(GOOD)
    )
    return with_columns_once(with_fields, values).select(
        *lines.columns, "missing_columns", *SAMPLE_FIELDS, status.alias("status")
    )


def check_exports(lines: DataFrame) -> DataFrame:
    """Count each file's lines by status and find the first line that would fail strict mode."""
    status = col("status")
    is_invalid = status.isin(INCOMPLETE, BAD_NUMBER)
    return (
        parse_exports(lines)
        .groupBy("file_name", "missing_columns")
        .agg(
            count_if(status != NOT_DATA).alias("data_lines"),
            count_if(status == INCOMPLETE).alias("incomplete_lines"),
            count_if(status == BAD_NUMBER).alias("bad_number_lines"),
            count_if(status == GOOD).alias("good_lines"),
            F.min(when(is_invalid, col("line_no"))).alias("first_bad_line"),
        )
    )


def publish_exports(
    lines: DataFrame,
    log: MessageLog,
    rejected_path: str,
    strict: bool = False,
    name: str | None = None,
) -> WriteResult:
    """Publish valid lines, quarantine invalid ones and return the quarantine write result.

    With ``strict``, an invalid line fails the job before anything is published. A folder log
    publishes each ``name`` only once, and each name has its own partition under ``rejected_path``.
    """
    name = resolve_publication_name(name)
    parsed = parse_exports(lines)
    valid = parsed.filter(col("status") == GOOD).select(*SAMPLE_FIELDS)
    rejected = parsed.filter(col("status").isin(INCOMPLETE, BAD_NUMBER)).select(
        "file_name", "line_no", "status", "line_text"
    )
    if strict and (row := rejected.orderBy("file_name", "line_no").first()):
        raise ValueError(
            f"Cannot publish line {row.line_no} of {row.file_name}: {row.status}"
        )
    # Each write parses the input again, which avoids caching the whole input on the cluster.
    writes = (
        lambda: write_result(
            rejected, f"{rejected_path}/publication={name}", replace=True
        ),
        lambda: log.publish(valid, name),
    )
    rejected_result, _ = run_concurrently(lines.sparkSession, writes)
    return rejected_result


def validate_dataset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each CSV export that are valid, incomplete or contain invalid numbers."""
    return check_exports(read_repartitioned(spark, data_dir, "dataset_lines"))


def publish_metric_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV exports to a file-backed message log and return the decoded messages."""
    folder = unique_folder_path(spark, "publish")
    log = FolderLog(f"{folder}/log")
    publish_exports(
        read_repartitioned(spark, data_dir, "dataset_lines"), log, f"{folder}/rejected"
    )
    return decode_messages(log.snapshot(spark), METRICS).select("topic", *SAMPLE_FIELDS)
