"""Permissive parsing of landed CSV lines that flags malformed records instead of dropping them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnull, lit, nullif, size, trim, when

from rackpulse.functions.csv_fields import split_fields
from rackpulse.functions.logic import any_of, case_by_value
from rackpulse.functions.numbers import parse_number
from rackpulse.model import SAMPLE_FIELDS, TOPIC_OF_METRIC, TOPICS
from rackpulse.operators.joins import join_summary
from rackpulse.operators.messages import filter_by_topics
from rackpulse.operators.parsing import with_columns_once
from rackpulse.sources.outputs import write_and_read_parquet
from rackpulse.sources.tables import read_repartitioned
from rackpulse.sources.workspace import unique_folder_path


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line by position using its topic's schema, and add a ``malformed`` flag.

    Blank lines and each file's header (its first non-blank line) are dropped. A line is malformed
    if its field count is wrong or a non-empty metric is not a finite number (parsed as null).
    """
    non_blank = lines.filter(trim("line_text") != "")
    headers = non_blank.groupBy("file_name").agg(F.min("line_no").alias("header_no"))
    data_lines = join_summary(
        filter_by_topics(non_blank, TOPICS), headers, ["file_name"]
    ).filter(col("line_no") > col("header_no"))

    def get_field(position: int) -> Column:
        return nullif(get("fields", position), lit(""))

    raw_metrics = {
        metric: when(col("topic") == topic.name, get_field(topic.fields.index(metric)))
        for metric, topic in TOPIC_OF_METRIC.items()
    }
    values = {
        metric: parse_number(raw, TOPIC_OF_METRIC[metric].value_type)
        for metric, raw in raw_metrics.items()
    }
    field_count = case_by_value(
        "topic", {topic.name: len(topic.fields) for topic in TOPICS}
    )
    is_malformed = (size("fields") != field_count) | any_of(
        raw.isNotNull() & isnull(metric) for metric, raw in raw_metrics.items()
    )
    return (
        with_columns_once(data_lines, {"fields": split_fields(col("line_text"))})
        .withColumns({"ts": get_field(0), "server_id": get_field(1), **values})
        .withColumn("malformed", is_malformed)
        .select(
            "file_name", "line_no", "topic", *SAMPLE_FIELDS, "malformed", "line_text"
        )
    )


def load_lines(
    lines: DataFrame, malformed_path: str, strict: bool = False
) -> DataFrame:
    """Return the parsed lines and write the raw text of malformed ones to a quarantine table.

    With ``strict``, a malformed line raises a ``ValueError`` that names its file.
    """
    parsed = parse_lines(lines)
    malformed = parsed.filter("malformed").select(
        "file_name", "line_no", "topic", "line_text"
    )
    malformed = write_and_read_parquet(malformed, malformed_path)
    if strict and (row := malformed.orderBy("file_name", "line_no").first()):
        raise ValueError(f"Line {row.line_no} of {row.file_name} is malformed")
    return parsed.drop("line_text")


def parse_landed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed CSV lines into typed readings, keeping and flagging malformed lines."""
    lines = read_repartitioned(spark, data_dir, "landed_lines")
    return load_lines(lines, unique_folder_path(spark, "malformed-lines"))
