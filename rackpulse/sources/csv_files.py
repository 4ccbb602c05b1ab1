"""Read and write CSV files with a header and RFC 4180 quoting, preserving text exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from rackpulse.model import Topic
from rackpulse.operators.joins import join_summary
from rackpulse.session import derive_session
from rackpulse.sources import files
from rackpulse.sources.outputs import WriteResult, write_result

# Spark's defaults would escape quotes with a backslash, trim values, and write '' as "".
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {**_CSV_OPTIONS, "emptyValue": "", "lineSep": "\n"}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> WriteResult:
    """Write a CSV directory, overwriting previous output; use ``single_file`` for small results."""
    output_df = df.repartition(1) if single_file else df
    return write_result(output_df, path, "csv", WRITE_OPTIONS, replace=True)


def read_written_csv(
    spark: SparkSession, path: str, schema: str, strict: bool = False
) -> DataFrame:
    """Read CSV files written by this library.

    Each file is small enough for one task, so it need not be split and values may contain newlines.
    """
    return _reader(spark, schema, strict).csv(path, multiLine=True, lineSep="\n")


def read_landed(
    spark: SparkSession,
    path: str,
    topic: Topic,
    strict: bool = False,
    split_lines: bool = False,
) -> DataFrame:
    """Read a topic's landed CSV file or directory, applying the declared schema by position.

    Malformed numbers and missing fields become null and extra fields are dropped; with ``strict``
    they fail the job instead. With ``split_lines`` every line is a record, even inside quotes, so a
    large file from an external writer can be split across tasks.
    """
    files.require_path(spark, path, f"landed readings of {topic.name}")
    if split_lines:
        return _reader(spark, topic.schema(), strict).csv(path)
    return read_written_csv(spark, path, topic.schema(), strict)


def _reader(spark: SparkSession, schema: str, strict: bool) -> DataFrameReader:
    mode = "FAILFAST" if strict else "PERMISSIVE"
    return spark.read.schema(schema).options(
        **_CSV_OPTIONS, mode=mode, recursiveFileLookup="true"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``file_name``, 1-based ``line_no`` and ``line_text``.

    Large files are read in splits. The first pass counts the lines in each split, so the second can
    number them without shuffling a whole file into one partition.
    """
    files.require_path(spark, path, "CSV files")
    # Both passes must use the same file splits, even if the cluster is resized between them.
    min_partitions = str(spark.sparkContext.defaultParallelism)
    session = derive_session(spark, {"spark.sql.files.minPartitionNum": min_partitions})
    split_keys = ["file_name", "split_start"]
    lines = session.read.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("row_id"),
        col("value").alias("line_text"),
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    split_offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("row_id").alias("last_row_id"))
        .select(*split_keys, (cumulative_lines - col("last_row_id")).alias("shift"))
    )
    line_no = (col("row_id") + col("shift")).alias("line_no")
    return join_summary(lines, split_offsets, split_keys).select(
        "file_name", line_no, "line_text"
    )
