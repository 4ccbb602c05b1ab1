"""Output helpers that guard against overwriting existing data."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from rackpulse.sources import files

log = logging.getLogger(__name__)

_SPARK_OUTPUT_PATTERN = re.compile(r"_SUCCESS|_temporary|part-\d+-.*|\..*\.crc")


@dataclass(frozen=True)
class WriteResult:
    """Output path and row count of a completed write."""

    path: str
    rows: int


def _check_target(spark: SparkSession, path: str, replace: bool) -> None:
    file_names = [entry.rpartition("/")[2] for entry in files.find(spark, path, "*")]
    if files.is_file(spark, path) or not all(
        map(_SPARK_OUTPUT_PATTERN.fullmatch, file_names)
    ):
        raise FileExistsError(f"{path} holds other data")
    if file_names and not replace:
        raise FileExistsError(f"{path} already holds a result")


def write_result(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
    replace: bool = False,
) -> WriteResult:
    """Write a DataFrame to a new or empty directory, counting rows in the same pass.

    With ``replace``, overwrite the directory provided it contains only Spark output files.
    """
    _check_target(df.sparkSession, path, replace)
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write.options(
        **(options or {})
    )
    writer.save(
        path, file_format, "overwrite" if replace else "append", list(partition_by)
    )
    result = WriteResult(path, observation.get["rows"])
    log.info("Wrote %d rows to %s", result.rows, result.path)
    return result


def write_and_read_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back."""
    write_result(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    null_struct = lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(0).select(null_struct).select("row.*").limit(0)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the schema's columns from Parquet; return an empty DataFrame if the path is missing."""
    empty_df = empty_dataframe(spark, schema)
    if not files.exists(spark, path):
        return empty_df
    return spark.read.schema(schema).parquet(path).select(*empty_df.columns)
