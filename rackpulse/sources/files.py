"""File operations using the Hadoop FileSystem API, so they work wherever Spark can write."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

# Write options for outputs that require a ``_SUCCESS`` marker, which some clusters disable.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, pattern: str) -> Sequence:
    fs, hadoop_path = _resolve_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def _join_glob(directory: str, pattern: str) -> str:
    escaped_dir = re.sub(r"([*?\[\]{}])", r"\\\1", directory)
    return f"{escaped_dir}/{pattern}"


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    return bool(_glob(spark, pattern))


def require_path(spark: SparkSession, pattern: str, description: str) -> None:
    """Raise ``FileNotFoundError`` naming the input and its path if nothing matches ``pattern``."""
    if not exists(spark, pattern):
        raise FileNotFoundError(f"Missing input: no {description} at {pattern}")


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``directory`` that match a glob pattern."""
    return sorted(
        status.getPath().toString()
        for status in _glob(spark, _join_glob(directory, pattern))
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on the local file system rather than in distributed storage."""
    return _resolve_path(spark, path)[0].getScheme() == "file"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str, modified_at_ms: int) -> None:
    """Set a file's modification time and move it to ``target``."""
    fs, hadoop_path = _resolve_path(spark, source)
    fs.setTimes(hadoop_path, modified_at_ms, -1)
    if not fs.rename(hadoop_path, _resolve_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def remove(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Use only on output the caller wrote in this run."""
    fs, hadoop_path = _resolve_path(spark, directory)
    fs.delete(hadoop_path, True)
