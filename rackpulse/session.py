"""Spark session setup and helpers for caching and running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_INITIAL_PARTITIONS_PER_CORE = 16


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure_shuffle_partitions(spark: SparkSession) -> None:
    """Scale the shuffle partition count to the number of cores, unless it is already configured.

    On a cluster, shuffles start with many partitions and adaptive execution coalesces small ones.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) or spark.conf.get(
        _INITIAL_PARTITIONS_KEY, None
    ):
        return
    cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, 2 * cores)
    else:
        spark.conf.set(
            _INITIAL_PARTITIONS_KEY, max(2_000, _INITIAL_PARTITIONS_PER_CORE * cores)
        )
        spark.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session for the library's jobs, leaving unspecified settings to ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("rackpulse")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Capturing the Python call site costs several JVM calls per column expression.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    configure_shuffle_partitions(spark)
    return spark


def derive_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Copy the config to a new session and apply ``settings``, leaving the original unchanged."""
    derived = spark.newSession()
    for name, value in spark.conf.getAll.items() - derived.conf.getAll.items():
        # The config can include application-level settings, which a session cannot modify.
        with suppress(AnalysisException):
            derived.conf.set(name, value)
    for name, value in settings.items():
        derived.conf.set(name, value)
    return derived


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the ``with`` block; lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
