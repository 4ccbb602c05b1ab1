"""A versioned Parquet table with idempotent updates, requiring no table format on the classpath."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from rackpulse.functions.times import hour_number
from rackpulse.session import cached
from rackpulse.sources import files
from rackpulse.sources.outputs import empty_dataframe


def _parse_version(path: str) -> int:
    return int(path.rpartition("=")[2])


class VersionedTable:
    """Parquet table that writes each update to ``version=N``, committed by its ``_SUCCESS`` marker.

    An update reads only earlier versions, so retrying it after a crash is idempotent. If
    ``hour_of`` names a microsecond timestamp column, the table is partitioned by hour and an update
    rewrites only the affected partitions. Versions written by this instance are deleted once they
    have been superseded for ``keep`` updates.
    """

    def __init__(
        self, path: str, schema: str, hour_of: str | None = None, keep: int = 10
    ) -> None:
        self.path = path
        self.schema = schema
        self.hour_of = hour_of
        self.keep = keep
        self._own_versions: list[int] = []

    def versions(self, spark: SparkSession) -> list[int]:
        """List the committed versions, oldest first."""
        markers = files.find(spark, self.path, "version=*/_SUCCESS")
        return sorted(
            _parse_version(marker.removesuffix("/_SUCCESS")) for marker in markers
        )

    def read(
        self,
        spark: SparkSession,
        before: int | None = None,
        hours: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, optionally before a version or limited to the given hours."""
        paths = [
            self._folder(version, hour)
            for hour, version in self._current(spark, before).items()
            if hours is None or hour in hours
        ]
        if not paths:
            return empty_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def replace(self, df: DataFrame, version: int) -> None:
        """Write a version that replaces the table or, if partitioned, the hours in ``df``."""
        writer = df.write
        if self.hour_of:
            writer = self._with_hour(df).write.partitionBy("hour")
        writer = writer.options(
            partitionOverwriteMode="static", **files.SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(self._folder(version), "overwrite")
        self._own_versions = sorted({*self._own_versions, version})
        self._remove_superseded(df.sparkSession)

    def upsert(
        self, updates: DataFrame, version: int, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``merge`` to the union of existing rows and updates, and write the result."""
        spark = updates.sparkSession
        if not self.hour_of:
            self.replace(merge(self.read(spark, version).unionByName(updates)), version)
            return
        with cached(updates):
            hours = updates.agg(collect_set(hour_number(self.hour_of))).first()[0]
            self.replace(
                merge(self.read(spark, version, hours).unionByName(updates)), version
            )

    def _with_hour(self, df: DataFrame) -> DataFrame:
        return df.withColumn("hour", hour_number(self.hour_of))

    def _folder(self, version: int, hour: int | None = None) -> str:
        return f"{self.path}/version={version}" + (
            "" if hour is None else f"/hour={hour}"
        )

    def _current(
        self, spark: SparkSession, before: int | None
    ) -> dict[int | None, int]:
        """Map each hour to its latest committed version; the key is None if unpartitioned."""
        versions = {v for v in self.versions(spark) if before is None or v < before}
        if not self.hour_of:
            return {None: max(versions)} if versions else {}
        paths = files.find(spark, self.path, "version=*/hour=*")
        partitions = sorted(
            (_parse_version(p.rpartition("/")[0]), _parse_version(p)) for p in paths
        )
        return {hour: version for version, hour in partitions if version in versions}

    def _remove_superseded(self, spark: SparkSession) -> None:
        if len(self._own_versions) <= self.keep:
            return
        active_versions = set(
            self._current(spark, before=self._own_versions[-self.keep]).values()
        )
        for version in self._own_versions[: -self.keep]:
            if version not in active_versions:
                files.remove(spark, self._folder(version))
                self._own_versions.remove(version)
