"""End-to-end ingest pipeline: wide samples to topics, landed files and both alert tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, xxhash64

from rackpulse.functions.logic import all_of, is_true
from rackpulse.functions.numbers import is_finite
from rackpulse.model import ALERTS, METRICS, AlertSpec
from rackpulse.operators.readings import union_all
from rackpulse.plans.alerting.jobs import read_alert_table, run_alert_job
from rackpulse.plans.ingest.exports import publish_exports
from rackpulse.session import run_concurrently
from rackpulse.sources import files
from rackpulse.sources.message_log import FolderLog
from rackpulse.sources.outputs import WriteResult, write_result
from rackpulse.sources.tables import read_repartitioned
from rackpulse.sources.workspace import unique_folder_path
from rackpulse.streaming.landing import start_landing
from rackpulse.streaming.runner import await_all

_PUBLICATION_NAME = "dataset"


class IngestPipeline:
    """Ingest one dataset into ``log``, ``unpublished``, ``landed`` and ``alerts`` subfolders.

    Rerunning in the same folder resumes the previous run: the dataset is published only once,
    landing resumes from its checkpoint, and the alert tables are overwritten. Reusing the folder
    for a different dataset raises ``FileExistsError``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, single_file: bool = False
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.single_file = single_file
        self.log = FolderLog(f"{folder}/log")

    def run_samples(self, samples: DataFrame) -> list[WriteResult]:
        """Run the pipeline on typed samples, quarantining rows with a null or non-finite metric."""
        self._claim_folder(samples)
        is_publishable = is_true(all_of(is_finite(metric) for metric in METRICS))
        rejected_path = f"{self.folder}/unpublished/publication={_PUBLICATION_NAME}"
        writes = (
            lambda: write_result(
                samples.filter(~is_publishable), rejected_path, replace=True
            ),
            lambda: self.log.publish(samples.filter(is_publishable), _PUBLICATION_NAME),
        )
        run_concurrently(self.spark, writes)
        return self._land_and_alert()

    def run_exports(self, lines: DataFrame, strict: bool = False) -> list[WriteResult]:
        """Run the pipeline on raw CSV export lines."""
        self._claim_folder(lines.select("line_no", "line_text"))
        publish_exports(
            lines, self.log, f"{self.folder}/unpublished", strict, _PUBLICATION_NAME
        )
        return self._land_and_alert()

    def summary(self) -> DataFrame:
        """Count the written windows per job and server, in total and by alert label."""

        def summarize_job(spec: AlertSpec) -> DataFrame:
            alert = col("alert")
            return (
                read_alert_table(self.spark, self._alerts(spec), spec)
                .groupBy(lit(spec.name).alias("job"), "server_id")
                .agg(
                    count("*").alias("windows"),
                    count_if(alert == spec.both_label).alias("both_high"),
                    count_if(alert == spec.first.label).alias("first_only"),
                    count_if(alert == spec.second.label).alias("second_only"),
                )
            )

        return union_all(map(summarize_job, ALERTS))

    def _claim_folder(self, df: DataFrame) -> None:
        hash_columns = (*df.columns, *map(isnull, df.columns))
        checksum = F.sum(xxhash64(*hash_columns).cast("decimal(20, 0)"))
        fingerprint = "_".join(map(str, df.agg(count("*"), checksum).first()))
        markers = files.find(self.spark, f"{self.folder}/_input", "*")
        if not all(marker.endswith(f"/{fingerprint}") for marker in markers):
            raise FileExistsError(f"{self.folder} holds the run of another data set")
        files.make_folder(self.spark, f"{self.folder}/_input/{fingerprint}")

    def _alerts(self, spec: AlertSpec) -> str:
        return f"{self.folder}/alerts/{spec.name}"

    def _land_and_alert(self) -> list[WriteResult]:
        landing_path = f"{self.folder}/landed"
        await_all(start_landing(self.spark, self.log, landing_path))

        def run_job(spec: AlertSpec) -> WriteResult:
            first_dir, second_dir = (
                f"{landing_path}/{topic.name}" for topic in spec.topics
            )
            output = self._alerts(spec)
            return run_alert_job(
                self.spark, spec, first_dir, second_dir, output, self.single_file
            )

        return run_concurrently(self.spark, (partial(run_job, spec) for spec in ALERTS))


def dataset_to_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the ingest pipeline on the source table and return alert counts per job and server."""
    pipeline = IngestPipeline(spark, output or unique_folder_path(spark, "chain"))
    pipeline.run_samples(read_repartitioned(spark, data_dir, "server_metrics"))
    return pipeline.summary()
