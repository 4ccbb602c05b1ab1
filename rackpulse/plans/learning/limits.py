"""Tuning of alert thresholds to best separate labelled incidents from normal load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from rackpulse.functions.numbers import magnitude_bin
from rackpulse.model import DEFAULT_DAY, STANDARD_WINDOW
from rackpulse.operators.incidents import get_incident_windows
from rackpulse.operators.readings import unpivot_metrics
from rackpulse.operators.skew import fold_preceding
from rackpulse.operators.verdicts import aggregate_monitored_metrics
from rackpulse.sources.tables import read_samples, read_table
from rackpulse.sources.workspace import materialize

# An incident applies to a metric if its kind contains the metric's keyword.
INCIDENT_KIND_KEYWORDS = {
    "cpu_pct": "cpu",
    "mem_pct": "memory",
    "net_in": "network",
    "disk_io": "disk",
}

# Means this close may differ only due to summation order, so no threshold is placed between them.
_MIN_GAP = 1e-9


def label_windows(samples: DataFrame, incidents: DataFrame, day: date) -> DataFrame:
    """Return each window's ``value`` per ``metric``, labelled by ``in_incident`` (true or null)."""
    affected_metrics = array(
        *(
            when(col("kind").contains(keyword), metric)
            for metric, keyword in INCIDENT_KIND_KEYWORDS.items()
        )
    )
    metric_incidents = incidents.withColumn(
        "metric", explode(array_compact(affected_metrics))
    )
    positives = get_incident_windows(
        metric_incidents, STANDARD_WINDOW, day, keep=["metric"]
    )
    window_keys = ["server_id", "start_us"]
    examples = unpivot_metrics(
        aggregate_monitored_metrics(samples), window_keys, list(INCIDENT_KIND_KEYWORDS)
    )
    return examples.join(positives, [*window_keys, "metric"], "left")


def find_best_limits(examples: DataFrame) -> DataFrame:
    """Find the threshold that maximizes the F1 score for each metric with a positive example.

    Candidates are the midpoints between adjacent values, scored using running totals in descending
    order, plus one threshold below the minimum. Ties go to the highest threshold.
    """
    counts = materialize(
        examples.groupBy("metric", "value").agg(
            count("*").alias("examples"), count("in_incident").alias("positives")
        )
    )
    totals = counts.groupBy("metric").agg(
        F.sum("examples").alias("examples"),
        F.sum("positives").alias("positives"),
        F.min("value").alias("least"),
    )
    candidates = fold_preceding(
        counts.withColumn("from_top", -col("value")),
        keys=["metric"],
        order="from_top",
        block=magnitude_bin(col("from_top")),
        folds={
            "flagged": (F.sum, "examples"),
            "caught": (F.sum, "positives"),
            "next_value": (F.min, "value"),
        },
        distinct_order=True,
    ).select("metric", "value", "next_value", "flagged", "caught")

    def score_threshold(
        threshold: Column, true_pos_col: str, predicted_pos_col: str
    ) -> Column:
        f1 = 2 * col(true_pos_col) / (col(predicted_pos_col) + col("positives"))
        return struct(f1.alias("f1"), threshold.alias("learned_limit"))

    lowest_threshold = col("least") - greatest(F.abs("least"), lit(1.0))
    gap = col("next_value") - col("value")
    scored_candidate = greatest(
        when(
            gap > _MIN_GAP, score_threshold(col("value") + gap / 2, "caught", "flagged")
        ),
        score_threshold(lowest_threshold, "positives", "examples"),
    )
    # The totals have one small row per metric, so they are safe to broadcast.
    return (
        candidates.join(broadcast(totals.filter(col("positives") > 0)), "metric")
        .groupBy("metric", "examples", "positives")
        .agg(F.max(scored_candidate).alias("best"))
        .select("metric", "examples", "positives", "best.learned_limit", "best.f1")
    )


def learn_alert_thresholds(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Learn the four alert thresholds that maximize the F1 score on the recorded incidents."""
    incidents = read_table(spark, data_dir, "incident_labels")
    return find_best_limits(
        label_windows(read_samples(spark, data_dir, day), incidents, day)
    )
