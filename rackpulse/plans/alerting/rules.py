"""Evaluate a table of two-metric alert rules in a single pass over the samples."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    col,
    explode,
    try_divide,
    when,
)

from rackpulse.functions.logic import all_of, first_match, is_true
from rackpulse.functions.numbers import is_finite
from rackpulse.functions.times import SECOND, as_timestamp
from rackpulse.model import DEFAULT_DAY, METRICS
from rackpulse.operators.joins import broadcast_if_small, estimate_size_bytes
from rackpulse.operators.readings import aggregate_by_slot
from rackpulse.operators.verdicts import label_breaches
from rackpulse.operators.windows import covering_window_starts
from rackpulse.sources.outputs import write_result
from rackpulse.sources.tables import read_samples, read_table
from rackpulse.sources.workspace import unique_folder_path

log = logging.getLogger(__name__)

# A mean must exceed its threshold by this tolerance so that summation order cannot raise an alert.
MARGIN = 1e-9

_PANE_SIZES_SECONDS = (60, 30, 20, 15, 10, 5, 2)
_SIDES = ("first", "second")


def _invalid_rule_reason() -> Column:
    """Return the first validation error for a rule, or null if the rule is valid."""
    checks = {
        "unknown_metric": all_of(
            col(f"{side}_metric").isin(*METRICS) for side in _SIDES
        ),
        "unknown_aggregate": col("agg_name").isin("avg", "max"),
        "bad_window": col("slide_seconds").between(1, col("window_seconds")),
        "bad_limit": is_finite("first_limit") & is_finite("second_limit"),
    }
    return first_match(
        (~is_true(condition), reason) for reason, condition in checks.items()
    )


def find_invalid_rules(rules: DataFrame) -> DataFrame:
    """Return the ``rule_id`` and first failure ``reason`` for each invalid rule."""
    return rules.select("rule_id", _invalid_rule_reason().alias("reason")).dropna(
        subset="reason"
    )


def _side_aggregate(side: str) -> Column:
    """Aggregate a window's panes into the mean or maximum of the rule's first or second metric."""

    def when_metric_matches(column: str) -> Column:
        return when(col("metric") == col(f"{side}_metric"), col(column))

    mean = try_divide(
        F.sum(when_metric_matches("total")), F.sum(when_metric_matches("readings"))
    )
    return when(col("agg_name") == "avg", mean).otherwise(
        F.max(when_metric_matches("max_value"))
    )


def evaluate_rules(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per valid rule, server and clock-aligned window in which the rule fires.

    Samples are pre-aggregated once, using the largest pane size compatible with every rule, before
    the join with the rules. Invalid rules are skipped; :func:`find_invalid_rules` lists them.
    """
    is_valid = _invalid_rule_reason().isNull()

    def is_compatible_pane_size(seconds: int) -> Column:
        is_divisible = (col("window_seconds") % seconds == 0) & (
            col("slide_seconds") % seconds == 0
        )
        return bool_and(~is_valid | is_divisible)

    size_bytes, pane_seconds = rules.agg(
        estimate_size_bytes(rules),
        first_match(
            (is_compatible_pane_size(seconds), seconds)
            for seconds in _PANE_SIZES_SECONDS
        ).otherwise(1),
    ).first()

    valid_rules = rules.filter(is_valid)
    rule_metric = explode(array_distinct(array("first_metric", "second_metric")))
    length_us, slide_us = (
        col(name).cast("long") * SECOND for name in ("window_seconds", "slide_seconds")
    )
    windows = (
        aggregate_by_slot(samples, pane_seconds)
        .join(
            broadcast_if_small(
                valid_rules.withColumn("metric", rule_metric), 2 * size_bytes
            ),
            "metric",
        )
        .withColumn(
            "start_us",
            explode(covering_window_starts(col("slot_us"), length_us, slide_us)),
        )
        .groupBy("server_id", "rule_id", "agg_name", "start_us")
        .agg(*(_side_aggregate(side).alias(f"{side}_value") for side in _SIDES))
        .dropna(subset=["first_value", "second_value"])
    )
    breach_flags = [
        col(f"{side}_value") - col(f"{side}_limit") > MARGIN for side in _SIDES
    ]
    labels = (col(f"{prefix}_label") for prefix in ("both", *_SIDES))
    return (
        windows.join(broadcast_if_small(valid_rules, size_bytes), "rule_id")
        .filter(breach_flags[0] | breach_flags[1])
        .select(
            "rule_id",
            "server_id",
            as_timestamp("start_us").alias("window_start"),
            "first_value",
            "second_value",
            label_breaches(*breach_flags, *labels).alias("alert"),
        )
    )


def rule_table_alerts(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    output: str | None = None,
) -> DataFrame:
    """Return the alerting windows for all valid rules and write the invalid rules to a table."""
    rules = read_table(spark, data_dir, "alert_rules")
    skipped = write_result(
        find_invalid_rules(rules), output or unique_folder_path(spark, "skipped-rules")
    )
    if skipped.rows:
        log.warning(
            "Skipping %d invalid alert rules, listed in %s", skipped.rows, skipped.path
        )
    return evaluate_rules(read_samples(spark, data_dir, day), rules)
