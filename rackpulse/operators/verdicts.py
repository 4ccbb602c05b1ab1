"""Evaluate window aggregates against an alert's two thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from rackpulse.functions.logic import all_of, is_true
from rackpulse.functions.numbers import finite
from rackpulse.model import ALERTS, AlertSpec
from rackpulse.operators.pairing import alert_measures, pair_readings, union_sides
from rackpulse.operators.windows import Anchor, mean, peak, sliding_windows


def is_evaluable(spec: AlertSpec, prefix: str = "") -> Column:
    """Check whether a window has both aggregates; no alert fires if either is null."""
    return all_of(isnotnull(prefix + threshold.column) for threshold in spec.watches)


def breach_flags(spec: AlertSpec, prefix: str = "") -> tuple[Column, Column]:
    """Flag whether each aggregate exceeds its threshold; both are null if either aggregate is.

    A value equal to its threshold is not a breach. NaN exceeds every threshold.
    """
    first, second = (col(prefix + threshold.column) for threshold in spec.watches)
    evaluable = is_evaluable(spec, prefix)
    return when(evaluable, first > spec.first.limit), when(
        evaluable, second > spec.second.limit
    )


def is_alerting(spec: AlertSpec) -> Column:
    """Check whether a window triggers any of the alert's three labels."""
    first_breached, second_breached = breach_flags(spec)
    return is_true(first_breached | second_breached)


def label_breaches(
    first_breached: Column,
    second_breached: Column,
    both_label: object,
    first_label: object,
    second_label: object,
) -> Column:
    """Select a label based on which thresholds are breached; callers can chain ``otherwise``."""
    return (
        when(first_breached & second_breached, both_label)
        .when(first_breached, first_label)
        .when(second_breached, second_label)
    )


def alert_label(spec: AlertSpec, prefix: str = "") -> Column:
    """Return the window's alert label, or '' if it is normal or cannot be evaluated."""
    labels = (spec.both_label, spec.first.label, spec.second.label)
    return label_breaches(*breach_flags(spec, prefix), *labels).otherwise("")


def evaluate_alert_windows(
    first: DataFrame,
    second: DataFrame,
    spec: AlertSpec,
    anchor: Anchor = Anchor.FIRST_READING,
) -> DataFrame:
    """Pair two sets of readings and evaluate each window, aligned to the earliest pair by default.

    Returns ``server_id``, ``start_us``, the two unrounded aggregates and ``alert``, partitioned by
    server and not filtered by window rank.
    """
    pairs = pair_readings(union_sides(first, second, spec))
    windows = sliding_windows(pairs, alert_measures(spec), spec.window, anchor)
    return windows.withColumn("alert", alert_label(spec))


def aggregate_monitored_metrics(samples: DataFrame) -> DataFrame:
    """Aggregate each monitored metric per server and clock-aligned window, as its alert specifies.

    These are the values compared against thresholds, computed from finite values of wide samples.
    """
    measures = {
        threshold.metric: {"avg": mean, "max": peak}[spec.aggregate](
            finite(threshold.metric)
        )
        for spec in ALERTS
        for threshold in spec.watches
    }
    return sliding_windows(samples, measures)
