"""Telemetry data model: topics, metrics, window specs and the two standard alerts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date
from typing import Literal

# Landed readings only have a time of day. Reports assign them this date by default.
DEFAULT_DAY = date(2025, 3, 11)

# Sentinel server_id for fleet-wide rows in reports that also have per-server rows.
FLEET_ID = ""

# Every message and every landed record starts with these two fields.
TEXT_FIELDS = ("ts", "server_id")


@dataclass(frozen=True)
class Topic:
    """A broker topic, the metrics in its messages and its landing table."""

    name: str
    table: str
    metrics: tuple[str, ...]
    value_type: Literal["float", "double"]

    @property
    def fields(self) -> tuple[str, ...]:
        """Ordered payload field names, which are also the columns of a landed file."""
        return (*TEXT_FIELDS, *self.metrics)

    def schema(self, value_type: str | None = None) -> str:
        """Return the landed file's DDL schema; ``value_type`` overrides the metric type."""
        metric_fields = (
            f"{metric} {value_type or self.value_type}" for metric in self.metrics
        )
        return ", ".join(["ts string", "server_id string", *metric_fields])


CPU = Topic("topic-cpu", "cpu_readings", ("cpu_pct",), "float")
MEM = Topic("topic-mem", "mem_readings", ("mem_pct",), "float")
NET = Topic("topic-net", "net_readings", ("net_in", "net_out"), "double")
DISK = Topic("topic-disk", "disk_readings", ("disk_io",), "double")

TOPICS = (CPU, MEM, NET, DISK)
TOPIC_NAMES = tuple(topic.name for topic in TOPICS)
TOPIC_OF_METRIC = {metric: topic for topic in TOPICS for metric in topic.metrics}
METRICS = tuple(TOPIC_OF_METRIC)
SAMPLE_FIELDS = (*TEXT_FIELDS, *METRICS)
PERCENTAGES = ("cpu_pct", "mem_pct")


@dataclass(frozen=True)
class WindowShape:
    """Half-open sliding windows of length ``seconds`` that start every ``slide_seconds``."""

    seconds: int = 30
    slide_seconds: int = 10

    def __post_init__(self) -> None:
        if not 0 < self.slide_seconds <= self.seconds:
            raise ValueError(
                f"The slide must be positive and at most the window's length: {self}"
            )

    @property
    def pane_seconds(self) -> int:
        """Pane length: the longest interval that divides both the window length and the slide."""
        return math.gcd(self.seconds, self.slide_seconds)


STANDARD_WINDOW = WindowShape()


@dataclass(frozen=True)
class MetricThreshold:
    """An alert metric with its threshold, output column and label when it alone breaches."""

    metric: str
    limit: float
    column: str
    label: str

    @property
    def topic(self) -> Topic:
        return TOPIC_OF_METRIC[self.metric]


@dataclass(frozen=True)
class AlertSpec:
    """A two-metric threshold alert over sliding windows.

    ``rounding`` selects whether rounding ties are determined from the exact binary value or the
    shortest decimal representation. ``first_rank`` and ``last_rank`` select each server's windows
    for the output table; a ``last_rank`` of None means no upper bound. ``absent_is_zero`` controls
    whether a message with a missing metric is read as 0 or treated as invalid.
    """

    name: str
    first: MetricThreshold
    second: MetricThreshold
    both_label: str
    aggregate: Literal["avg", "max"]
    rounding: Literal["binary", "decimal"]
    absent_is_zero: bool
    window: WindowShape = STANDARD_WINDOW
    first_rank: int = 3
    last_rank: int | None = 722

    @property
    def watches(self) -> tuple[MetricThreshold, MetricThreshold]:
        return (self.first, self.second)

    @property
    def topics(self) -> tuple[Topic, Topic]:
        return (self.first.topic, self.second.topic)


# Thresholds and labels for the two standard alerts.
CPU_MEM = AlertSpec(
    name="cpu_mem",
    first=MetricThreshold("cpu_pct", 83.45, "avg_cpu", "CPU spike suspected"),
    second=MetricThreshold("mem_pct", 78.92, "avg_mem", "Memory saturation suspected"),
    both_label="High CPU + Memory stress",
    aggregate="avg",
    rounding="binary",
    absent_is_zero=False,
)
NET_DISK = AlertSpec(
    name="net_disk",
    first=MetricThreshold("net_in", 4149.79, "max_net_in", "Possible DDoS"),
    second=MetricThreshold("disk_io", 1925.47, "max_disk_io", "Disk thrash suspected"),
    both_label="Network flood + Disk thrash suspected",
    aggregate="max",
    rounding="decimal",
    absent_is_zero=True,
)

ALERTS = (CPU_MEM, NET_DISK)
METRIC_THRESHOLDS = {
    threshold.metric: threshold.limit for spec in ALERTS for threshold in spec.watches
}
