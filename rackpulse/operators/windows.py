"""Sliding event-time windows per server.

Readings are pre-aggregated into panes, the intervals between adjacent window boundaries, and only
the panes are exploded into the windows that cover them (Li et al., "No pane, no gain", 2005).
Panes are shuffled by server and time to avoid skew from high-volume servers. The subsequent shuffle
by server moves one row per pane, 8,640 a day regardless of how often the server reports.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from rackpulse.functions.numbers import is_finite
from rackpulse.functions.times import SECOND, floor_to
from rackpulse.model import STANDARD_WINDOW, WindowShape

AggregateFunction = Callable[[Column | str], Column]


class Anchor(Enum):
    """The origin that window start times are aligned to."""

    CLOCK = auto()
    FIRST_READING = auto()
    FIRST_READING_OF_SERVER = auto()


@dataclass(frozen=True)
class Measure:
    """An aggregate that supports partial aggregation.

    Each part pairs an input expression with an aggregate function, such as sum or max, that can
    also merge its own partial results. ``finish`` computes the final value from the merged parts.
    """

    parts: tuple[tuple[Column, AggregateFunction], ...]
    finish: Callable[..., Column] = lambda aggregated: aggregated

    def in_one_step(self) -> Column:
        """Return the measure as a single aggregate expression."""
        return self.finish(*(agg_func(value) for value, agg_func in self.parts))


def total(value: Column) -> Measure:
    """Return a measure that sums the values."""
    return Measure(((value, F.sum),))


def row_count() -> Measure:
    """Return a measure that counts rows."""
    return total(lit(1))


def peak(value: Column) -> Measure:
    """Return a measure for the maximum value, ignoring nulls."""
    return Measure(((value, F.max),))


def minimum(value: Column) -> Measure:
    """Return a measure for the minimum value, ignoring nulls."""
    return Measure(((value, F.min),))


def ratio(numerator: Column, denominator: Column) -> Measure:
    """Return a measure for the ratio of two sums, which is null if the denominator sums to 0."""
    return Measure(((numerator, F.sum), (denominator, F.sum)), try_divide)


def mean(value: Column) -> Measure:
    """Return a measure for the double-precision mean, ignoring nulls."""
    return ratio(value.cast("double"), value.isNotNull().cast("long"))


def server_window_spec(time_column: str = "start_us") -> WindowSpec:
    """Partition by server and order by time. Intended for time-bucketed rows, not raw readings."""
    return Window.partitionBy("server_id").orderBy(time_column)


def covering_window_starts(
    time_us: Column,
    length_us: Column | int,
    slide_us: Column | int,
    origin_us: Column | None = None,
) -> Column:
    """Return an array of the start times of all half-open windows that contain ``time_us``."""
    first_start_us = floor_to(time_us - length_us, slide_us, origin_us) + slide_us
    return sequence(first_start_us, time_us, lit(slide_us).cast("long"))


def _first_second(df: DataFrame) -> Column:
    """Return the earliest event time, truncated to the second, as a scalar subquery.

    Taking the minimum of a struct, rather than of the time alone, makes the subquery read the same
    columns as the main query. Spark can then reuse the upstream scans and shuffle for both.
    """
    value_columns = [
        name for name in df.columns if name not in ("event_us", "server_id")
    ]
    min_event_us = F.min(struct("event_us", *value_columns))["event_us"]
    return df.agg(floor_to(min_event_us, SECOND)).scalar()


def _aggregate_panes(
    df: DataFrame, agg_exprs: list[Column], window_spec: WindowShape, anchor: Anchor
) -> DataFrame:
    """Aggregate by server and pane and add ``origin_us``. The result is partitioned by server."""
    if anchor is Anchor.FIRST_READING_OF_SERVER:
        return (
            df.groupBy("server_id", floor_to("event_us", SECOND).alias("pane_us"))
            .agg(*agg_exprs)
            .withColumn(
                "origin_us", F.min("pane_us").over(Window.partitionBy("server_id"))
            )
        )
    origin_us = _first_second(df) if anchor is Anchor.FIRST_READING else lit(0)
    pane_us = floor_to("event_us", window_spec.pane_seconds * SECOND, col("origin_us"))
    return (
        df.withColumn("origin_us", origin_us)
        .groupBy("server_id", "origin_us", pane_us.alias("pane_us"))
        .agg(*agg_exprs)
        .repartition("server_id")
    )


def sliding_windows(
    readings: DataFrame,
    measures: Mapping[str, Measure],
    window_spec: WindowShape = STANDARD_WINDOW,
    anchor: Anchor = Anchor.CLOCK,
) -> DataFrame:
    """Return ``server_id``, ``start_us`` and the measures for each server and non-empty window.

    Windows start at clock multiples of the slide, or are aligned to the time of the reading that
    ``anchor`` selects, truncated to the second. The result is partitioned by server, so per-server
    ranks, lags and totals need no further shuffle.
    """
    input_exprs, partial_aggs, final_aggs = [], [], []
    for name, measure in measures.items():
        merged_parts = []
        for index, (value, agg_func) in enumerate(measure.parts):
            part_name = f"_{name}_{index}"
            merged_parts.append(agg_func(part_name))
            input_exprs.append(value.alias(part_name))
            partial_aggs.append(merged_parts[-1].alias(part_name))
        final_aggs.append(measure.finish(*merged_parts).alias(name))

    window_starts = covering_window_starts(
        col("pane_us"),
        window_spec.seconds * SECOND,
        window_spec.slide_seconds * SECOND,
        col("origin_us"),
    )
    return (
        _aggregate_panes(
            readings.select("server_id", "event_us", *input_exprs),
            partial_aggs,
            window_spec,
            anchor,
        )
        .withColumn("start_us", explode(window_starts))
        .groupBy("server_id", "start_us")
        .agg(*final_aggs)
    )


def slot_means(readings: DataFrame, metric: str, slot_seconds: int) -> DataFrame:
    """Average finite values per server and clock-aligned slot as ``slot_mean``; omit empty slots."""
    start_us = floor_to("event_us", slot_seconds * SECOND).alias("start_us")
    grouped = readings.filter(is_finite(metric)).groupBy("server_id", start_us)
    return grouped.agg(avg(metric).alias("slot_mean"))


def rank_windows(windows: DataFrame) -> DataFrame:
    """Add ``window_rank``, the 1-based row number per server, ordered by window start."""
    return windows.withColumn("window_rank", row_number().over(server_window_spec()))


def trim_by_rank(
    windows: DataFrame, first_rank: int, last_rank: int | None
) -> DataFrame:
    """Keep each server's windows in an inclusive rank range, open-ended if ``last_rank`` is None."""
    rank = col("window_rank")
    in_range = (
        rank >= first_rank if last_rank is None else rank.between(first_rank, last_rank)
    )
    return rank_windows(windows).filter(in_range).drop("window_rank")


def trim_warmup(windows: DataFrame) -> DataFrame:
    """Drop windows that start before ``since_us``, the second of their server's first reading.

    The input must include ``first_us``, the time of each window's earliest reading.
    """
    since_us = floor_to(F.min("first_us").over(server_window_spec()), SECOND)
    return windows.withColumn("since_us", since_us).filter(
        col("start_us") >= col("since_us")
    )


def assign_run_numbers(
    df: DataFrame, window_spec: WindowSpec, continues: Column
) -> DataFrame:
    """Add ``run_no``, a gaps-and-islands ID that increments where ``continues`` is false or null."""
    cumulative_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_start_flag = when(continues, 0).otherwise(1)
    return df.withColumn("run_no", run_start_flag).withColumn(
        "run_no", F.sum("run_no").over(cumulative_window)
    )
