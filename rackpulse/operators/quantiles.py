"""Exact nearest-rank percentiles for groups of any size.

Percentile p is the value at ascending rank ceil(p * n / 100); percentile 0 is the minimum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    element_at,
    floor,
    greatest,
    lit,
    size,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from rackpulse.functions.logic import any_of
from rackpulse.functions.numbers import magnitude_bin
from rackpulse.operators.joins import join_summary
from rackpulse.operators.readings import collect_metric_values, unpivot_metrics
from rackpulse.operators.skew import fold_preceding, split_large_groups
from rackpulse.sources.workspace import materialize

LOWER_MEDIAN = 50


def _percentile_rank(percent: int) -> Column:
    return greatest(ceil(col("n") * percent / 100), lit(1))


def _contains_rank(percent: int) -> Column:
    preceding_count = col("before")
    return _percentile_rank(percent).between(
        preceding_count + 1, preceding_count + col("copies")
    )


def _find_target_bins(
    binned: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Find the bins containing a target rank, with their range and the value count ``before`` them.

    A bin of n values gets about sqrt(n) sub-bins (``slices``) of about sqrt(n) values each.
    """
    group_window = Window.partitionBy(*keys)
    frequency = col("copies")
    return (
        binned.groupBy(*keys, "bin")
        .agg(F.sum(frequency), F.min("value"), F.max("value"))
        .toDF(*keys, "bin", "copies", "low", "high")
        .withColumn(
            "before", F.sum(frequency).over(group_window.orderBy("bin")) - frequency
        )
        .withColumn("n", F.sum(frequency).over(group_window))
        .filter(any_of(map(_contains_rank, percentiles.values())))
        .withColumn("slices", ceil(sqrt(frequency)))
        .drop("copies")
    )


def _sub_bin_index() -> Column:
    relative_position = try_divide(col("value") - col("low"), col("high") - col("low"))
    return coalesce(floor(relative_position * col("slices")), lit(0))


def histogram_percentiles(
    values: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute each group's count ``n`` and percentiles of a finite ``value`` weighted by ``copies``.

    The first pass builds a fine-grained histogram to locate the bin of each target rank. The second
    counts each distinct value in those bins only, and ranks them by sub-bin because a single bin
    may contain an entire group. Only aggregated counts are shuffled or sorted.
    """
    binned = values.withColumn("bin", magnitude_bin(col("value")))
    bin_keys = [*keys, "bin"]
    value_counts = materialize(
        join_summary(binned, _find_target_bins(binned, keys, percentiles), bin_keys)
        .groupBy(*bin_keys, "n", "before", _sub_bin_index().alias("slice"), "value")
        .agg(F.sum("copies").alias("copies"))
    )
    running_aggregates = {"before_in_bin": (F.sum, "copies")}
    percentile_columns = (
        F.min(when(_contains_rank(percent), col("value"))).alias(name)
        for name, percent in percentiles.items()
    )
    return (
        fold_preceding(
            value_counts,
            bin_keys,
            "value",
            col("slice"),
            running_aggregates,
            distinct_order=True,
        )
        .withColumn("before", col("before") + coalesce("before_in_bin", lit(0)))
        .groupBy(*keys, "n")
        .agg(*percentile_columns)
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the count ``n`` and percentiles of finite values per group and ``metric`` with any.

    Small groups are sorted after one shuffle; large groups use a histogram. ``df`` is scanned
    more than once.
    """
    small_groups, large_groups = split_large_groups(df, keys)
    metric_keys = [*keys, "metric"]
    percentile_columns = (
        element_at("values", _percentile_rank(percent).cast("int")).alias(name)
        for name, percent in percentiles.items()
    )
    small_group_percentiles = (
        collect_metric_values(small_groups, keys, metrics)
        .withColumns({"n": size("values").cast("long"), "values": sort_array("values")})
        .select(*metric_keys, "n", *percentile_columns)
    )
    if large_groups is None:
        return small_group_percentiles
    values = unpivot_metrics(large_groups, keys, metrics).withColumn("copies", lit(1))
    return small_group_percentiles.unionByName(
        histogram_percentiles(values, metric_keys, percentiles)
    )
