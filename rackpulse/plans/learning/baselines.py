"""Baseline mean and standard deviation per server and metric, using iterative sigma clipping.

Most servers are clipped in memory, with all iterations after a single shuffle. Servers with too
many rows use one distributed aggregation per iteration. Both paths give the same result.
A series whose variance could overflow is not clipped and gets a null mean and standard deviation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    pandas_udf,
    percentile_approx,
    size,
    sqrt,
    when,
)

from rackpulse.model import METRICS
from rackpulse.operators.joins import broadcast_if_small, checkpoint_with_size
from rackpulse.operators.readings import (
    collect_metric_values,
    unpivot_metrics,
    union_all,
)
from rackpulse.operators.skew import split_large_groups
from rackpulse.sources.tables import read_samples
from rackpulse.sources.workspace import materialize

_MAX_RANGE = 1e140

_SERIES_KEYS = ["server_id", "metric"]
_RESULT_TYPES = {
    "rounds": "int",
    "kept": "bigint",
    "discarded": "bigint",
    "baseline_mean": "double",
    "baseline_sd": "double",
}


@dataclass(frozen=True)
class SigmaClipConfig:
    """Settings for clipping at ``sigmas`` standard deviations plus ``margin`` from the mean."""

    sigmas: float = 3.0
    margin: float = 1e-9
    max_passes: int = 10
    min_values: int = 10


THREE_SIGMAS = SigmaClipConfig()


def sigma_clip(
    values: np.ndarray, sigmas: float, margin: float, max_passes: int
) -> tuple:
    """Clip a series; return (passes that clipped, kept count, discarded count, mean, stddev)."""
    if float(values.max()) - float(values.min()) > _MAX_RANGE:
        return 0, len(values), 0, np.nan, np.nan
    inliers, passes = values, 0
    while passes < max_passes and inliers.min() < inliers.max():
        next_inliers = inliers[
            np.abs(inliers - inliers.mean()) <= sigmas * inliers.std() + margin
        ]
        if len(next_inliers) == len(inliers):
            break
        inliers, passes = next_inliers, passes + 1
    baseline = (
        (inliers.mean(), inliers.std())
        if inliers.min() < inliers.max()
        else (inliers[0], 0.0)
    )
    return passes, len(inliers), len(values) - len(inliers), *baseline


def _clip_in_memory(
    samples: DataFrame, metrics: Sequence[str], config: SigmaClipConfig
) -> DataFrame:
    clip_args = (config.sigmas, config.margin, config.max_passes)

    @pandas_udf(", ".join(f"{name} {dtype}" for name, dtype in _RESULT_TYPES.items()))
    def sigma_clip_udf(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [sigma_clip(values, *clip_args) for values in series],
            columns=list(_RESULT_TYPES),
        )

    return (
        collect_metric_values(samples, ["server_id"], metrics)
        .where(size("values") >= config.min_values)
        .select(*_SERIES_KEYS, sigma_clip_udf("values").alias("baseline"))
        .select(*_SERIES_KEYS, "baseline.*")
    )


def _narrow_bounds(
    value_counts: DataFrame, bounds: DataFrame, config: SigmaClipConfig
) -> DataFrame:
    """Run one clipping pass: compute statistics between ``low`` and ``high``, and the next bounds.

    Values are shifted by ``centre``, a value from the series, for a numerically stable variance.
    """
    weight = col("copies")
    offset = col("value") - col("centre")
    min_val = F.min("value")
    max_val = F.max("value")
    count = F.sum(weight)
    shift = F.sum(offset * weight) / count
    variance = greatest(
        F.sum(offset * offset * weight) / count - shift * shift, lit(0.0)
    )
    mean = col("centre") + shift
    stddev = when(min_val < max_val, sqrt(variance)).otherwise(0.0)
    max_deviation = config.sigmas * stddev + config.margin
    low = greatest(min_val, mean - max_deviation)
    high = least(max_val, mean + max_deviation)
    is_safe_range = max_val - min_val <= _MAX_RANGE
    return (
        value_counts.join(bounds, _SERIES_KEYS)
        .where(col("value").between(col("low"), col("high")))
        .groupBy(*_SERIES_KEYS, "total", "centre")
        .agg(
            count.alias("kept"),
            (col("total") - count).alias("discarded"),
            when(is_safe_range, mean).alias("baseline_mean"),
            when(is_safe_range, stddev).alias("baseline_sd"),
            low.alias("low"),
            high.alias("high"),
            (
                is_safe_range
                & (min_val < max_val)
                & ((low > min_val) | (high < max_val))
            ).alias("discards"),
        )
    )


def _clip_by_aggregation(
    samples: DataFrame, metrics: Sequence[str], config: SigmaClipConfig
) -> DataFrame:
    """Sigma-clip by narrowing bounds over value counts, since inliers always form an interval."""
    value_counts = materialize(
        unpivot_metrics(samples, ["server_id"], metrics)
        .groupBy(*_SERIES_KEYS, "value")
        .agg(F.count("*").alias("copies"))
    )
    series_stats = value_counts.groupBy(*_SERIES_KEYS).agg(
        F.sum("copies").alias("total"),
        percentile_approx("value", 0.5, 100).alias("centre"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    initial = checkpoint_with_size(
        series_stats.where(col("total") >= config.min_values)
    )
    bounds, results = initial.rows, []
    for passes in range(config.max_passes + 1):
        state = materialize(
            _narrow_bounds(
                value_counts, broadcast_if_small(bounds, initial.size), config
            )
        )
        should_continue = col("discards") & lit(passes < config.max_passes)
        results.append(state.where(~should_continue).withColumn("rounds", lit(passes)))
        bounds = state.where(should_continue).select(*bounds.columns)
        if bounds.isEmpty():
            break
    return union_all(results).select(*_SERIES_KEYS, *_RESULT_TYPES)


def clipped_baselines(
    samples: DataFrame,
    metrics: Sequence[str] = METRICS,
    config: SigmaClipConfig = THREE_SIGMAS,
) -> DataFrame:
    """Return the sigma-clipped mean and stddev per server and metric with enough finite values."""
    small_groups, large_groups = split_large_groups(samples, ["server_id"])
    baselines = _clip_in_memory(small_groups, metrics, config)
    if large_groups is None:
        return baselines
    return baselines.unionByName(_clip_by_aggregation(large_groups, metrics, config))


def sigma_clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's baseline mean and standard deviation per metric, excluding outliers."""
    return clipped_baselines(read_samples(spark, data_dir))
