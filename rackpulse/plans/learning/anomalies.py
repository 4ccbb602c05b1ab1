"""Anomaly detection against per-server baselines, including load below the static thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
)

from rackpulse.functions.logic import all_of
from rackpulse.functions.numbers import sum_columns, is_finite
from rackpulse.functions.times import MINUTE, SECOND, as_timestamp, floor_to
from rackpulse.model import DEFAULT_DAY, METRICS
from rackpulse.operators.joins import join_summary
from rackpulse.operators.windows import server_window_spec, slot_means
from rackpulse.sources.tables import read_samples

# The 99.9th percentile of the chi-squared distribution with five degrees of freedom.
OUTLIER_SCORE = 20.515

_Z_MARGIN = 1e-6


def rolling_outliers(
    readings: DataFrame,
    metric: str,
    slot_seconds: int = 10,
    baseline_seconds: int = 300,
    min_slots: int = 6,
    min_stddev: float = 1.0,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return slots whose mean has an absolute per-server rolling z-score above ``z_threshold``."""
    lookback = server_window_spec().rangeBetween(
        -baseline_seconds * SECOND, -slot_seconds * SECOND
    )
    z_score = (col("slot_mean") - col("baseline_mean")) / col("baseline_spread")
    stddev = greatest(stddev_samp("slot_mean").over(lookback), lit(min_stddev))
    return (
        slot_means(readings, metric, slot_seconds)
        .select(
            "server_id",
            as_timestamp("start_us").alias("slot_start"),
            "slot_mean",
            avg("slot_mean").over(lookback).alias("baseline_mean"),
            stddev.alias("baseline_spread"),
            count("*").over(lookback).alias("slots"),
        )
        .withColumn("z_score", z_score)
        .filter(
            (col("slots") >= min_slots) & (F.abs("z_score") - z_threshold > _Z_MARGIN)
        )
        .drop("slots")
    )


def _subtract_terms(start: Column, terms: Sequence[Column]) -> Column:
    return start - sum_columns(terms) if terms else start


def fit_gaussians(
    samples: DataFrame, metrics: Sequence[str], ridge: float, min_rows: int
) -> DataFrame:
    """Fit each server's means (``mean_i``) and covariance Cholesky factor (``factor_i_j``)."""
    tril_indices = [(i, j) for i in range(len(metrics)) for j in range(i + 1)]
    fits = samples.groupBy("server_id").agg(
        count("*").alias("rows"),
        *(avg(metric).alias(f"mean_{i}") for i, metric in enumerate(metrics)),
        *(
            covar_pop(metrics[i], metrics[j]).alias(f"factor_{i}_{j}")
            for i, j in tril_indices
        ),
    )

    def residual(i: int, j: int) -> Column:
        products = [col(f"factor_{i}_{k}") * col(f"factor_{j}_{k}") for k in range(j)]
        return _subtract_terms(col(f"factor_{i}_{j}"), products)

    fits = fits.filter(col("rows") >= min_rows).drop("rows")
    for j in range(len(metrics)):
        pivot, rows_below = f"factor_{j}_{j}", range(j + 1, len(metrics))
        fits = fits.withColumn(pivot, sqrt(greatest(residual(j, j), lit(0.0)) + ridge))
        fits = fits.withColumns(
            {f"factor_{i}_{j}": try_divide(residual(i, j), pivot) for i in rows_below}
        )
    return fits


def score_mahalanobis_by_minute(
    samples: DataFrame,
    metrics: Sequence[str] = METRICS,
    ridge: float = 0.01,
    min_rows: int = 30,
    outlier_threshold: float = OUTLIER_SCORE,
) -> DataFrame:
    """Return the maximum squared Mahalanobis distance and outlier count per server and minute.

    Rows are whitened by forward substitution with their server's Cholesky factor, using column
    expressions, so neither fitting nor scoring has to collect a server's rows.
    """
    valid = samples.filter(all_of(is_finite(metric) for metric in metrics))
    fits = fit_gaussians(valid, metrics, ridge, min_rows)
    df = join_summary(valid, fits, ["server_id"])
    for i, metric in enumerate(metrics):
        solved_terms = [col(f"factor_{i}_{k}") * col(f"white_{k}") for k in range(i)]
        residual = _subtract_terms(col(metric) - col(f"mean_{i}"), solved_terms)
        df = df.withColumn(f"white_{i}", residual / col(f"factor_{i}_{i}"))
    score = sum_columns(
        col(f"white_{i}") * col(f"white_{i}") for i in range(len(metrics))
    )
    return (
        df.withColumn("score", score)
        .groupBy("server_id", floor_to("event_us", MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("readings"),
            F.max("score").alias("top_score"),
            count_if(col("score") > outlier_threshold).alias("outliers"),
        )
        .withColumn("minute_start", as_timestamp("minute_start"))
    )


def rolling_zscore_anomalies(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Detect CPU load anomalies by z-score against each server's previous five minutes."""
    return rolling_outliers(read_samples(spark, data_dir, day), "cpu_pct")


def multivariate_anomaly_scores(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Compute multivariate anomaly scores over all five metrics, per server and minute."""
    return score_mahalanobis_by_minute(read_samples(spark, data_dir, day))
