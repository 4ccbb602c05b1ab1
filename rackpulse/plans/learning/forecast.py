"""A regression that predicts each server's mean CPU load one minute ahead."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sqrt,
    stddev_pop,
    when,
)

from rackpulse.functions.numbers import is_finite
from rackpulse.functions.times import MINUTE, SECOND, as_timestamp, epoch_us, floor_to
from rackpulse.model import DEFAULT_DAY
from rackpulse.operators.windows import server_window_spec
from rackpulse.plans.learning.training import (
    TRAIN_CUTOFF,
    save_model,
    get_saved_model_path,
    linear_response,
    prepare_training_data,
)
from rackpulse.sources.tables import read_samples
from rackpulse.sources.workspace import unique_folder_path, materialize

# Exponential decay time constant: within a minute, weights fall by a factor of e per this much age.
_RECENCY_US = 8 * SECOND
_MIN_EXAMPLES = 10


def build_forecast_features(samples: DataFrame) -> DataFrame:
    """Build ``features`` for forecasting the next minute from each server minute with CPU readings.

    ``start_us`` is the target minute and ``previous_cpu`` the last observed mean; ``actual_cpu`` is
    null until the target minute has readings. The features are the recency-weighted load (momentum)
    and the server's running mean load (mean reversion), both as offsets from ``previous_cpu``.
    """
    clamped_cpu = least(greatest("cpu_pct", lit(0.0)), lit(100.0))
    recency_weight = exp(pmod("event_us", MINUTE) / _RECENCY_US)
    minute_stats = (
        samples.filter(is_finite("cpu_pct"))
        .groupBy("server_id", floor_to("event_us", MINUTE).alias("start_us"))
        .agg(
            avg("cpu_pct").alias("mean"),
            avg(clamped_cpu).alias("level"),
            (F.sum(clamped_cpu * recency_weight) / F.sum(recency_weight)).alias(
                "closing"
            ),
        )
    )
    window = server_window_spec()
    next_us = col("start_us") + MINUTE
    reference_levels = (col("closing"), avg("level").over(window))
    features = array(*(level - col("mean") for level in reference_levels))
    next_mean = when(
        lead("start_us").over(window) == next_us, lead("mean").over(window)
    )
    return minute_stats.select(
        "server_id",
        next_us.alias("start_us"),
        col("mean").alias("previous_cpu"),
        next_mean.alias("actual_cpu"),
        features.alias("features"),
    )


def train(examples: DataFrame) -> LinearRegressionModel | None:
    """Fit a ridge regression on minute-to-minute deltas; None if they are too few or constant."""
    training_df = prepare_training_data(
        examples, col("actual_cpu") - col("previous_cpu")
    )
    count, label_stddev = training_df.agg(F.count("*"), stddev_pop("label")).first()
    if count < _MIN_EXAMPLES or not label_stddev > 0:
        return None
    return LinearRegression(solver="normal", regParam=0.1, fitIntercept=False).fit(
        training_df
    )


def predict(features_df: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Add ``predicted_cpu``, falling back to the previous minute's mean if there is no model."""
    delta = lit(0.0) if model is None else linear_response(model)
    return features_df.withColumn("predicted_cpu", col("previous_cpu") + delta)


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the forecast and of a naive persistence baseline."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("actual_cpu")) ** 2))

    return predictions.agg(
        F.count("*").alias("minutes"),
        rmse("predicted_cpu").alias("rmse"),
        rmse("previous_cpu").alias("rmse_of_repeating"),
    )


def train_and_predict(samples: DataFrame, cutoff: datetime, output: str) -> DataFrame:
    """Train on the minutes before ``cutoff`` and forecast the later ones.

    The model is saved to ``<output>/model``, which must not already exist, and its evaluation
    metrics on the holdout minutes to ``<output>/quality``.
    """
    examples = materialize(build_forecast_features(samples).dropna(subset="actual_cpu"))
    is_training = col("start_us") < epoch_us(cutoff)
    model = train(examples.filter(is_training))
    predictions = predict(examples.filter(~is_training), model)
    save_model(model, evaluate(predictions), output)
    minute_start = as_timestamp("start_us").alias("minute_start")
    return predictions.select(
        "server_id", minute_start, "previous_cpu", "actual_cpu", "predicted_cpu"
    )


def predict_with_saved_model(samples: DataFrame, output: str) -> DataFrame:
    """Forecast each server's next-minute load with the model saved by :func:`train_and_predict`."""
    model = LinearRegressionModel.load(
        get_saved_model_path(samples.sparkSession, output)
    )
    return predict(build_forecast_features(samples), model).select(
        "server_id", as_timestamp("start_us").alias("minute_start"), "predicted_cpu"
    )


def forecast_cpu_load(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    output: str | None = None,
    train_until: time = TRAIN_CUTOFF,
) -> DataFrame:
    """Forecast each server's CPU load one minute ahead with a model trained on earlier minutes."""
    return train_and_predict(
        read_samples(spark, data_dir, day),
        datetime.combine(day, train_until),
        output or unique_folder_path(spark, "forecast-model"),
    )
