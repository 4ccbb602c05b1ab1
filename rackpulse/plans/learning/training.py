"""Shared training utilities: the time-based train/test split, linear scoring and model saving."""

from __future__ import annotations

import logging
from datetime import time

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from rackpulse.functions.numbers import sum_columns
from rackpulse.session import run_concurrently
from rackpulse.sources import files
from rackpulse.sources.outputs import write_and_read_parquet

log = logging.getLogger(__name__)

TRAIN_CUTOFF = time(23, 10)


def prepare_training_data(examples: DataFrame, label: Column) -> DataFrame:
    """Return the ``features`` vector and double ``label`` columns that Spark ML expects."""
    features = array_to_vector(col("features")).alias("features")
    return examples.select(features, label.cast("double").alias("label"))


def linear_response(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Build a column expression for the model's linear predictor over the ``features`` array."""
    weights = enumerate(model.coefficients)
    return (
        sum_columns(col("features")[i] * float(weight) for i, weight in weights)
        + model.intercept
    )


def save_model(
    model: MLWritable | None, metrics_df: DataFrame, output_dir: str
) -> None:
    """Save a model to ``<output_dir>/model`` and its metrics row to ``<output_dir>/quality``."""
    if files.exists(metrics_df.sparkSession, f"{output_dir}/model"):
        raise FileExistsError(f"{output_dir} already holds a model")

    def write_model() -> None:
        if model is None:
            log.warning("Too little training data for a model; the fallback was used")
        else:
            model.save(f"{output_dir}/model")

    def write_metrics() -> None:
        metrics = write_and_read_parquet(metrics_df, f"{output_dir}/quality").first()
        log.info(
            "Held-out quality of the model in %s: %s", output_dir, metrics.asDict()
        )

    run_concurrently(metrics_df.sparkSession, (write_model, write_metrics))


def get_saved_model_path(spark: SparkSession, output_dir: str) -> str:
    """Return the path of the model written by :func:`save_model`, raising if it is missing."""
    files.require_path(spark, f"{output_dir}/model", "trained model")
    return f"{output_dir}/model"
