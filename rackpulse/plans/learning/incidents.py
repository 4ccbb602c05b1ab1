"""A classifier that predicts the probability of an incident per server and minute."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, time

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    lag,
    lit,
    tanh,
    when,
)

from rackpulse.functions.logic import is_true
from rackpulse.functions.numbers import finite
from rackpulse.functions.times import MINUTE, as_timestamp, epoch_us, floor_to
from rackpulse.model import DEFAULT_DAY, METRIC_THRESHOLDS, WindowShape
from rackpulse.operators.incidents import get_incident_windows
from rackpulse.operators.readings import is_out_of_range
from rackpulse.operators.windows import server_window_spec
from rackpulse.plans.learning.training import (
    TRAIN_CUTOFF,
    save_model,
    get_saved_model_path,
    linear_response,
    prepare_training_data,
)
from rackpulse.sources.tables import read_samples, read_table
from rackpulse.sources.workspace import unique_folder_path, materialize


def build_minute_features(samples: DataFrame) -> DataFrame:
    """Build ``features`` per server and minute from that server's readings up to the minute's end.

    Metrics are normalized by their thresholds. Each feature takes the maximum across metrics, so
    that the model generalizes from one incident type to the others.
    """

    def normalize(metric: str) -> Column:
        valid_value = when(~is_out_of_range(lit(metric), col(metric)), finite(metric))
        return valid_value / METRIC_THRESHOLDS[metric]

    def max_across_metrics(feature_fn: Callable[[str], Column]) -> Column:
        return coalesce(greatest(*map(feature_fn, METRIC_THRESHOLDS)), lit(0.0))

    lookback = server_window_spec().rowsBetween(Window.unboundedPreceding, -1)
    minute_stats = samples.groupBy(
        "server_id", floor_to("event_us", MINUTE).alias("start_us")
    ).agg(
        *(
            avg(tanh(normalize(metric))).alias(f"{metric}_load")
            for metric in METRIC_THRESHOLDS
        ),
        *(
            avg((normalize(metric) > 1).cast("int")).alias(f"{metric}_over")
            for metric in METRIC_THRESHOLDS
        ),
    )
    features = array(
        max_across_metrics(lambda m: col(f"{m}_load")),
        max_across_metrics(lambda m: col(f"{m}_over")),
        max_across_metrics(
            lambda m: col(f"{m}_load") - avg(f"{m}_load").over(lookback)
        ),
        max_across_metrics(
            lambda m: col(f"{m}_load") - lag(f"{m}_load").over(server_window_spec())
        ),
    )
    return minute_stats.select("server_id", "start_us", features.alias("features"))


def train(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression of ``in_incident`` on ``features``; None if a class is missing."""
    if examples.select("in_incident").distinct().count() < 2:
        return None
    training_df = prepare_training_data(examples, col("in_incident"))
    return LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(training_df)


def score(features_df: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add each minute's incident probability as ``score``, or 0.5 if there is no model."""
    if model is None:
        return features_df.withColumn("score", lit(0.5))
    return features_df.withColumn("score", 1 / (1 + exp(-linear_response(model))))


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with the class counts and, if both classes are present, the ROC AUC."""
    labelled = scored.select("score", col("in_incident").cast("double").alias("label"))
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
    positives = count_if("in_incident")
    negatives = count_if(~col("in_incident"))
    return scored.agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        when((positives > 0) & (negatives > 0), roc_auc).alias("roc_auc"),
    )


def train_and_score(
    samples: DataFrame, incidents: DataFrame, cutoff: datetime, output: str
) -> DataFrame:
    """Train on the day's minutes before ``cutoff`` and score the later ones.

    The model is saved to ``<output>/model``, which must not already exist, and its evaluation
    metrics on the holdout minutes to ``<output>/quality``.
    """
    labels = get_incident_windows(incidents, WindowShape(60, 60), cutoff.date())
    examples = materialize(
        build_minute_features(samples)
        .join(labels, ["server_id", "start_us"], "left")
        .withColumn("in_incident", is_true(col("in_incident")))
    )
    is_training = col("start_us") < epoch_us(cutoff)
    model = train(examples.filter(is_training))
    scored = score(examples.filter(~is_training), model)
    save_model(model, evaluate(scored), output)
    return scored.select(
        "server_id",
        as_timestamp("start_us").alias("minute_start"),
        "in_incident",
        "score",
    )


def score_with_saved_model(samples: DataFrame, output: str) -> DataFrame:
    """Score every server minute with the model saved by :func:`train_and_score`."""
    model = LogisticRegressionModel.load(
        get_saved_model_path(samples.sparkSession, output)
    )
    scored = score(build_minute_features(samples), model)
    return scored.select(
        "server_id", as_timestamp("start_us").alias("minute_start"), "score"
    )


def incident_classifier(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    output: str | None = None,
    train_until: time = TRAIN_CUTOFF,
) -> DataFrame:
    """Train on the incident labels before ``train_until`` and score the later server minutes."""
    return train_and_score(
        read_samples(spark, data_dir, day),
        read_table(spark, data_dir, "incident_labels"),
        datetime.combine(day, train_until),
        output or unique_folder_path(spark, "incident-model"),
    )
