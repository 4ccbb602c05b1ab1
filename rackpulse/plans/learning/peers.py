"""Nearest-neighbour search and k-means clustering of servers by load profile."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    var_pop,
    when,
)

from rackpulse.functions.logic import all_of
from rackpulse.functions.numbers import sum_columns, is_finite
from rackpulse.model import METRIC_THRESHOLDS
from rackpulse.operators.neighbours import nearest_neighbours
from rackpulse.operators.quantiles import LOWER_MEDIAN, exact_percentiles
from rackpulse.session import cached, run_concurrently
from rackpulse.sources.outputs import write_and_read_parquet
from rackpulse.sources.tables import read_samples
from rackpulse.sources.workspace import unique_folder_path, materialize

_AXES = range(len(METRIC_THRESHOLDS))

# A few seeds suffice for well-separated clusters. If the within-cluster sum of squares exceeds
# this fraction of the total, k-means has many local optima, so more seeds are tried.
_CLEAR_CUT_SHARE = 0.18
_INITIAL_SEEDS = range(3)
_EXTRA_SEEDS = range(3, 15)


def build_load_profiles(samples: DataFrame, min_rows: int = 10) -> DataFrame:
    """Return each server's valid ``readings`` count and threshold-normalized median ``profile``."""
    valid = samples.filter(all_of(is_finite(metric) for metric in METRIC_THRESHOLDS))
    medians = exact_percentiles(
        valid, ["server_id"], list(METRIC_THRESHOLDS), {"median": LOWER_MEDIAN}
    )
    normalized_medians = (
        F.max(when(col("metric") == metric, col("median"))) / threshold
        for metric, threshold in METRIC_THRESHOLDS.items()
    )
    return (
        medians.filter(col("n") >= min_rows)
        .groupBy("server_id", col("n").alias("readings"))
        .agg(array(*normalized_medians).alias("profile"))
    )


def find_nearest_peers(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find each server's exact ``k`` nearest neighbours by Euclidean distance between profiles."""
    points = profiles.select(
        col("server_id").alias("id"), col("profile").alias("vector")
    )
    neighbours = nearest_neighbours(points, len(METRIC_THRESHOLDS), k)
    return neighbours.withColumnsRenamed({"id": "server_id", "peer": "peer_id"})


@dataclass(frozen=True, order=True)
class _KMeansFit:
    """A fitted k-means model, ordered by number of empty clusters and then by training cost."""

    unfilled: int
    cost: float
    model: KMeansModel = field(compare=False)


def _fit_best_model(
    weighted: DataFrame, k: int, total_sum_of_squares: float
) -> KMeansModel:
    """Run k-means with several seeds, selecting by fewest empty clusters and then lowest cost."""

    def fit(seed: int) -> _KMeansFit:
        kmeans = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, weightCol="count")
        # Each extreme outlier uses up an init step, so fewer steps could leave clusters empty.
        model = kmeans.setInitSteps(k).setPredictionCol("cluster_no").fit(weighted)
        num_empty = k - sum(size > 0 for size in model.summary.clusterSizes)
        return _KMeansFit(num_empty, model.summary.trainingCost, model)

    def fit_all(seeds: range) -> list[_KMeansFit]:
        return run_concurrently(
            weighted.sparkSession, (partial(fit, seed) for seed in seeds)
        )

    best = min(fit_all(_INITIAL_SEEDS))
    if best.unfilled or best.cost > _CLEAR_CUT_SHARE * total_sum_of_squares:
        best = min(best, *fit_all(_EXTRA_SEEDS))
    return best.model


def assign_clusters(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Add each profile's k-means cluster assignment as ``cluster_no``.

    If there are at most ``k`` distinct profiles, each gets its own cluster.
    """
    features = array_to_vector(col("profile"))
    with cached(
        profiles.groupBy("profile").count().withColumn("features", features)
    ) as weighted:
        first_profiles = sorted(
            row.profile for row in weighted.select("profile").take(k + 1)
        )
        if len(first_profiles) <= k:
            profile_array = lit(first_profiles).cast("array<array<double>>")
            cluster_no = array_position(profile_array, col("profile")) - 1
            return profiles.withColumn("cluster_no", cluster_no.cast("int"))
        variance = sum_columns(var_pop(col("profile")[axis]) for axis in _AXES)
        model = _fit_best_model(
            weighted, k, profiles.agg(variance * count("*")).first()[0]
        )
    return model.transform(profiles.withColumn("features", features)).drop("features")


def cluster_centres(assignments: DataFrame) -> DataFrame:
    """Return each cluster's size (``servers``) and centroid (``mean_profile``)."""
    mean_profile = array(*(avg(col("profile")[axis]) for axis in _AXES))
    return assignments.groupBy("cluster_no").agg(
        count("*").alias("servers"), mean_profile.alias("mean_profile")
    )


def cluster_servers_by_load(
    profiles: DataFrame, centroids_path: str, k: int = 5
) -> DataFrame:
    """Return each server's cluster and distance to its centroid, and write the centroids."""
    assignments = assign_clusters(materialize(profiles), k)
    centroids = write_and_read_parquet(cluster_centres(assignments), centroids_path)
    squared_diffs = (
        (col("profile")[axis] - col("mean_profile")[axis]) ** 2 for axis in _AXES
    )
    # The centroids have one small row per cluster, so they are safe to broadcast.
    return assignments.join(broadcast(centroids), "cluster_no").select(
        "server_id",
        "readings",
        "cluster_no",
        sqrt(sum_columns(squared_diffs)).alias("distance"),
    )


def similar_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each server's five nearest neighbours by load profile, for peer comparison."""
    return find_nearest_peers(build_load_profiles(read_samples(spark, data_dir)))


def server_load_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group servers into five clusters by load profile, to allow per-cluster alert thresholds."""
    profiles = build_load_profiles(read_samples(spark, data_dir))
    return cluster_servers_by_load(
        profiles, output or unique_folder_path(spark, "load-classes")
    )
