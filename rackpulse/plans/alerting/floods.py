"""Detect groups of servers that are repeatedly hit by simultaneous network floods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from rackpulse.functions.logic import is_true
from rackpulse.functions.numbers import is_finite
from rackpulse.functions.times import SECOND, floor_to
from rackpulse.model import DEFAULT_DAY, METRIC_THRESHOLDS, NET
from rackpulse.operators.components import connected_components
from rackpulse.operators.joins import join_summary
from rackpulse.operators.windows import server_window_spec
from rackpulse.sources.tables import read_readings
from rackpulse.sources.workspace import materialize, materialize_iteration

# Maximum number of candidate slots tried when extending a slot set in the trial pass.
_TRIAL_CHOICES = 2


def find_onset_slots(
    readings: DataFrame,
    metric: str,
    threshold: float,
    quiet_seconds: int = 60,
    slot_seconds: int = 10,
) -> DataFrame:
    """Return ``server_id`` and ``start_us`` for each slot where a breach follows a quiet period.

    A server's onsets are more than ``quiet_seconds`` apart, so the time span bounds their count.
    """
    if quiet_seconds < slot_seconds:
        raise ValueError("The quiet stretch must be at least one slot long")
    gap_us = col("first_us") - lag("last_us").over(server_window_spec())
    return (
        readings.filter(is_finite(metric) & (col(metric) > threshold))
        .groupBy(
            "server_id", floor_to("event_us", slot_seconds * SECOND).alias("start_us")
        )
        .agg(F.min("event_us").alias("first_us"), F.max("event_us").alias("last_us"))
        .withColumn("is_onset", ~is_true(gap_us <= quiet_seconds * SECOND))
        .filter("is_onset")
        .select("server_id", "start_us")
    )


def _with_leaders(onsets: DataFrame, min_shared: int) -> DataFrame:
    """Return each server's shared ``slots``, sorted by ascending frequency, and its ``leader``.

    Servers are grouped by their ``min_shared`` most frequent slots. The leader of each group is the
    server with the most slots.
    """
    slot_counts = onsets.groupBy("start_us").count().filter(col("count") > 1)
    slots_by_frequency = sort_array(collect_list(struct("count", "start_us")))[
        "start_us"
    ]
    servers = materialize(
        join_summary(onsets, slot_counts, ["start_us"])
        .groupBy("server_id")
        .agg(slots_by_frequency.alias("slots"))
        .filter(size("slots") >= min_shared)
        .withColumn("commonest", F.slice("slots", -min_shared, min_shared))
    )
    leader = F.max(struct(size("slots"), "server_id", "slots")).alias("leader")
    return join_summary(
        servers, servers.groupBy("commonest").agg(leader), ["commonest"]
    )


def _extend_slot_sets(slot_sets: DataFrame, num_candidates: Column) -> DataFrame:
    """Emit one row for each of the first ``num_candidates`` slots, appending it to ``shared``.

    Each row keeps only the subsequent slots. The explode has a high fan-out, so the input is first
    repartitioned across all cores.
    """
    num_partitions = slot_sets.sparkSession.sparkContext.defaultParallelism
    exploded = slot_sets.repartition(num_partitions).select(
        "*", posexplode(F.slice("slots", 1, num_candidates))
    )
    return exploded.select(
        "server_id",
        array_append("shared", col("col")).alias("shared"),
        F.slice("slots", col("pos") + 2, size("slots")).alias("slots"),
    )


def _filter_shared_sets(slot_sets: DataFrame) -> DataFrame:
    """Keep slot sets shared by multiple servers, adding the lowest server ID as ``first_holder``."""
    slot_sets = materialize_iteration(slot_sets)
    id_bounds = F.min("server_id").alias("first_holder"), F.max("server_id").alias(
        "last_holder"
    )
    shared_sets = (
        slot_sets.groupBy("shared").agg(*id_bounds).filter("first_holder < last_holder")
    )
    return join_summary(slot_sets, shared_sets.drop("last_holder"), ["shared"])


def _build_edges(slot_sets: DataFrame) -> DataFrame:
    shared_sets = _filter_shared_sets(slot_sets.select("server_id", "shared"))
    return shared_sets.select("server_id", "first_holder").toDF("a", "b")


def build_shared_onset_edges(onsets: DataFrame, min_shared: int = 3) -> DataFrame:
    """Build edges ``(a, b)`` that connect servers sharing at least ``min_shared`` onsets.

    A flood that hits n servers produces O(n^2) pairs, so pairs are never enumerated. Instead,
    servers with the same ``min_shared`` slots are linked to the lowest server ID among them, which
    yields the same connected components. Slot sets are extended one slot at a time, and sets found
    on only one server are pruned (as in Apriori).

    Every server is already linked to its leader, so it skips subsets of the leader's slots. Servers
    repeatedly hit by the same floods therefore generate very few candidate sets.

    A trial pass with a few sets per onset runs first. Each component it finds is contracted to one
    node, so only sets that could still merge two components are fully expanded. The denser the
    onsets, the more servers the trial pass connects.
    """
    if min_shared < 1:
        raise ValueError("Linked servers must share at least one onset")
    servers = _with_leaders(onsets, min_shared)
    last_non_leader_slot = try_element_at(
        array_except("slots", "leader.slots"), lit(-1)
    )
    num_candidates = when(col("server_id") == col("leader.server_id"), size("slots"))
    num_candidates = num_candidates.otherwise(
        array_position("slots", last_non_leader_slot).cast("int")
    )

    empty_sets = servers.withColumn("shared", array().cast("array<bigint>"))
    slot_sets = trial_sets = materialize_iteration(
        _extend_slot_sets(empty_sets, num_candidates)
    )
    for _ in range(1, min_shared):
        trial_sets = _extend_slot_sets(trial_sets, lit(_TRIAL_CHOICES))
    leader_edges = servers.select("server_id", "leader.server_id").toDF("a", "b")
    trial_components = materialize_iteration(
        connected_components(leader_edges.union(_build_edges(trial_sets)))
    )

    slot_sets = slot_sets.join(
        trial_components.toDF("server_id", "component"), "server_id", "left"
    ).select(coalesce("component", "server_id").alias("server_id"), "shared", "slots")
    for set_size in range(1, min_shared):
        candidate_sets = slot_sets.filter(size("slots") >= min_shared - set_size)
        slot_sets = _extend_slot_sets(
            _filter_shared_sets(candidate_sets), size("slots")
        )
    return trial_components.toDF("a", "b").union(_build_edges(slot_sets))


def find_flood_groups(
    readings: DataFrame,
    metric: str = "net_in",
    threshold: float = METRIC_THRESHOLDS["net_in"],
    min_shared: int = 3,
) -> DataFrame:
    """Return each connected server with its onset count, group size and group name (lowest ID)."""
    onsets = materialize(find_onset_slots(readings, metric, threshold))
    members = materialize(
        connected_components(build_shared_onset_edges(onsets, min_shared))
        .withColumnRenamed("node", "server_id")
        .join(onsets.groupBy("server_id").agg(count("*").alias("onsets")), "server_id")
    )
    groups = members.groupBy("component").agg(
        F.min("server_id").alias("group_name"), count("*").alias("group_size")
    )
    enriched_members = join_summary(members, groups, ["component"])
    return enriched_members.select("server_id", "group_name", "group_size", "onsets")


def co_flooding_groups(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Group servers connected, directly or transitively, by three or more shared flood onsets."""
    return find_flood_groups(read_readings(spark, data_dir, NET, day))
