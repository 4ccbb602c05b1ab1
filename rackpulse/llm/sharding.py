"""Sharding by balanced label propagation (Ugander and Backstrom, 2013).

Documents that share a link are neighbours. Links are stored as memberships, so a group of a million
duplicates takes a million rows and is never expanded into pairs. In each iteration, linked
documents request a move to the shard with most of their neighbours, and quotas on those moves keep
every shard within its capacity. Documents without neighbours then fill the remaining slots.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    lit,
    nth_value,
    struct,
    when,
    xxhash64,
)

from rackpulse.llm.documents import select_and_cast
from rackpulse.llm.expressions import join_skewed_aggregate, with_shuffled_row_number
from rackpulse.sources.workspace import materialize_iteration

Route = tuple[int, int]

_PRIORITY_LEVELS = 16


def _balanced_shard_sizes(num_rows: int, shards: int) -> list[int]:
    return [num_rows // shards + (shard < num_rows % shards) for shard in range(shards)]


def allocate_move_quotas(
    demand: Mapping[Route, int], free_slots: Sequence[int]
) -> Counter[Route]:
    """Return the number of requested moves to allow for each (source, target) shard pair.

    Moves in opposite directions are paired as swaps, which need no spare capacity. Each shard's
    free slots, including those freed by outgoing moves, are then divided evenly among the source
    shards with pending requests.
    """
    quotas = Counter(
        {route: min(n, demand.get(route[::-1], 0)) for route, n in demand.items()}
    )
    free_slots = list(free_slots)
    for _ in range(len(free_slots)):
        pending_routes = sorted(
            route for route in demand if quotas[route] < demand[route]
        )
        if not any(free_slots[target] for _, target in pending_routes):
            break
        source_counts = Counter(target for _, target in pending_routes)
        for source, target in pending_routes:
            fair_share = -(-free_slots[target] // source_counts[target])
            granted = min(fair_share, demand[source, target] - quotas[source, target])
            quotas[source, target] += granted
            source_counts[target] -= 1
            free_slots[target] -= granted
            free_slots[source] += granted
    return +quotas


def _build_move_requests(
    memberships: DataFrame, assignments: DataFrame, closed_shards: set[int], seed: int
) -> DataFrame:
    """Return the documents requesting a move from ``shard`` to ``target``, with their ``gain``.

    The gain is the increase in the fraction of a document's neighbours that share its shard. Each
    document counts as one vote for its current shard. Ties are broken by a hash that its neighbours
    also use, so that two neighbours do not simply swap shards.
    """

    def is_open(shard_col: str) -> Column:
        return ~col(shard_col).isin(*closed_shards) if closed_shards else lit(True)

    def build_rank_key(votes: Column, shard_col: str) -> Column:
        tiebreaker = xxhash64("link", shard_col, lit(seed))
        fields = {
            "open": is_open(shard_col),
            "votes": votes,
            "lot": tiebreaker,
            "shard": col(shard_col),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    member_shards = memberships.join(assignments, "doc_id")
    link_window = Window.partitionBy("link").orderBy(desc("appeal"))
    link_window = link_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    best, second_best = (nth_value("appeal", rank).over(link_window) for rank in (1, 2))
    vote_counts = (
        member_shards.groupBy("link", "shard")
        .agg(build_rank_key(F.count("*"), "shard").alias("appeal"))
        .select(
            "link",
            "shard",
            (col("appeal.votes") - 1).alias("beside"),
            (F.sum("appeal.votes").over(link_window) - 1).alias("neighbours"),
            when(best["shard"] == col("shard"), second_best)
            .otherwise(best)
            .alias("rival"),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("beside", "neighbours")]
    candidate = struct(build_rank_key(col("votes"), "target").alias("to"), "link")
    best_candidates = (
        member_shards.join(vote_counts, ["link", "shard"])
        .groupBy("doc_id", "shard", col("rival.shard").alias("target"))
        .agg(
            F.sum("rival.votes").alias("votes"), F.min("link").alias("link"), *sum_exprs
        )
        .groupBy("doc_id", "shard")
        .agg(F.max(candidate).alias("best"), *sum_exprs)
        .select("doc_id", "shard", "beside", "neighbours", "best.*")
    )
    vote_gain = col("to.votes") - col("beside")
    wins_tiebreak = col("to") > build_rank_key(col("to.votes"), "shard")
    requests = best_candidates.filter(
        col("to.open") & ((vote_gain > 1) | ((vote_gain == 1) & wins_tiebreak))
    )
    gain = (vote_gain / col("neighbours")).alias("gain")
    return requests.select("doc_id", "shard", col("to.shard").alias("target"), gain)


def _apply_move_quotas(
    requests: DataFrame, quotas: Mapping[Route, int], num_docs: int
) -> DataFrame:
    """Keep the highest-gain requests on each route, up to its quota."""
    values_sql = ", ".join(
        f"({source}, {target}, {n}L)" for (source, target), n in quotas.items()
    )
    quotas_df = requests.sparkSession.sql(
        f"VALUES {values_sql} AS quotas(shard, target, quota)"
    )
    priority = floor((1 - col("gain")) * _PRIORITY_LEVELS)
    ranked = with_shuffled_row_number(
        requests, "turn", ["shard", "target"], ["doc_id"], num_docs, priority
    )
    return ranked.join(quotas_df, ["shard", "target"]).filter(
        col("turn") < col("quota")
    )


def _propagate_labels(
    memberships: DataFrame, capacities: Sequence[int], iterations: int
) -> tuple[DataFrame, list[int]]:
    """Return the ``shard`` of each linked document and the number of free slots per shard."""
    shards = len(capacities)
    num_docs = sum(capacities)
    numbered = with_shuffled_row_number(
        memberships.select("doc_id").distinct(), "card", [], ["doc_id"], num_docs
    )
    assignments = materialize_iteration(
        numbered.select("doc_id", (col("card") % shards).cast("int").alias("shard"))
    )
    free_slots = [
        capacity - used
        for capacity, used in zip(
            capacities, _balanced_shard_sizes(assignments.count(), shards)
        )
    ]
    closed_shards: set[int] = set()
    for iteration in range(iterations):
        requests = materialize_iteration(
            _build_move_requests(memberships, assignments, closed_shards, iteration)
        )
        route_counts = requests.groupBy("shard", "target").count().collect()
        demand = Counter(
            {(source, target): count for source, target, count in route_counts}
        )
        if not demand:
            break
        quotas = allocate_move_quotas(demand, free_slots)
        net_rejections: Counter[int] = Counter()
        for (source, target), requested in demand.items():
            free_slots[source] += quotas[source, target]
            free_slots[target] -= quotas[source, target]
            net_rejections[target] += requested - 2 * quotas[source, target]
        # Close shards that reject most requests, so the rejected documents converge on another one.
        closed_shards |= set(+net_rejections)
        if quotas:
            moves = (
                requests
                if quotas == demand
                else _apply_move_quotas(requests, quotas, num_docs)
            )
            with_targets = assignments.join(
                moves.select("doc_id", "target"), "doc_id", "left"
            )
            shard = coalesce("target", "shard").alias("shard")
            assignments = materialize_iteration(with_targets.select("doc_id", shard))
    return assignments, free_slots


def _find_shard_for_slot(
    slot: Column, slot_ends: Sequence[int], first_shard: int = 0
) -> Column:
    """Build a binary search expression for the first shard whose free slots end after ``slot``."""
    if len(slot_ends) == 1:
        return lit(first_shard)
    mid = len(slot_ends) // 2
    lower = _find_shard_for_slot(slot, slot_ends[:mid], first_shard)
    upper = _find_shard_for_slot(slot, slot_ends[mid:], first_shard + mid)
    return when(slot < slot_ends[mid - 1], lower).otherwise(upper)


def assign_shards(
    docs: DataFrame, links: DataFrame, shards: int, iterations: int = 12
) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every ``doc_id``, co-locating neighbours.

    ``links`` has a ``doc_id`` and an integer ``link``; a plain edge is a link with two members.
    Shard row counts differ by at most one, so a group larger than a shard spans several shards.
    Slots are numbered from 0 in shuffled order. All ties are broken by hashes of the ids, and the
    result does not depend on the partitioning.

    Null ids are dropped and duplicate ids count once. Null links, duplicate links and links to
    unknown documents are ignored, as are texts and all other columns. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    doc_ids = materialize_iteration(
        select_and_cast(docs, doc_id="long").dropna().distinct()
    )
    num_docs = doc_ids.count()
    valid_links = (
        select_and_cast(links, doc_id="long", link="long")
        .dropna()
        .join(doc_ids, "doc_id")
        .distinct()
    )
    shared_links = valid_links.groupBy("link").count().filter(col("count") > 1)
    memberships = materialize_iteration(
        join_skewed_aggregate(valid_links, shared_links, "link", "left_semi")
    )
    assignments, free_slots = _propagate_labels(
        memberships, _balanced_shard_sizes(num_docs, shards), iterations
    )

    unlinked = with_shuffled_row_number(
        doc_ids.join(assignments, "doc_id", "left_anti"),
        "place",
        [],
        ["doc_id"],
        num_docs,
    )
    shard = _find_shard_for_slot(col("place"), list(accumulate(free_slots))).alias(
        "shard"
    )
    all_assignments = materialize_iteration(
        assignments.unionByName(unlinked.select("doc_id", shard))
    )
    return with_shuffled_row_number(
        all_assignments, "slot", ["shard"], ["doc_id"], num_docs
    )
