"""Near-duplicate clustering with banded DartMinHash signatures (LSH) and exact verification.

Each document is represented by its word shingles, weighted by frequency. Documents that match on a
signature band form a candidate group, keyed by its smallest document id, the pivot. Groups are
compared within tasks that emit one edge per member, so pairs are never materialized as rows.

A group too large for one task is first salted into slices that each include the pivot, which
resolves any number of its near duplicates. Unresolved documents are regrouped by an exact prefix
filter, which separates documents that only share a common passage, and then compared in tiles
(pairs of slices). Group sizes are never capped.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rackpulse.llm.arrays import (
    sizes_to_offsets,
    mix64,
    mix64_with_seed,
    chunk_by_size,
    window_hashes,
)
from rackpulse.llm.batches import (
    SUB_BATCH_BYTES,
    Columns,
    arrow_schema,
    map_texts,
    get_utf8_texts,
)
from rackpulse.llm.darts import compute_dart_minhash, expand_unit_regions
from rackpulse.llm.documents import get_document_texts
from rackpulse.llm.expressions import join_skewed_aggregate
from rackpulse.llm.words import WordSpans
from rackpulse.operators.components import connected_components
from rackpulse.operators.joins import checkpoint_with_size
from rackpulse.sources.workspace import materialize_iteration

_SIGNATURE_SCHEMA = "doc_id bigint, content binary, load bigint, keys array<bigint>"
_COMPARISON_SCHEMA = "doc_id bigint, leader bigint, load bigint, keys array<bigint>"

# A document's cost (``load``) is its shingle count. This floor bounds the documents per slice.
_MIN_DOC_COST = 1_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with similarity s is missed with probability (1 - s^rows)^bands. With the defaults, that
    is three in a million at the threshold and less than one in a trillion for s >= 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError("The threshold must be in (0, 1] and all sizes positive")


DEFAULT_SIMILARITY = SimilarityConfig()


def _build_shingle_sets(texts: list[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return each text's weighted shingles as unit regions; a short text yields one shingle."""
    shingle_sets = []
    for batch_start, batch_end in chunk_by_size(
        [len(text) for text in texts], SUB_BATCH_BYTES
    ):
        words = WordSpans(texts[batch_start:batch_end])
        hashes = words.hashes()
        for start, stop in pairwise(words.bounds.tolist()):
            shingles = window_hashes(
                hashes[start:stop], max(1, min(shingle_size, stop - start))
            )
            shingle_sets.append(
                expand_unit_regions(*np.unique(shingles, return_counts=True))
            )
    return shingle_sets


def _estimate_costs(shingle_sets: list[np.ndarray]) -> list[int]:
    return [max(_MIN_DOC_COST, len(regions)) for regions in shingle_sets]


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle set digest (``content``) and LSH band ``keys``."""
    num_hashes = similarity.bands * similarity.rows

    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        shingle_sets = _build_shingle_sets(
            get_utf8_texts(batch), similarity.shingle_words
        )
        signatures = np.array(
            [compute_dart_minhash(regions, num_hashes) for regions in shingle_sets]
        )
        bands = mix64_with_seed(signatures, np.arange(num_hashes)).reshape(
            len(shingle_sets), similarity.bands, -1
        )
        return {
            "doc_id": batch["doc_id"],
            "content": [
                hashlib.sha256(regions).digest()[:16] for regions in shingle_sets
            ],
            "load": _estimate_costs(shingle_sets),
            "keys": list(bands.sum(axis=2).view(np.int64)),
        }

    return map_texts(texts, compute_batch_signatures, _SIGNATURE_SCHEMA)


def _find_representatives(
    shingle_sets: list[np.ndarray], threshold: float
) -> np.ndarray:
    """Return the smallest index in each set's connected component of the similarity graph."""
    sizes = np.array([len(regions) for regions in shingle_sets])
    offsets = sizes_to_offsets(sizes)
    codes = (
        pa.array(np.concatenate(shingle_sets))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.intp)
    )
    representatives = np.full(len(shingle_sets), -1)
    for root in range(len(shingle_sets)):
        if representatives[root] >= 0:
            continue
        representatives[root], stack = root, [root]
        while stack and representatives.min() < 0:
            current = stack.pop()
            in_current = np.zeros(len(codes), bool)
            in_current[codes[offsets[current] : offsets[current + 1]]] = True
            overlaps = np.diff(
                np.searchsorted(np.flatnonzero(in_current[codes]), offsets)
            )
            is_similar = (
                overlaps / np.maximum(sizes + sizes[current] - overlaps, 1) >= threshold
            )
            neighbors = np.flatnonzero(is_similar & (representatives < 0))
            representatives[neighbors] = root
            stack.extend(neighbors.tolist())
    return representatives


def _get_filter_prefix(
    regions: np.ndarray, pivot_regions: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a prefix of the set that is long enough to overlap every similar set's prefix.

    The pivot's regions sort last because they include those common to the whole group.
    """
    sorted_regions = regions[
        np.lexsort((regions, np.isin(regions, pivot_regions, assume_unique=True)))
    ]
    return sorted_regions[: len(regions) - int(threshold * len(regions)) + 1]


def _build_prefix_keys(
    shingle_sets: list[np.ndarray],
    representatives: np.ndarray,
    salt: np.ndarray,
    threshold: float,
) -> list[np.ndarray]:
    """Return the distinct salted prefix keys of each representative's cluster; others get none."""
    prefixes = [
        _get_filter_prefix(regions, shingle_sets[0], threshold)
        for regions in shingle_sets
    ]
    keys = (np.concatenate(prefixes) ^ salt).view(np.int64)
    key_owners = np.repeat(representatives, [len(prefix) for prefix in prefixes])
    return [np.unique(keys[key_owners == index]) for index in range(len(shingle_sets))]


def _compare_candidates(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare documents per ``pivot`` and ``part``, and assign each a representative (``leader``).

    The prefix filter ``keys`` are null unless the assignments are flagged ``unfinished``.
    """
    schema = arrow_schema(_COMPARISON_SCHEMA)

    def compare_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        doc_ids = group["doc_id"].to_numpy()
        shingle_sets = _build_shingle_sets(
            get_utf8_texts(group), similarity.shingle_words
        )
        representatives = _find_representatives(shingle_sets, similarity.threshold)
        keys = [None] * len(shingle_sets)
        if group["unfinished"][0].as_py():
            keys = _build_prefix_keys(
                shingle_sets,
                representatives,
                mix64(doc_ids[:1].view(np.uint64)),
                similarity.threshold,
            )
        return pa.table(
            [doc_ids, doc_ids[representatives], _estimate_costs(shingle_sets), keys],
            schema=schema,
        )

    # Broadcast the assignments if they are small, so non-candidate texts are never shuffled.
    checkpointed = checkpoint_with_size(
        assignments.select("pivot", "part", "unfinished", "doc_id")
    )
    candidates = texts.join(checkpointed.for_join(), "doc_id")
    return materialize_iteration(
        candidates.groupBy("pivot", "part").applyInArrow(
            compare_group, _COMPARISON_SCHEMA
        )
    )


def _build_candidate_groups(keyed_docs: DataFrame) -> DataFrame:
    """Map each document to the ``pivot`` of each of its keys that spans multiple clusters."""
    doc_keys = keyed_docs.select(
        "doc_id", "class_id", "load", explode("keys").alias("key")
    )
    pivots = (
        doc_keys.groupBy("key")
        .agg(
            F.min("doc_id").alias("pivot"),
            (F.min("class_id") < F.max("class_id")).alias("mixed"),
        )
        .filter("mixed")
    )
    members = join_skewed_aggregate(doc_keys, pivots, "key").select(
        "pivot", "doc_id", "class_id", "load"
    )
    return materialize_iteration(members.distinct())


def _doc_id_salt(num_slices_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(num_slices_col))


def _salt_candidate_groups(members: DataFrame, slice_load: int) -> DataFrame:
    """Assign each member to one slice of its group, and replicate the pivot to every slice."""
    slice_counts = members.groupBy("pivot").agg(
        ceil(F.sum("load") / slice_load).alias("slices")
    )
    all_slices = sequence(lit(0), col("slices") - 1)
    pivot_slices = when(col("doc_id") == col("pivot"), all_slices)
    return join_skewed_aggregate(members, slice_counts, "pivot").select(
        "pivot",
        "doc_id",
        explode(pivot_slices.otherwise(array(_doc_id_salt("slices")))).alias("part"),
        (col("slices") > 1).alias("unfinished"),
    )


def _tiles(members: DataFrame, slice_load: int) -> DataFrame:
    """Assign members to tiles (slice pairs) so that any two from different clusters share a tile.

    A group's highest-cost cluster gets dedicated slices, which need no comparison with each other.
    """
    cluster_costs = members.groupBy("pivot", "class_id").agg(
        F.sum("load").alias("load")
    )
    layout = cluster_costs.groupBy("pivot").agg(
        max_by("class_id", struct("load", "class_id")).alias("heaviest"),
        ceil(F.max("load") / slice_load).alias("inner"),
        ceil((F.sum("load") - F.max("load")) / slice_load).alias("outer"),
    )
    in_largest_cluster = col("class_id") == col("heaviest")
    num_slices = col("inner") + col("outer")
    slice_id = when(in_largest_cluster, _doc_id_salt("inner")).otherwise(
        col("inner") + _doc_id_salt("outer")
    )
    other_slices = sequence(
        when(in_largest_cluster, col("inner")).otherwise(0), num_slices - 1
    )
    tile_id = least(slice_id, col("other")) * num_slices + greatest(
        slice_id, col("other")
    )
    return (
        join_skewed_aggregate(members, layout, "pivot")
        .withColumn("other", explode(other_slices))
        .filter(col("other") != slice_id)
        .withColumns({"part": tile_id, "unfinished": lit(False)})
    )


def _merge_clusters(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge clusters connected by (``a``, ``b``) edges, keeping the smallest cluster id."""
    components = materialize_iteration(connected_components(edges))
    min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
    id_mapping = join_skewed_aggregate(
        components, min_ids, "component"
    ).withColumnRenamed("node", "class_id")
    joined = clusters.join(id_mapping, "class_id", "left")
    return materialize_iteration(
        joined.select("doc_id", coalesce("least", "class_id").alias("class_id"))
    )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    slice_load: int = 250_000,
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, the smallest id in its near-duplicate cluster.

    Uses the Jaccard similarity of word shingles weighted by their counts, and verifies every match
    against the full texts. Words are split on ASCII whitespace and compared exactly.
    ``slice_load`` is the approximate number of shingles a task compares at once; slicing never
    drops a match found by LSH banding.

    A text shorter than one shingle only matches texts with the same words. Null texts and texts
    without words form one cluster. Rows with a null id are dropped, duplicate ids keep the greatest
    text, and other columns are ignored. Empty input produces an empty result.
    """
    texts = get_document_texts(docs)
    signatures = materialize_iteration(_compute_signatures(texts, similarity))
    canonical_ids = signatures.groupBy("content").agg(F.min("doc_id").alias("class_id"))
    clusters = materialize_iteration(
        join_skewed_aggregate(signatures, canonical_ids, "content").select(
            "doc_id", "class_id"
        )
    )

    unique_docs = signatures.join(
        clusters.filter(col("doc_id") == col("class_id")), "doc_id"
    )
    comparisons = _compare_candidates(
        _salt_candidate_groups(_build_candidate_groups(unique_docs), slice_load),
        texts,
        similarity,
    )
    clusters = _merge_clusters(
        clusters, comparisons.select("doc_id", "leader").toDF("a", "b")
    )

    unresolved = comparisons.dropna(subset="keys")
    if (
        unresolved.isEmpty()
        or (
            representatives := _build_candidate_groups(
                unresolved.join(clusters, "doc_id")
            )
        ).isEmpty()
    ):
        return clusters
    representatives = representatives.select(
        "pivot", col("doc_id").alias("leader"), "class_id"
    )
    members = materialize_iteration(
        representatives.join(unresolved, "leader").drop("leader", "keys").distinct()
    )
    comparisons = _compare_candidates(_tiles(members, slice_load), texts, similarity)
    edges = comparisons.join(clusters.toDF("doc_id", "a"), "doc_id")
    return _merge_clusters(clusters, edges.join(clusters.toDF("leader", "b"), "leader"))
