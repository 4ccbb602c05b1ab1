"""Tests that sharding co-locates linked documents while keeping shards balanced."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from rackpulse.llm.queries import balanced_shards
from rackpulse.llm.sharding import assign_shards, allocate_move_quotas
from tests.comparing import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, sample_texts

LINKS_SCHEMA = "doc_id bigint, link bigint"


def check_shards(result, doc_ids, num_shards: int) -> dict[int, int]:
    assignments = collect_by_id(result, "shard", "slot")
    assert assignments.keys() == set(doc_ids)
    slots = [
        sorted(slot for shard, slot in assignments.values() if shard == s)
        for s in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert sum(map(len, slots)) == len(assignments)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    return {doc_id: shard for doc_id, (shard, _) in assignments.items()}


def test_sample_shards_are_balanced_and_colocate_duplicate_texts(spark, sample_dir):
    texts = sample_texts(sample_dir)
    result = balanced_shards(spark, sample_dir)
    shards_by_text = defaultdict(set)
    for doc_id, shard in check_shards(result, texts, 24).items():
        shards_by_text[texts[doc_id]].add(shard)
    assert {len(shards) for shards in shards_by_text.values()} == {1}
    assert collect_by_id(result, "size", "text_crc32", "law", "grown_shard") == {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    }


def test_oversized_group_spans_few_shards_without_splitting_small_groups(spark):
    doc_ids = range(601)
    links = [(i, -1) for i in range(200)] + [(i, i // 2) for i in range(200, 300)]
    result = assign_shards(
        documents(spark, dict.fromkeys(doc_ids)), make_df(spark, LINKS_SCHEMA, links), 8
    )
    shards = check_shards(result, doc_ids, 8)
    assert len({shards[i] for i in range(200)}) <= 4
    assert all(shards[i] == shards[i + 1] for i in range(200, 300, 2))


def test_swaps_reduce_edge_cut_when_all_shards_are_full(spark):
    rng = random.Random(1)
    edges = [(a, rng.randrange(a % 4, 120, 4)) for a in range(120) for _ in range(6)]
    links = [(doc_id, edge_id) for edge_id, edge in enumerate(edges) for doc_id in edge]
    docs = documents(spark, dict.fromkeys(range(120)))
    shards = check_shards(
        assign_shards(docs, make_df(spark, LINKS_SCHEMA, links), 4, 5), range(120), 4
    )
    # Random assignment cuts three quarters of the edges on average.
    assert sum(shards[a] != shards[b] for a, b in edges) < 0.5 * len(edges)


def test_handles_edge_case_documents_and_links(spark, odd_docs, no_docs):
    links = make_df(
        spark,
        LINKS_SCHEMA,
        [(2, 1), (2, 1), (3, 1), (None, 1), (4, None), (99, 1), (5, 2)],
    )
    shards = check_shards(assign_shards(odd_docs, links, 3), EDGE_CASE_TEXTS, 3)
    assert shards[2] == shards[3]
    assert assign_shards(no_docs, links, 3).collect() == []


@given(
    st.dictionaries(
        st.permutations(range(4)).map(lambda p: (p[0], p[1])), st.integers(1, 50)
    ),
    st.lists(st.integers(0, 20), min_size=4, max_size=4),
)
def test_move_quotas_respect_demand_and_capacity(demand, spare_capacity):
    inflow = Counter()
    for (source, target), quota in allocate_move_quotas(demand, spare_capacity).items():
        assert min(demand[source, target], demand.get((target, source), 0)) <= quota
        assert quota <= demand[source, target]
        inflow.update({target: quota, source: -quota})
    assert all(
        inflow[shard] <= free_slots for shard, free_slots in enumerate(spare_capacity)
    )
