"""Test near-duplicate clustering against an exact pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from collections.abc import Mapping
from itertools import combinations

import numpy as np
import pytest

from rackpulse.llm.arrays import mix64
from rackpulse.llm.darts import compute_dart_minhash, expand_unit_regions
from rackpulse.llm.near_dedup import SimilarityConfig, cluster_near_duplicates
from rackpulse.llm.queries import near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    sample_texts,
    split_words,
)


def exact_classes(texts: Mapping[int, str], threshold: float = 0.8) -> dict[int, int]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        shingles[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        )
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: doc_id for doc_id in texts}
    candidate_groups = set(map(tuple, inverted_index.values()))
    for a, b in {pair for ids in candidate_groups for pair in combinations(ids, 2)}:
        low, high = sorted((clusters[a], clusters[b]))
        if (
            low != high
            and (shingles[a] & shingles[b]).total()
            / (shingles[a] | shingles[b]).total()
            >= threshold
        ):
            clusters = {
                doc_id: low if label == high else label
                for doc_id, label in clusters.items()
            }
    return clusters


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"edit{rng.random()}" if index in positions else word
        for index, word in enumerate(words)
    ]


def test_sample_clusters_match_reference(spark, sample_dir):
    expected = exact_classes(sample_texts(sample_dir))
    actual = collect_by_id(near_duplicates(spark, sample_dir), "class_id", "kept")
    assert actual == {
        doc_id: (min_id, min_id == doc_id) for doc_id, min_id in expected.items()
    }


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert collect_by_id(
        cluster_near_duplicates(odd_docs), "class_id"
    ) == exact_classes(EDGE_CASE_TEXTS)
    assert cluster_near_duplicates(no_docs).collect() == []


def test_groups_exceeding_slice_load_stay_connected(spark):
    rng, texts = random.Random(5), []
    close, loose, chain = (
        split_words(generate_text(name, 140)) for name in ("close", "loose", "chain")
    )
    for n in range(60):
        chain = apply_random_edits(chain, 2, rng)
        texts += [
            " ".join(w)
            for w in (
                apply_random_edits(close, 1, rng),
                apply_random_edits(loose, 2, rng),
                chain,
            )
        ]
        texts += [
            f"{generate_text('passage', 70)} {generate_text(n // 2, 30)} {n}",
            generate_text("copy", 40),
        ]
    rng.shuffle(texts)
    texts = dict(enumerate(texts))
    clusters_df = cluster_near_duplicates(documents(spark, texts), slice_load=6_000)
    assert collect_by_id(clusters_df, "class_id") == exact_classes(texts)


def test_threshold_is_inclusive_and_shingles_are_weighted_by_frequency(spark):
    words = split_words(generate_text("edge", 104))
    phrase = generate_text("loop", 9) + " "
    texts = {1: " ".join(words), 2: " ".join(words[:84]), 3: " ".join(words[21:])}
    texts |= {4: phrase * 10, 5: phrase * 11, 6: phrase * 30}
    clusters = collect_by_id(
        cluster_near_duplicates(documents(spark, texts)), "class_id"
    )
    assert clusters == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6}


@pytest.mark.parametrize("elements", [1, 30, 20_000])
def test_minhash_match_rate_approximates_weighted_jaccard(elements):
    hashes = mix64(np.arange(elements, dtype=np.uint64))
    weights_a, weights_b = np.random.default_rng(elements).integers(1, 9, (2, elements))
    signatures = [
        compute_dart_minhash(expand_unit_regions(hashes, w), 4_000)
        for w in (weights_a, weights_b)
    ]
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity, abs=0.03
    )


def test_rejects_invalid_similarity_config():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
