"""Test the CRF against brute-force enumeration, and the tagger on held-out and synthetic text."""

from __future__ import annotations

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rackpulse.llm.crf import (
    TokenSequences,
    CrfWeights,
    compute_gradient,
    compute_marginals,
)
from rackpulse.llm.queries import toxicity_scores
from rackpulse.llm.toxicity import score_toxicity, train_tagger
from tests.comparing import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Made-up insults used as synthetic toxic tokens.
INSULTS = ["grumblewort", "snarfhead", "blörgface"]

CHAIN = TokenSequences(
    np.array([0, 3, 3, 4, 9]),
    np.array([0, 2, 2, 3, 5, 8]),
    np.array([0, 1, 2, 0, 1, 2]),
)
FIELD = CrfWeights(
    np.array([1.5, -0.7, 2.2]), np.array([[0.3, -1.0], [-0.4, 0.9], [0.1, -2.0]])
)


def log_weight(crf: CrfWeights, tags: tuple[int, ...]) -> float:
    total = sum(
        crf.weights[f] for token, f in zip(CHAIN.tokens, CHAIN.features) if tags[token]
    )
    for start, end in pairwise(CHAIN.bounds):
        total += sum(
            crf.transitions[tag_pair] for tag_pair in pairwise((2, *tags[start:end]))
        )
    return total


def tag_sequence_probabilities(crf: CrfWeights) -> dict[tuple[int, ...], float]:
    weights = {
        tags: np.exp(log_weight(crf, tags)) for tags in product((0, 1), repeat=9)
    }
    total = sum(weights.values())
    return {tags: weight / total for tags, weight in weights.items()}


def test_marginals_match_brute_force_enumeration():
    expected = sum(
        np.array(tags) * p for tags, p in tag_sequence_probabilities(FIELD).items()
    )
    assert compute_marginals(FIELD, CHAIN) == pytest.approx(expected)


def test_log_likelihood_gradient_matches_finite_difference():
    tags = (1, 0, 1, 1, 0, 1, 1, 0, 0)
    rng = np.random.default_rng(0)
    delta = CrfWeights(*(1e-6 * rng.normal(size=param.shape) for param in FIELD))
    perturbed = CrfWeights(*(param + step for param, step in zip(FIELD, delta)))
    change = np.log(
        tag_sequence_probabilities(perturbed)[tags]
        / tag_sequence_probabilities(FIELD)[tags]
    )
    gradient = compute_gradient(FIELD, CHAIN, np.array(tags))
    assert sum(np.sum(a * b) for a, b in zip(gradient, delta)) == pytest.approx(
        change, rel=1e-3
    )


def test_held_out_scores_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = collect_by_id(
        toxicity_scores(spark, sample_dir), "held_out", "score", "predicted"
    )
    assert all(
        is_held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        for i, (is_held_out, *_) in scores.items()
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scores.values()
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    held_out = [row for row in labels if scores[row["doc_id"]][0]]
    for label, min_recall in ((1, 0.7), (0, 0.97)):
        is_correct = [
            scores[row["doc_id"]][2] == label
            for row in held_out
            if row["toxic"] == label
        ]
        assert np.mean(is_correct) >= min_recall

    for row in held_out:
        row["toxic"] = 1 - row["toxic"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    rerun_scores = collect_by_id(toxicity_scores(spark, str(tmp_path)), "score")
    assert rerun_scores == pytest.approx(
        {doc_id: row[1] for doc_id, row in scores.items()}, abs=1e-8
    )


@pytest.fixture(scope="module")
def tagger(spark):
    rng, texts = random.Random(0), {}
    for doc_id in range(150):
        words = split_words(generate_text(doc_id, 80))
        for _ in range(2 * (doc_id % 5 == 0)):
            words.insert(rng.randrange(80), " ".join(rng.sample(INSULTS, 2)))
        texts[doc_id] = " ".join(words)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in texts]
    labels += [(0, 0), (1, None), (None, 1), (999, 1), (2, 0)]
    return train_tagger(documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels))


def test_spans_are_character_offsets_of_toxic_text(spark, tagger):
    clean = generate_text("unseen", 70)
    toxic = f"İ 😀 {clean} SNARFHEAD, blörgface! {generate_text('more', 9)} grumblewort snarfhead"
    actual = collect_by_id(
        score_toxicity(documents(spark, {1: clean, 2: toxic}), tagger), "score", "spans"
    )
    assert actual[1][0] < 0.1 and actual[1][1] == []
    assert actual[2][0] > 0.9
    spans = [toxic[start:end] for start, end in actual[2][1]]
    assert spans == ["SNARFHEAD, blörgface", "grumblewort snarfhead"]


def test_handles_edge_case_documents(spark, tagger, odd_docs, no_docs):
    scores = collect_by_id(score_toxicity(odd_docs, tagger), "score")
    assert scores.keys() == EDGE_CASE_TEXTS.keys()
    assert all(0 <= score < 0.5 for score in scores.values())
    assert scores[-5] == scores[0] and scores[2] == scores[3]
    assert score_toxicity(no_docs, tagger).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0), (-5, 0), (4, 0), (6, 0)]])
def test_predicts_non_toxic_when_trained_without_positive_labels(
    spark, odd_docs, labels
):
    model = train_tagger(odd_docs, make_df(spark, LABELS_SCHEMA, labels))
    assert max(collect_by_id(score_toxicity(odd_docs, model), "score").values()) < 0.5
