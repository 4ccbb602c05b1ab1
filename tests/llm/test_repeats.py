"""Test exact passage and byte dedup, suffix sorting and factorization against brute force."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Mapping, Sequence
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rackpulse.llm.queries import repeated_bytes, repeated_passages
from rackpulse.llm.substring_dedup import ReferenceBlock, remove_repeated_passages
from rackpulse.llm.suffix_dedup import remove_repeated_bytes
from rackpulse.llm.suffixes import sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    sample_texts,
    split_words,
)


def brute_force(
    tokens_by_doc: Mapping[int, Sequence], window_size: int, within_documents: bool
) -> dict:
    """Return each document's token count, removed count, removed spans and retained tokens."""
    seen, result = {}, {}
    for doc_id, tokens in sorted(tokens_by_doc.items()):
        removed = [False] * len(tokens)
        for start in range(len(tokens) - window_size + 1):
            first_occurrence = seen.setdefault(
                tokens[start : start + window_size], (doc_id, start)
            )
            if first_occurrence < (doc_id, start if within_documents else 0):
                removed[start : start + window_size] = [True] * window_size
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed.__getitem__)
            if is_removed
        )
        retained = [
            token for token, is_removed in zip(tokens, removed) if not is_removed
        ]
        result[doc_id] = (
            len(tokens),
            sum(removed),
            [(run[0], run[-1] + 1) for run in runs],
            retained,
        )
    return result


def expected_passages(texts: Mapping[int, str], min_words: int) -> dict:
    results = brute_force(
        {i: tuple(split_words(text)) for i, text in texts.items()}, min_words, True
    )
    return {i: (*values[:3], " ".join(values[3])) for i, values in results.items()}


def expected_bytes(texts: Mapping[int, str], min_bytes: int) -> dict:
    results = brute_force(
        {i: text.encode() for i, text in texts.items()}, min_bytes, False
    )
    return {i: (*values[:3], bytes(values[3])) for i, values in results.items()}


def assert_both_exact(
    docs_df, texts, min_words: int, min_bytes: int, shelf_bytes: int | None = None
):
    passages_df = remove_repeated_passages(docs_df, min_words, shelf_bytes)
    actual = collect_by_id(passages_df, "n_words", "n_removed", "spans", "text")
    assert actual == expected_passages(texts, min_words)
    bytes_df = remove_repeated_bytes(docs_df, min_bytes, shelf_bytes)
    assert collect_by_id(
        bytes_df, "n_bytes", "n_removed", "spans", "kept"
    ) == expected_bytes(texts, min_bytes)


def test_sample_passage_dedup_matches_brute_force(spark, sample_dir):
    expected = expected_passages(sample_texts(sample_dir), 20)
    assert collect_by_id(
        repeated_passages(spark, sample_dir), "n_words", "n_removed", "kept_sha256"
    ) == {
        doc_id: (total, removed, hashlib.sha256(retained.encode()).hexdigest())
        for doc_id, (total, removed, _, retained) in expected.items()
    }


def test_sample_byte_dedup_matches_brute_force_and_shuffles_texts_once(
    spark, sample_dir
):
    result_df = repeated_bytes(spark, sample_dir)
    expected = expected_bytes(sample_texts(sample_dir), 50)
    assert {row[0]: row[1:] for row in result_df.collect()} == {
        doc_id: (total, removed, len(spans), hashlib.sha256(retained).hexdigest())
        for doc_id, (total, removed, spans, retained) in expected.items()
    }
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert_both_exact(odd_docs, EDGE_CASE_TEXTS, 20, 50)
    assert_both_exact(no_docs, {}, 20, 50)


@pytest.mark.parametrize(("words", "length"), [(1, 1), (3, 7), (9, 24)])
def test_handles_small_alphabet_with_high_frequency_anchors(spark, words, length):
    rng = random.Random(words)
    texts = {
        rng.randrange(-999, 999): " ".join(
            rng.choices(["a", "b", "é"], k=rng.randrange(120))
        )
        for _ in range(120)
    }
    assert_both_exact(documents(spark, texts), texts, words, length, shelf_bytes=4_096)


def test_handles_duplicates_near_duplicates_and_high_frequency_passage(spark):
    passage = generate_text("passage", 45)
    base = split_words(generate_text("base", 150))
    texts = {}
    for n in range(60):
        texts[3 * n] = (
            f"{generate_text(n, n)} {passage} {generate_text(-n, 7)} {passage[: 4 * n]}"
        )
        texts[3 * n + 1] = generate_text("copy", 80)
        texts[3 * n + 2] = " ".join(
            [*base[: 2 * n], f"edit{n % 40}", *base[2 * n + 1 :]]
        )
    assert_both_exact(documents(spark, texts), texts, 20, 50, shelf_bytes=40_000)


def test_detects_duplicate_spanning_two_greedy_factors(spark):
    words = split_words(generate_text("chain", 60))
    texts = {n: " ".join(words[n : n + 20]) for n in range(0, 41, 2)} | {
        99: " ".join(words)
    }
    assert_both_exact(documents(spark, texts), texts, 20, 50)


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2**20]), max_size=80), st.integers(1, 30))
def test_suffixes_are_sorted_and_bucketed_by_prefix(symbols, depth):
    suffix_array, bucket_starts = sort_suffixes(np.array(symbols, np.int64), depth)
    prefixes = [symbols[start : start + depth] for start in range(len(symbols))]
    assert [prefixes[start] for start in suffix_array] == sorted(prefixes)
    assert bucket_starts.tolist() == [
        sorted(prefixes).index(prefix) for prefix in prefixes
    ]


@settings(deadline=None)
@given(st.text("ab", min_size=1, max_size=60))
def test_factorize_returns_longest_previous_matches(text):
    expected, pos = [], 0
    while pos < len(text):
        match_lengths = (
            n
            for n in range(1, len(text) - pos + 1)
            if text.find(text[pos : pos + n]) < pos
        )
        expected.append((pos, max(match_lengths, default=0)))
        pos += max(expected[-1][1], 1)
    block = ReferenceBlock(
        np.frombuffer(f"{text}$".encode(), np.uint8), ord("$"), len(text)
    )
    assert list(zip(*block.factorize(np.array([0])))) == expected
