"""Test greedy string tiling against a reference, and detection of injected benchmark items."""

from __future__ import annotations

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rackpulse.llm.arrays import mix64
from rackpulse.llm.decontamination import flag_contaminated
from rackpulse.llm.queries import benchmark_contamination
from rackpulse.llm.tiling import find_greedy_tiles
from tests.comparing import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    sample_texts,
    split_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_tiles(
    pattern: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    pattern, text, tiles = [*pattern, None], [*text, None], []

    def match_length(pattern_pos: int, text_pos: int) -> int:
        length = 0
        while pattern[pattern_pos + length] == text[text_pos + length] is not None:
            length += 1
        return length

    while True:
        matches = (
            (p, t, match_length(p, t))
            for p in range(len(pattern))
            for t in range(len(text))
        )
        pattern_pos, text_pos, length = max(matches, key=lambda match: match[2])
        if length < min_match:
            return tiles
        tiles.append((pattern_pos, text_pos, length))
        pattern[pattern_pos : pattern_pos + length] = text[
            text_pos : text_pos + length
        ] = [None] * length


@settings(deadline=None, max_examples=200)
@given(*[st.lists(st.integers(0, 2), max_size=30)] * 2, st.integers(1, 4))
def test_greedy_tiles_match_reference(pattern, text, min_match):
    hashed = (mix64(np.array(tokens, np.uint64)) for tokens in (pattern, text))
    assert find_greedy_tiles(*hashed, min_match) == reference_tiles(
        pattern, text, min_match
    )


def test_sample_flags_match_pairwise_tiling(spark, sample_dir):
    def extract_tokens_and_ngrams(text: str) -> tuple[list[str], set]:
        tokens = re.findall(r"[^\W_]+", text.lower())
        return tokens, set(zip(tokens, tokens[1:], tokens[2:], tokens[3:]))

    benchmark = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    items = list(map(extract_tokens_and_ngrams, benchmark))
    expected = {}
    for doc_id, text in sample_texts(sample_dir).items():
        doc_tokens, doc_ngrams = extract_tokens_and_ngrams(text)
        coverages = [
            sum(tile[2] for tile in reference_tiles(item_tokens, doc_tokens, 4))
            / len(item_tokens)
            for item_tokens, item_ngrams in items
            if item_ngrams & doc_ngrams
        ]
        max_coverage = max(coverages, default=0)
        expected[doc_id] = (
            (True, max_coverage) if max_coverage >= 0.5 else (False, None)
        )
    assert any(flag for flag, _ in expected.values())
    assert (
        collect_by_id(
            benchmark_contamination(spark, sample_dir), "contaminated", "coverage"
        )
        == expected
    )


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_detects_reordered_and_reformatted_items_at_any_block_size(spark, block_bytes):
    first, second = (
        split_words(generate_text(name, 40)) for name in ("first", "second")
    )
    items = [(1, " ".join(first)), (2, " ".join(second)), (3, " ".join(second))]
    reordered_chunks = [
        " ".join(first[start : start + 5]) for start in range(35, -1, -5)
    ]
    texts = {
        1: " filler ".join(reordered_chunks),
        2: f"{generate_text(2, 500)} {', '.join(word[0] + word[1:].replace('a', 'A') for word in second)}",
        3: " ".join(first[:20]),
        4: " ".join(first[:19] * 5),
        5: " ".join(reversed(first)),
    }
    docs_df = documents(spark, texts)
    benchmark_df = make_df(spark, ITEMS_SCHEMA, items)
    result_df = flag_contaminated(docs_df, benchmark_df, block_bytes=block_bytes)
    assert collect_by_id(result_df, "n_items", "item_id", "coverage") == {
        1: (1, 1, 1.0),
        2: (2, 2, 1.0),
        3: (1, 1, 0.5),
        4: (0, None, None),
        5: (0, None, None),
    }
    assert collect_by_id(result_df, "tiles")[2] == [(0, 500, 40)]


def test_handles_edge_case_documents_and_items(spark, odd_docs, no_docs):
    tail = " ".join(split_words(EDGE_CASE_TEXTS[6])[-30:])
    items = [(None, EDGE_CASE_TEXTS[2]), (1, None), (2, ""), (3, "the greater version")]
    benchmark_df = make_df(
        spark, ITEMS_SCHEMA, [*items, (4, tail), (4, tail), (5, "ab " * 60)]
    )
    actual = collect_by_id(
        flag_contaminated(odd_docs, benchmark_df), "n_items", "item_id"
    )
    contaminated = {2: (1, None), 3: (1, None), 6: (1, 4), 8: (1, 5), 10: (1, 5)}
    assert actual == dict.fromkeys(EDGE_CASE_TEXTS, (0, None)) | contaminated
    assert flag_contaminated(no_docs, benchmark_df).collect() == []
    unflagged_df = flag_contaminated(odd_docs, make_df(spark, ITEMS_SCHEMA, []))
    assert collect_by_id(unflagged_df, "contaminated") == dict.fromkeys(
        EDGE_CASE_TEXTS, False
    )
