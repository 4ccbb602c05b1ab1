"""Compare token IDs and counts with the tokenizer library's full-text encoding."""

from __future__ import annotations

import random
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from rackpulse.llm.encoding import (
    WordEncoder,
    make_encoder_loader,
    resolve_tokenizer_path,
)
from rackpulse.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_counts
from rackpulse.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, sample_texts

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\xa0\x85\x00\x1c .,!?'\"|<>#19aZéÉßİǅΣσж漢😀̣́",
    *(
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "'RE",
        " the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
    ),
]


@cache
def encoder(name: str) -> WordEncoder:
    return WordEncoder(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))


def reference_counts(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {
        i: (len(text.encode()), len(ids))
        for (i, text), ids in zip(texts.items(), encoded)
    }


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(max_codepoint=0x600)
        ).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, bounds = encoder(name).encode([text.encode() for text in texts])
    expected = [
        encoder(name).tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])
    ] == expected


def test_sample_counts_match_reference(spark, sample_dir):
    expected = reference_counts(sample_texts(sample_dir))
    actual = collect_by_id(
        token_counts(spark, sample_dir), "n_bytes", "n_tokens", "over_limit"
    )
    assert actual == {
        i: (size, count, count > 1_024) for i, (size, count) in expected.items()
    }


def test_handles_edge_case_documents(odd_docs, no_docs):
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    actual = collect_by_id(
        count_tokens(odd_docs, tokenizer_path), "n_bytes", "n_tokens", "n_chunks"
    )
    assert {
        doc_id: values[:2] for doc_id, values in actual.items()
    } == reference_counts(EDGE_CASE_TEXTS)
    assert actual[6][2] > 10
    assert count_tokens(no_docs, tokenizer_path).collect() == []


def test_chunked_counts_match_reference_and_overlaps_widen_as_needed(spark):
    rng = random.Random(3)
    texts = {
        n: "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(1_500)))
        for n in range(150)
    }
    texts[-1] = "some words " * 40 + "z" * 300 + " other words" * 200
    texts[-2] = "a" + " " * 900 + "b"
    counts = count_tokens(
        documents(spark, texts), resolve_tokenizer_path(COUNTING_TOKENIZER), 101, 70
    )
    actual = collect_by_id(counts, "n_bytes", "n_tokens", "n_chunks")
    assert {
        doc_id: values[:2] for doc_id, values in actual.items()
    } == reference_counts(texts)
    assert 1 < actual[-1][2] < actual[-1][0] // 101
    assert max(num_chunks for *_, num_chunks in actual.values()) > 30


def test_rejects_tokenizer_with_multi_word_tokens(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_tokens(["two words"])
    tokenizer.save(path := str(tmp_path / "phrases.json"))
    with pytest.raises(ValueError, match="do not end where words do"):
        make_encoder_loader(spark, path)
