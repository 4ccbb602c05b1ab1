"""Test that winnowing removes the same lines as a brute-force comparison of all windows."""

from __future__ import annotations

import random
from collections.abc import Mapping
from itertools import product

import pytest

from rackpulse.llm.line_dedup import remove_repeated_lines
from rackpulse.llm.queries import repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    sample_texts,
    split_words,
)


def brute_force_line_dedup(
    texts: Mapping[int, str], min_run: int = 1, min_words: int = 50, longest: int = 3
) -> dict[int, tuple[str, list[int]]]:
    """Return each document's deduplicated text and removed line numbers.

    Compares every window of up to ``longest`` non-blank lines.
    """
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = text.split("\n"), set()
        non_blank = [
            line_number for line_number, line in enumerate(lines) if split_words(line)
        ]
        for start, size in product(range(len(non_blank)), range(1, longest + 1)):
            window = tuple(
                lines[line_number] for line_number in non_blank[start : start + size]
            )
            meets_min_length = (
                size >= min_run or len(split_words(" ".join(window))) >= min_words
            )
            if len(window) == size and meets_min_length:
                if window in seen:
                    removed.update(
                        range(non_blank[start], non_blank[start + size - 1] + 1)
                    )
                seen.add(window)
        retained_lines = (
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        result[doc_id] = "\n".join(retained_lines), sorted(removed)
    return result


def test_sample_line_dedup_matches_brute_force(spark, sample_dir):
    expected = brute_force_line_dedup(sample_texts(sample_dir))
    actual = collect_by_id(repeated_lines(spark, sample_dir), "text", "n_removed")
    assert actual == {
        doc_id: (text, len(removed)) for doc_id, (text, removed) in expected.items()
    }


def test_keeps_only_first_occurrence_of_short_duplicate_lines(spark):
    texts = {
        1: "one\nfooter\nleft\nright",
        2: "two\n\nfooter",
        3: "left\n\nright\nthree",
        4: "echo\nfour\necho\nfooter ",
    }
    actual = collect_by_id(
        remove_repeated_lines(documents(spark, texts)), "text", "removed_lines"
    )
    assert actual == {
        1: (texts[1], []),
        2: ("two\n", [2]),
        3: ("three", [0, 1, 2]),
        4: ("echo\nfour\nfooter ", [2]),
    }


def test_removes_duplicate_run_and_inner_blank_lines_unless_below_min_run(spark):
    texts = {1: "a\nb\nc\nd", 2: "top\n\nb\n \nc\nd\n\nend", 3: "a\nb\nother"}
    result_df = remove_repeated_lines(documents(spark, texts), min_run=3)
    actual = collect_by_id(result_df, "text", "removed_lines")
    assert actual == {
        1: (texts[1], []),
        2: ("top\n\n\nend", [2, 3, 4, 5]),
        3: (texts[3], []),
    }


def test_removes_long_duplicate_paragraph_with_adjacent_duplicate_lines(spark):
    long = generate_text("long", 50, line_words=50)
    short = generate_text("short", 49, line_words=49)
    texts = {
        1: f"title\n{long}\nfirst\n{short}",
        2: f"{short}\nsecond\n{long}",
        3: f"title\n\n{long}\nthird",
        4: f"fourth\nfirst\n{short}",
    }
    actual = collect_by_id(
        remove_repeated_lines(documents(spark, texts), min_run=3), "text"
    )
    assert actual == {1: texts[1], 2: f"{short}\nsecond", 3: "third", 4: "fourth"}


@pytest.mark.parametrize(("min_run", "min_words"), [(1, 50), (3, 50), (6, 50), (4, 5)])
def test_low_cardinality_lines_match_brute_force(spark, min_run, min_words):
    rng = random.Random(min_run)
    lines = ["a", "b", "c", "a ", "", "\r", "d e f", "g h i j k"]
    texts = {
        n: "\n".join(rng.choices(lines, k=rng.randrange(40))) for n in range(-40, 40)
    }
    result_df = remove_repeated_lines(documents(spark, texts), min_run, min_words)
    expected = brute_force_line_dedup(texts, min_run, min_words, longest=40)
    assert collect_by_id(result_df, "text", "removed_lines") == expected


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = collect_by_id(remove_repeated_lines(odd_docs), "text", "removed_lines")
    assert actual == brute_force_line_dedup(EDGE_CASE_TEXTS) | {-5: (None, [])}
    assert remove_repeated_lines(no_docs).collect() == []
