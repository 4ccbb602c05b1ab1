"""Text metrics as column expressions. All of them run in the JVM without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from rackpulse.llm.expressions import WORD_CHARACTER, index_range, let

# Characters typical of markup, tables and spam.
_SYMBOL_PATTERN = r"[#*$%&|<>]"

_REPEAT_WINDOW = 3


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(f"{WORD_CHARACTER}+"), 0)


def count_word_characters(words: Column) -> Column:
    """Count the code points across all words."""
    return length(concat_ws("", words))


def count_symbols(text: Column) -> Column:
    """Count the markup symbols in the text."""
    return regexp_count(text, lit(_SYMBOL_PATTERN))


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))


def count_duplicates(items: Column) -> Column:
    """Count duplicate items, excluding the first occurrence of each."""
    return let(items, lambda array: size(array) - size(array_distinct(array)))


def _filter_duplicated_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose key is not unique. Sorting the items must make equal keys adjacent."""

    def filter_sorted(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, index: Column) -> Column:
            prev_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, has_duplicate_key)

    return let(sort_array(items), filter_sorted)


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, including their first occurrences.

    ``words`` must be bound by :func:`let`. Each window's hash and start index are packed into one
    long for sorting, and only windows with equal hashes are compared as text.
    """

    def pack_hash_and_start(start: Column) -> Column:
        window = [
            words[start],
            *(words[start + offset] for offset in range(1, _REPEAT_WINDOW)),
        ]
        return shiftleft(F.hash(*window).cast("long"), 32) + start

    def get_text_and_start(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        text = concat_ws(" ", F.slice(words, start + 1, _REPEAT_WINDOW))
        return struct(text.alias("text"), start.alias("start"))

    def get_word_indices(window: Column) -> Column:
        return F.array(*(window["start"] + offset for offset in range(_REPEAT_WINDOW)))

    hashed = transform(
        index_range(size(words) - (_REPEAT_WINDOW - 1)), pack_hash_and_start
    )
    candidates = _filter_duplicated_by_key(
        hashed, lambda packed: shiftright(packed, 32)
    )
    repeated = _filter_duplicated_by_key(
        transform(candidates, get_text_and_start), lambda window: window["text"]
    )
    return size(array_distinct(flatten(transform(repeated, get_word_indices))))
