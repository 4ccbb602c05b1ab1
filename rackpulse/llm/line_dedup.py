"""Deduplicate lines and runs of lines by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is a run of ``min_run`` lines, or a shorter run with at least ``min_words`` words, such as
a single-line paragraph. Its fingerprint is its minimum line hash, so duplicate windows always share
a fingerprint. Occurrences are joined on fingerprint and extended in both directions to the windows
that selected them. An extension that matches an earlier one is a duplicate, and overlapping
duplicates merge into runs of any length. By default one line is enough, so every line is a
fingerprint, and only lines whose hash occurs more than once are extended.

Occurrences are compared with the earliest identical extension rather than pairwise, so a line that
appears in every document costs one aggregation and a skewed join that adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_min,
    array_position,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rackpulse.llm.documents import with_original_struct
from rackpulse.llm.expressions import (
    WORD_CHARACTER,
    index_range,
    join_skewed_aggregate,
    let,
)
from rackpulse.llm.text_measures import non_blank_lines, split_words
from rackpulse.sources.workspace import materialize_iteration

_TEXT_COLUMN = "original.text"


def _build_line_windows(word_counts: Column, min_run: int, min_words: int) -> Column:
    """Return the ``start`` and ``length`` of every window, given the word count of each line."""

    def build_windows(length: int) -> Column:
        def has_enough_words(start: Column) -> Column:
            return (
                sum(word_counts[start + offset] for offset in range(length))
                >= min_words
            )

        def to_window_struct(start: Column) -> Column:
            return struct(start.alias("start"), lit(length).alias("length"))

        starts = index_range(size(word_counts) - (length - 1))
        if length < min_run:
            starts = F.filter(starts, has_enough_words)
        return transform(starts, to_window_struct)

    return concat(*map(build_windows, range(1, min_run + 1)))


def _slice_window(hashes: Column, window: Column) -> Column:
    return F.slice(hashes, window["start"] + 1, window["length"])


def _min_hash_position(hashes: Column, window: Column) -> Column:
    """Return the position in ``hashes`` of the window's leftmost minimum hash."""
    window_hashes = _slice_window(hashes, window)
    return (
        window["start"]
        + array_position(window_hashes, array_min(window_hashes)).cast("int")
        - 1
    )


def _winnow(lines: Column, min_run: int, min_words: int) -> Column:
    """Return each window minimum once, with nearby ``hashes`` and ``words`` starting at ``top``."""
    hashes = lines["hashes"]
    word_counts = lines["words"]

    def build_fingerprint(position: Column) -> Column:
        start = greatest(position - (min_run - 1), lit(0))
        return struct(
            hashes[position].alias("fingerprint"),
            position.alias("place"),
            start.alias("top"),
            F.slice(hashes, start + 1, position - start + min_run).alias("hashes"),
            F.slice(word_counts, start + 1, position - start + min_run).alias("words"),
        )

    min_positions = transform(
        _build_line_windows(word_counts, min_run, min_words),
        lambda window: _min_hash_position(hashes, window),
    )
    return transform(array_distinct(min_positions), build_fingerprint)


def _get_line_stats(lines: Column, min_words: int) -> Column:
    def count_words(line: Column) -> Column:
        # These lines are non-blank, so counting is unnecessary when one word is enough.
        return lit(1) if min_words == 1 else size(split_words(line))

    return struct(
        transform(lines, lambda line: xxhash64(line)).alias("hashes"),
        transform(lines, count_words).alias("words"),
    )


def _compute_fingerprints(docs: DataFrame, min_run: int, min_words: int) -> DataFrame:
    line_stats = let(
        non_blank_lines(col(_TEXT_COLUMN)),
        lambda lines: _get_line_stats(lines, min_words),
    )
    fingerprints = let(line_stats, lambda stats: _winnow(stats, min_run, min_words))
    return docs.select("doc_id", inline(fingerprints))


def _find_repeated_windows(
    fingerprints: DataFrame, min_run: int, min_words: int
) -> DataFrame:
    """Collect, per document, the ``windows`` that duplicate an earlier window."""
    repeated_fingerprints = (
        fingerprints.groupBy("fingerprint").count().filter(col("count") > 1)
    )
    hashes, window = col("hashes"), col("window")
    start = (col("top") + window["start"]).alias("start")
    extensions = materialize_iteration(
        join_skewed_aggregate(
            fingerprints, repeated_fingerprints, "fingerprint", "left_semi"
        )
        .withColumn(
            "window", explode(_build_line_windows(col("words"), min_run, min_words))
        )
        .filter(col("top") + _min_hash_position(hashes, window) == col("place"))
        .select(
            "fingerprint",
            xxhash64(_slice_window(hashes, window)).alias("extension"),
            struct("doc_id", start, "window.length").alias("at"),
        )
    )
    join_keys = ["fingerprint", "extension"]
    earliest = extensions.groupBy(*join_keys).agg(F.min("at").alias("earliest"))
    duplicates = join_skewed_aggregate(extensions, earliest, join_keys).filter(
        col("at") > col("earliest")
    )
    windows = collect_list(struct("at.start", "at.length"))
    return duplicates.groupBy("at.doc_id").agg(windows.alias("windows"))


def _get_removed_line_indexes(lines: Column) -> Column:
    """Return the indexes of lines in duplicate windows, including blank lines within a window."""

    def expand_windows(indexes: Column) -> Column:
        def to_line_range(window: Column) -> Column:
            start = window["start"]
            return sequence(indexes[start], indexes[start + window["length"] - 1])

        return transform("windows", to_line_range)

    non_blank_indexes = F.filter(
        index_range(size(lines)), lambda i: lines[i].rlike(WORD_CHARACTER)
    )
    return sort_array(array_distinct(flatten(let(non_blank_indexes, expand_windows))))


def _join_remaining_lines(lines: Column) -> Column:
    remaining_indexes = array_except(index_range(size(lines)), "removed_lines")
    return concat_ws("\n", transform(remaining_indexes, lambda i: lines[i]))


def remove_repeated_lines(
    docs: DataFrame, min_run: int = 1, min_words: int = 50
) -> DataFrame:
    """Remove duplicate lines of any length, keeping the first occurrence.

    If ``min_run`` is greater than 1, only duplicate runs of at least ``min_run`` lines or
    ``min_words`` words are removed.

    Occurrences are ordered by document id, then line position. Lines are split on line feeds and
    compared by the 64-bit hash of their unmodified input text. Blank lines neither count toward
    nor break a run, and are removed only from inside one. Returns ``doc_id``, the remaining
    ``text``, the zero-based ``removed_lines`` indexes, and the input row as the ``original`` struct.

    Null and empty texts are unchanged, and long texts are not truncated. Rows with a null id are
    dropped, and duplicate ids keep the row with the maximum text. Other columns, regardless of
    name, are only passed through in ``original``. Empty input returns no rows.
    """
    if min(min_run, min_words) < 1:
        raise ValueError("A run has at least one line and one word")
    if min_run == 1:
        # Single lines still match, and two-line windows also cover the blank lines inside a run.
        min_run, min_words = 2, 1
    unique_docs = with_original_struct(docs)
    fingerprints = materialize_iteration(
        _compute_fingerprints(unique_docs, min_run, min_words)
    )
    duplicates = _find_repeated_windows(fingerprints, min_run, min_words)
    lines = split(_TEXT_COLUMN, "\n")
    has_duplicates = col("windows").isNotNull()
    removed_indexes = when(has_duplicates, let(lines, _get_removed_line_indexes))
    text = when(has_duplicates, let(lines, _join_remaining_lines)).otherwise(
        col(_TEXT_COLUMN)
    )
    return (
        unique_docs.join(duplicates, "doc_id", "left")
        .withColumn("removed_lines", removed_indexes.otherwise(array()))
        .select("doc_id", text.alias("text"), "removed_lines", "original")
    )
