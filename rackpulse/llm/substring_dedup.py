"""Word-level passage deduplication by relative Lempel-Ziv parsing (Kuruppu et al., 2010).

The reference text is the corpus itself, partitioned by content into blocks with one suffix array
each. Every document fragment is parsed against the only block that can contain a long factor of it,
which finds the same matches as parsing it against every block (see :mod:`rackpulse.llm.repeats`).
The parse is greedy: each factor is the longest match with earlier text. Factors at least one window
long are duplicate spans. A repeat can also span two factors, so factor boundaries are checked too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rtrim

from rackpulse.llm.arrays import ranges_to_mask, concat_ranges
from rackpulse.llm.fragments import WordUnits
from rackpulse.llm.repeats import DedupStrategy, remove_repeats
from rackpulse.llm.suffixes import sort_suffixes


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Find each element's nearest preceding smaller value, or -1, using pointer jumping."""
    padded = np.concatenate(([-1], values))
    nearest = np.arange(-1, len(values))
    active = np.arange(1, len(padded))
    while len(active):
        active = active[padded[nearest[active]] > padded[active]]
        nearest[active] = nearest[nearest[active]]
    return padded[nearest[1:]]


class ReferenceBlock:
    """An index over concatenated symbol sequences for finding matches with earlier text.

    Every text ends with the sentinel ``stop``, which is never part of a match. Matches are
    guaranteed to be longest only up to ``depth`` symbols; beyond that, one of the tied sources is
    extended.
    """

    def __init__(self, symbols: np.ndarray, stop: int, depth: int):
        self._symbols, self._stop = symbols, stop
        suffix_array = sort_suffixes(symbols, depth).order
        # The longest match is with the nearest earlier suffix on either side in the suffix array.
        self._sources = np.empty((2, len(suffix_array)), np.int64)
        self._sources[0, suffix_array] = _find_previous_smaller(suffix_array)
        self._sources[1, suffix_array[::-1]] = _find_previous_smaller(
            suffix_array[::-1]
        )

    def longest_matches(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of the longest match with earlier text at each position."""
        sources = self._sources[:, positions].ravel()
        targets = np.tile(positions, 2)
        lengths = np.zeros(len(sources), np.int64)
        active, length = np.flatnonzero(sources >= 0), 0
        while len(active):
            target_symbols = self._symbols[targets[active] + length]
            source_symbols = self._symbols[sources[active] + length]
            active = active[
                (target_symbols == source_symbols) & (target_symbols != self._stop)
            ]
            length += 1
            lengths[active] = length
        return lengths.reshape(2, -1).max(axis=0)

    def factorize(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedily parse the texts at ``starts`` into factor starts and lengths (0 for literals)."""
        lengths = np.full(len(self._symbols), -1)
        cursors = starts
        while len(cursors := cursors[self._symbols[cursors] != self._stop]):
            lengths[cursors] = self.longest_matches(cursors)
            cursors = cursors + np.maximum(lengths[cursors], 1)
        factor_starts = np.flatnonzero(lengths >= 0)
        return factor_starts, lengths[factor_starts]


def _find_cross_boundary_windows(
    starts: np.ndarray, lengths: np.ndarray, window: int
) -> np.ndarray:
    """Return the starts of windows that begin inside one factor and end inside the next.

    A repeat cannot extend further, or the greedy parse would have made the next factor longer.
    """
    ends = starts + lengths
    range_starts = np.maximum(starts[:-1], ends[:-1] - window) + 1
    range_ends = np.minimum(ends[:-1], ends[1:] - window + 1)
    return concat_ranges(
        range_starts,
        np.where(ends[:-1] == starts[1:], np.maximum(range_ends - range_starts, 0), 0),
    )


def _find_repeated_windows(
    fragments: pa.BinaryArray, _doc_ids: np.ndarray, window: int
) -> np.ndarray:
    # Each fragment ends with a space, so splitting leaves a trailing empty word as the sentinel.
    words = pc.split_pattern(fragments, b" ")
    offsets = words.offsets.to_numpy().astype(np.int64)
    symbols = words.flatten().dictionary_encode().indices.to_numpy()
    block = ReferenceBlock(symbols, stop=symbols[-1], depth=window)

    starts, lengths = block.factorize(offsets[:-1])
    cross_boundary_starts = _find_cross_boundary_windows(starts, lengths, window)
    starts = np.concatenate((starts, cross_boundary_starts))
    lengths = np.concatenate((lengths, block.longest_matches(cross_boundary_starts)))
    is_long = lengths >= window
    is_repeated = ranges_to_mask(
        len(symbols), starts[is_long], (starts + lengths - window + 1)[is_long]
    )
    return is_repeated[concat_ranges(offsets[:-1], np.diff(offsets) - window)]


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, partition_bytes: int | None = None
) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also occurs earlier.

    An earlier occurrence is in a document with a smaller id, or starts earlier in the same document.
    Words are split on ASCII whitespace and compared exactly, and windows are matched against the
    original input. The result has ``doc_id``, ``text`` (the remaining words, joined by spaces),
    ``n_words``, ``n_removed`` and the removed ``spans`` as word indices with exclusive ends.

    Null texts are treated as empty. A text shorter than a window keeps its words, even if it is a
    duplicate, and long texts are searched in full. Rows with a null id are dropped, duplicate ids
    keep the row with the greatest text, and other columns are ignored. Empty input returns no rows.
    """
    strategy = DedupStrategy(
        WordUnits, window, _find_repeated_windows, within_documents=True
    )
    return remove_repeats(docs, strategy, partition_bytes).select(
        "doc_id",
        rtrim(col("kept").cast("string")).alias("text"),
        col("n_units").alias("n_words"),
        "n_removed",
        "spans",
    )
