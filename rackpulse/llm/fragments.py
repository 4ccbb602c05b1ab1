"""Split texts into fragments so that identical windows land in fragments with the same anchor.

A window is a fixed number of consecutive units (bytes or words). Its anchor is its minimizer, the
minimum hash of the shorter n-grams it contains (Roberts et al., 2004), so identical windows have
the same anchor. Adjacent windows usually share an anchor, and the text they span is a fragment.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from rackpulse.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    mix64,
    find_segment_ids,
    window_hashes,
    window_minima,
)
from rackpulse.llm.words import sliding_uint64_view, hash_spans

_PAGE_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)

# Periodic text has a single anchor. Splitting after this many periods yields identical fragments.
_MAX_OCCURRENCES = 64


class ByteUnits:
    """Texts as byte units. ``bounds`` holds each text's start offset, then the total unit count."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = b"".join(texts)
        self.bounds = sizes_to_offsets([len(text) for text in texts])

    def values(self, start: int, end: int) -> np.ndarray:
        """Return one integer per unit in ``[start, end)``. Equal units get equal values."""
        return np.frombuffer(self.data, np.uint8)[start:end].astype(np.uint64)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the text slice for each range of units."""
        data = self.data
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


class WordUnits(ByteUnits):
    """Texts as word units, with whitespace normalized to a single space after each word."""

    def __init__(self, texts: Sequence[bytes]):
        super().__init__([b" ".join([*text.split(), b""]) for text in texts])
        spaces = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord(" "))
        self._offsets = np.concatenate(([0], spaces + 1))
        self._limbs = sliding_uint64_view(self.data)
        self.bounds = np.searchsorted(self._offsets, self.bounds)

    def values(self, start: int, end: int) -> np.ndarray:
        offsets = self._offsets[start : end + 1]
        return hash_spans(self._limbs, offsets[:-1], offsets[1:] - 1)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return super().cut(self._offsets[starts], self._offsets[ends])


class Fragments(NamedTuple):
    """Per-fragment arrays: first window, window count, anchor hash and anchor occurrence count."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    occurrences: np.ndarray


def _find_anchor_changes(
    units: ByteUnits, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offset and anchor hash wherever the anchor moves, ignoring text bounds."""
    ngram_size = max(1, 2 * window_size // 5)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for offset in range(0, int(units.bounds[-1]) - window_size + 1, _PAGE_WINDOWS):
        hashes = mix64(
            window_hashes(
                units.values(offset, offset + _PAGE_WINDOWS + window_size - 1),
                ngram_size,
            )
        )
        hashes_with_position = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = window_minima(hashes_with_position, window_size - ngram_size + 1)
        change_points = np.flatnonzero(run_start_mask(minimizers))
        starts.append(offset + change_points)
        anchors.append(mix64(hashes[minimizers[change_points] & _POSITION_MASK]))
    return np.concatenate(starts), np.concatenate(anchors)


def split_into_fragments(units: ByteUnits, window_size: int) -> Fragments:
    """Group windows into fragments in text order, skipping windows that cross a text boundary."""
    change_points, anchors = _find_anchor_changes(units, window_size)
    text_starts = units.bounds[:-1]
    window_limits = np.maximum(text_starts, units.bounds[1:] - window_size + 1)
    split_points = np.sort(
        np.concatenate((change_points, text_starts, window_limits)), kind="stable"
    )
    split_points = split_points[run_start_mask(split_points)]
    text_ids = find_segment_ids(units.bounds, split_points[:-1])
    in_bounds = split_points[:-1] < window_limits[text_ids]
    starts = split_points[:-1][in_bounds]
    ends = split_points[1:][in_bounds]
    text_ids = text_ids[in_bounds]
    anchors = anchors[find_segment_ids(change_points, starts)]

    positions = np.arange(len(starts))
    run_starts = np.maximum.accumulate(
        np.where(run_start_mask(anchors) | run_start_mask(text_ids), positions, 0)
    )
    fragment_offsets = np.flatnonzero((positions - run_starts) % _MAX_OCCURRENCES == 0)
    occurrences = np.diff(fragment_offsets, append=len(starts))
    counts = ends[fragment_offsets + occurrences - 1] - starts[fragment_offsets]
    return Fragments(
        starts[fragment_offsets], counts, anchors[fragment_offsets], occurrences
    )
