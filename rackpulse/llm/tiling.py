"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from rackpulse.llm.arrays import window_hashes, window_minima


class Tile(NamedTuple):
    """A run of tokens common to the pattern and the text that overlaps no other tile."""

    pattern_start: int
    text_start: int
    length: int


class _TilingSequence:
    """Token hashes with a mask of the tokens not yet marked by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.free = np.ones(len(tokens), bool)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and Karp-Rabin hash of each unmarked window."""
        starts = np.flatnonzero(window_minima(self.free, length))
        return starts, window_hashes(self.tokens, length)[starts]

    def is_free(self, start: int, length: int) -> bool:
        # Existing tiles are at least as long as the window, so any overlap includes an endpoint.
        return self.free[start] and self.free[start + length - 1]


def _find_longest_match_length(
    pattern: _TilingSequence, text: _TilingSequence, min_length: int, max_length: int
) -> int:
    """Binary search for the length of the longest unmarked match; return 0 if there is none."""
    best_length, length = 0, max_length
    while min_length <= max_length:
        if np.isin(pattern.windows(length)[1], text.windows(length)[1]).any():
            best_length, min_length = length, length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return best_length


def _mark_tiles(
    pattern: _TilingSequence, text: _TilingSequence, length: int
) -> list[Tile]:
    """Mark matches of the given length as tiles, from left to right in both pattern and text."""
    pattern_starts, pattern_hashes = pattern.windows(length)
    text_starts, text_hashes = text.windows(length)
    is_candidate = np.isin(text_hashes, pattern_hashes)
    starts_by_hash = defaultdict(deque)
    for start, window_hash in zip(
        text_starts[is_candidate].tolist(), text_hashes[is_candidate].tolist()
    ):
        starts_by_hash[window_hash].append(start)

    tiles = []
    for start, window_hash in zip(pattern_starts.tolist(), pattern_hashes.tolist()):
        while starts_by_hash[window_hash] and pattern.is_free(start, length):
            text_start = starts_by_hash[window_hash].popleft()
            pattern_slice = slice(start, start + length)
            text_slice = slice(text_start, text_start + length)
            if (
                text.is_free(text_start, length)
                and (pattern.tokens[pattern_slice] == text.tokens[text_slice]).all()
            ):
                pattern.free[pattern_slice] = text.free[text_slice] = False
                tiles.append(Tile(start, text_start, length))
    return tiles


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest common unmarked run of at least ``min_match`` tokens."""
    sequences = (_TilingSequence(pattern), _TilingSequence(text))
    tiles = []
    max_length = min(len(pattern), len(text))
    while length := _find_longest_match_length(*sequences, min_match, max_length):
        tiles += _mark_tiles(*sequences, length)
        max_length = min(length - 1, int(sequences[0].free.sum()))
    return tiles
