"""Hashing and index arithmetic on numpy arrays, for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from numpy.typing import ArrayLike

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    mixed = values + _GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def mix64_with_seed(values: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """An independent hash for each pair of a value and a small number."""
    return mix64(values + numbers.astype(np.uint64) * _GOLDEN_GAMMA)


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """The Karp-Rabin hash of every ``size`` consecutive values, built by doubling the width."""
    if len(values) < size:
        return values[:0]
    hashes, width = values, 1
    for bit in f"{size:b}"[1:]:
        hashes = (
            hashes[:-width] * np.uint64(pow(int(_GOLDEN_GAMMA), width, 1 << 64))
            + hashes[width:]
        )
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * _GOLDEN_GAMMA + values[width:]
            width += 1
    return hashes


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


class HashIndex:
    """Sorted 64-bit hashes, with a table of their leading bits that spares most searches."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        bits = len(hashes).bit_length() + 4
        self._shift = np.uint64(64 - bits)
        self._sieve = np.zeros(1 << bits, bool)
        self._sieve[hashes >> self._shift] = True

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the wanted hashes that it holds, and where it first holds each."""
        passed = np.flatnonzero(self._sieve[(wanted >> self._shift).view(np.int64)])
        nearest = np.minimum(
            np.searchsorted(self.hashes, wanted[passed]), len(self.hashes) - 1
        )
        found = self.hashes[nearest] == wanted[passed]
        return passed[found], nearest[found]


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Where parts of these sizes start when laid end to end, followed by their total."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: ArrayLike, sizes: np.ndarray) -> np.ndarray:
    """The indexes of all ranges, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def find_segment_ids(bounds: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    """The part that each index lies in."""
    return np.searchsorted(bounds, indexes, side="right") - 1


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before; the first does."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def find_true_runs(
    flags: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and exclusive ends of the longest runs of set flags that cross none of the bounds."""
    apart = np.ones(len(flags) + 1, bool)
    apart[1:-1] = flags[1:] != flags[:-1]
    apart[bounds] = True
    return np.flatnonzero(flags & apart[:-1]), np.flatnonzero(flags & apart[1:]) + 1


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flags that are set inside any of the ranges, which may overlap and come in any order."""
    starts, ends = np.sort(starts), np.sort(ends)
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    edges = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [size]))
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def chunk_by_size(sizes: ArrayLike, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive portions that exceed the limit by less than their last item."""
    starts = sizes_to_offsets(sizes)[:-1]
    return pairwise(
        [*np.flatnonzero(run_start_mask(starts // limit)).tolist(), len(starts)]
    )
