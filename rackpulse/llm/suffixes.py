"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rackpulse.llm.arrays import run_start_mask


class SuffixBuckets(NamedTuple):
    """A suffix array and, for each suffix, the array index where its bucket starts."""

    order: np.ndarray
    pointers: np.ndarray


def _pack_q_grams(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's first q symbols into an int64 and return the packed values and q.

    q is the number of symbols that fit, capped at ``depth``.
    """
    bits_per_symbol = (int(symbols.max(initial=0)) + 1).bit_length()
    q = min(depth, 63 // bits_per_symbol)
    padded = np.concatenate((symbols.astype(np.int64) + 1, np.zeros(q, np.int64)))
    q_grams = np.zeros(len(symbols), np.int64)
    for offset in range(q):
        q_grams <<= bits_per_symbol
        q_grams |= padded[offset : offset + len(symbols)]
    return q_grams, q


def sort_suffixes(symbols: np.ndarray, depth: int) -> SuffixBuckets:
    """Sort suffixes into buckets that share their first ``depth`` symbols.

    Suffixes are initially bucketed by q-gram. A bucket is refined by sorting its suffixes on the
    bucket pointers of the suffixes a given offset later. Each pass uses the pointers updated by the
    previous pass, so the offset doubles. Singleton buckets are skipped in later passes.
    """
    num_suffixes = len(symbols)
    keys, sorted_depth = _pack_q_grams(symbols, depth)
    order = np.argsort(keys)
    keys = keys[order]
    suffixes = order
    slots = np.arange(num_suffixes)
    pointers = np.full(num_suffixes + depth, -1)
    while True:
        bucket_starts = np.flatnonzero(run_start_mask(keys))
        bucket_sizes = np.diff(bucket_starts, append=len(keys))
        buckets = np.repeat(slots[bucket_starts], bucket_sizes)
        pointers[suffixes] = buckets
        if sorted_depth == depth or len(bucket_starts) == len(keys):
            return SuffixBuckets(order, pointers[:num_suffixes])

        is_unsorted = np.repeat(bucket_sizes > 1, bucket_sizes)
        suffixes = suffixes[is_unsorted]
        slots = slots[is_unsorted]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = buckets[is_unsorted] * (num_suffixes + 1) + pointers[suffixes + offset]
        # The keys are already sorted except within buckets, which suits a merge sort.
        refined_order = np.argsort(keys, kind="stable")
        keys = keys[refined_order]
        suffixes = suffixes[refined_order]
        order[slots] = suffixes
        sorted_depth += offset
