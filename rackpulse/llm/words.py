"""Vectorized word splitting and hashing for batches of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from rackpulse.llm.arrays import (
    sizes_to_offsets,
    mix64_with_seed,
    concat_ranges,
    find_true_runs,
)

_WHITESPACE = b" \t\n\v\f\r"
_IS_WORD_BYTE = bytes(byte not in _WHITESPACE for byte in range(256))

# Masks for the first 0 to 8 bytes of a little-endian integer.
PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def hash_spans(
    uint64_view: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span in a :func:`sliding_uint64_view`."""
    block_counts = (ends - starts + 7) >> 3
    offsets = sizes_to_offsets(block_counts)
    block_positions = concat_ranges(0, block_counts)
    blocks = uint64_view[np.repeat(starts, block_counts) + 8 * block_positions]
    last_indices = offsets[1:] - 1
    tail_sizes = ends - starts - 8 * (block_counts - 1)
    blocks[last_indices] &= PREFIX_BYTE_MASKS[tail_sizes]
    # Seed each 8-byte block's hash with its position. The last block's seed also includes its size,
    # to distinguish trailing NUL bytes from padding.
    block_positions <<= 4
    block_positions[last_indices] += tail_sizes
    return np.add.reduceat(mix64_with_seed(blocks, block_positions), offsets[:-1])


class WordSpans:
    """Byte spans of the words in a batch of concatenated texts, split on ASCII whitespace.

    ``starts`` and ``ends`` are byte offsets into ``data``. ``bounds`` holds the index of each
    text's first word, followed by the total word count.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b"".join(texts)
        self._text_bounds = sizes_to_offsets([len(text) for text in texts])
        in_word = np.frombuffer(self.data.translate(_IS_WORD_BYTE), bool)
        self.starts, self.ends = find_true_runs(in_word, self._text_bounds)
        self.bounds = np.searchsorted(self.starts, self._text_bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        return hash_spans(sliding_uint64_view(self.data), self.starts, self.ends)

    def characters_before(
        self, byte_offsets: np.ndarray, texts: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets to code point offsets within the texts indexed by ``texts``."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 2
        )
        text_starts = self._text_bounds[texts]
        continuation_counts = np.searchsorted(
            continuation_offsets, byte_offsets
        ) - np.searchsorted(continuation_offsets, text_starts)
        return byte_offsets - text_starts - continuation_counts


def _normalize_code_point(code_point: int) -> int:
    character = chr(code_point)
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LMN" else " "
    )


def split_normalized_words(texts: Sequence[str]) -> WordSpans:
    """Split texts into lower-cased runs of letters, marks and digits, keeping code point offsets."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    lookup_table = np.zeros(int(code_points.max(initial=0)) + 1, "<u4")
    lookup_keys = [
        *range(min(len(lookup_table), 256)),
        *np.unique(code_points[code_points >= 256]).tolist(),
    ]
    lookup_table[lookup_keys] = [
        _normalize_code_point(code_point) for code_point in lookup_keys
    ]
    normalized = lookup_table.take(code_points).tobytes().decode("utf-32-le")
    offsets = sizes_to_offsets([len(text) for text in texts]).tolist()
    return WordSpans(
        [normalized[start:end].encode() for start, end in pairwise(offsets)]
    )
