"""Detect documents that contain benchmark items, even when the items' parts are reordered.

Documents and items are joined on seeds: token n-grams of the minimum match length. Pairs whose
shared seeds could cover enough of the item are verified with greedy tiling (see
:mod:`rackpulse.llm.tiling`) and scored by the fraction of item tokens that the tiles cover. Tiles
may occur at any position and in any order.

The benchmark is broadcast in size-limited blocks. The corpus is scanned once per block and is
never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct

from rackpulse.llm.arrays import (
    HashIndex,
    run_start_mask,
    ranges_to_mask,
    find_segment_ids,
    concat_ranges,
    window_hashes,
)
from rackpulse.llm.batches import Columns, map_texts
from rackpulse.llm.documents import select_and_cast, get_document_texts
from rackpulse.llm.tiling import Tile, find_greedy_tiles
from rackpulse.llm.words import WordSpans, split_normalized_words
from rackpulse.sources.workspace import materialize_iteration

BenchmarkItem = tuple[int | None, str]

_OVERLAPS_SCHEMA = (
    "doc_id bigint, item_id bigint, coverage double, "
    "tiles array<struct<item_start: bigint, doc_start: bigint, length: bigint>>"
)


class _Seeds(NamedTuple):
    """Token hashes for a batch of texts, plus the position and hash of each seed within a text."""

    tokens: np.ndarray
    bounds: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, words: WordSpans, seed_size: int) -> _Seeds:
        tokens, bounds = words.hashes(), words.bounds
        positions = concat_ranges(
            bounds[:-1], np.maximum(np.diff(bounds) - seed_size + 1, 0)
        )
        return cls(
            tokens, bounds, positions, window_hashes(tokens, seed_size)[positions]
        )

    def text(self, index: int) -> np.ndarray:
        return self.tokens[self.bounds[index] : self.bounds[index + 1]]


class _BenchmarkBlock:
    """A block of benchmark items, indexed by seed hash."""

    def __init__(self, items: list[BenchmarkItem], min_match: int, threshold: float):
        self._ids = [item_id for item_id, _ in items]
        self._min_match = min_match
        self._threshold = threshold
        self._items = _Seeds.of(
            split_normalized_words([text for _, text in items]), min_match
        )
        order = np.argsort(self._items.hashes)
        self._index = HashIndex(self._items.hashes[order])
        self._positions = self._items.positions[order]

    def _candidates(self, seeds: np.ndarray) -> list[int]:
        """Return the indexes of items whose coverage by these distinct seeds meets the threshold.

        Seed coverage is an upper bound on tile coverage.
        """
        starts, ends = (
            self._index.hashes.searchsorted(seeds, side) for side in ("left", "right")
        )
        positions = np.sort(self._positions[concat_ranges(starts, ends - starts)])
        newly_covered = np.minimum(
            np.diff(positions, prepend=-self._min_match), self._min_match
        )
        bounds = self._items.bounds
        segment_ids = find_segment_ids(bounds, positions)
        run_starts = np.flatnonzero(run_start_mask(segment_ids))
        items = segment_ids[run_starts]
        max_coverage = np.add.reduceat(newly_covered, run_starts) / (
            bounds[items + 1] - bounds[items]
        )
        return items[max_coverage >= self._threshold].tolist()

    def _tiles(self, item: np.ndarray, document: np.ndarray) -> list[Tile]:
        """Tile the document spans covered by shared seeds, keeping one separator token after each."""
        size = self._min_match
        seeds = np.flatnonzero(
            np.isin(window_hashes(document, size), window_hashes(item, size))
        )
        positions = np.flatnonzero(
            ranges_to_mask(len(document) + 1, seeds, seeds + size + 1)[:-1]
        )
        # Zero out tokens not covered by a seed so that matches cannot cross span boundaries.
        span_tokens = np.where(
            ranges_to_mask(len(document), seeds, seeds + size), document, 0
        )[positions]
        tiles = find_greedy_tiles(item, span_tokens, size)
        return [
            tile._replace(text_start=int(positions[tile.text_start])) for tile in tiles
        ]

    def overlaps(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Yield ``(doc_id, item_id, coverage, tiles)`` for each pair that meets the threshold."""
        docs = _Seeds.of(
            split_normalized_words(batch["text"].to_pylist()), self._min_match
        )
        matches, _ = self._index.find(docs.hashes)
        segment_ids = find_segment_ids(docs.bounds, docs.positions[matches])
        run_starts = np.flatnonzero(run_start_mask(segment_ids))
        for doc_index, seeds in zip(
            segment_ids[run_starts].tolist(),
            np.split(docs.hashes[matches], run_starts[1:]),
        ):
            for item_index in self._candidates(np.unique(seeds)):
                item = self._items.text(item_index)
                tiles = self._tiles(item, docs.text(doc_index))
                coverage = sum(tile.length for tile in tiles) / len(item)
                if coverage >= self._threshold:
                    yield batch["doc_id"][doc_index].as_py(), self._ids[
                        item_index
                    ], coverage, tiles


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield distinct items in at least one block. Only single-item blocks may exceed the limit."""
    items = (
        select_and_cast(benchmark, item_id="long", text="string")
        .dropna(subset="text")
        .distinct()
    )
    block: list[BenchmarkItem] = []
    remaining_bytes = block_bytes
    for item_id, text in items.toLocalIterator():
        item_bytes = len(text.encode()) + 8
        if block and item_bytes > remaining_bytes:
            yield block
            block, remaining_bytes = [], block_bytes
        block.append((item_id, text))
        remaining_bytes -= item_bytes
    yield block


def _find_overlaps(
    texts: DataFrame, items: list[BenchmarkItem], min_match: int, threshold: float
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items)

    def search_batch(batch: pa.RecordBatch, block: _BenchmarkBlock) -> Columns:
        rows = list(block.overlaps(batch))
        names = ("doc_id", "item_id", "coverage", "tiles")
        return {name: [row[i] for row in rows] for i, name in enumerate(names)}

    def build_index() -> _BenchmarkBlock:
        return _BenchmarkBlock(broadcast_items.value, min_match, threshold)

    overlaps = materialize_iteration(
        map_texts(texts, search_batch, _OVERLAPS_SCHEMA, build_index)
    )
    broadcast_items.unpersist()
    return overlaps


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    min_match: int = 4,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag documents that cover at least ``threshold`` of the tokens of any benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Tokens are lowercased alphanumeric runs.
    Returns one row per document with ``doc_id``, ``contaminated`` and ``n_items`` (the number of
    matched items), plus the ``item_id``, ``coverage`` and ``tiles`` (in token offsets) of the item
    with the highest coverage, or nulls if none matches. Ties are broken by the smallest item id.

    Null texts and items, and those shorter than ``min_match`` tokens, never match. Long texts are
    not truncated. Items with a null id can still match, and duplicate items count once. Documents
    with a null id are dropped, duplicate ids keep the maximum text, and other columns are ignored.
    An empty corpus returns no rows, and an empty benchmark flags no documents.
    """
    if not 0 < threshold <= 1 or min_match < 1:
        raise ValueError(
            "The threshold must be in (0, 1] and a match at least one token"
        )
    texts = get_document_texts(docs)
    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    overlaps = (_find_overlaps(texts, items, min_match, threshold) for items in blocks)
    details = struct("item_id", "coverage", "tiles")
    best_match = min_by(details, struct(-col("coverage"), "item_id", "tiles")).alias(
        "best"
    )
    summary = (
        reduce(DataFrame.union, overlaps)
        .groupBy("doc_id")
        .agg(count("*").alias("n"), best_match)
    )
    return texts.join(summary, "doc_id", "left").select(
        "doc_id",
        col("n").isNotNull().alias("contaminated"),
        coalesce("n", lit(0)).alias("n_items"),
        "best.*",
    )
