"""Bin packing of documents into fixed-capacity sequences, using pairing and best-fit decreasing.

A sequence holds at most two pieces longer than a third of its capacity, so those are paired first:
the longest piece with the longest that still fits. The remaining pieces are placed in descending
order of length, each in the sequence with the least free space that can hold it.

Pieces of equal length are interchangeable, so planning uses a length histogram, whose size is
bounded by the capacity regardless of corpus size. The plan is global, so no space is wasted at
partition boundaries. Each piece is then joined to its placement by its row number within its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    flatten,
    sort_array,
    struct,
)

from rackpulse.llm.arrays import concat_ranges
from rackpulse.llm.batches import Columns, map_texts, get_utf8_texts
from rackpulse.llm.documents import get_document_texts
from rackpulse.llm.encoding import ENCODE_BATCH_BYTES, WordEncoder, make_encoder_loader
from rackpulse.llm.expressions import with_shuffled_row_number
from rackpulse.operators.joins import broadcast_if_small
from rackpulse.sources.workspace import materialize_iteration

_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


class Placement(NamedTuple):
    """A range of equal-length ``pieces`` from row number ``first``, packed ``per_sequence`` at a time."""

    length: int
    first: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity (``gap``)."""

    gap: int
    first: int
    sequences: int


class _PackingPlanner:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._left = Counter(histogram)
        self._runs: list[_SequenceRun] = []
        self._sequences = 0

    def _open(self, num_sequences: int) -> _SequenceRun:
        self._sequences += num_sequences
        return _SequenceRun(
            self._capacity, self._sequences - num_sequences, num_sequences
        )

    def _fill(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        """Place pieces in as many of the run's sequences as possible and return those sequences."""
        num_used = min(run.sequences, self._left[length] // per_sequence)
        first_piece = self._histogram[length] - self._left[length]
        offset = self._capacity - run.gap
        num_pieces = num_used * per_sequence
        self.placements.append(
            Placement(length, first_piece, num_pieces, run.first, per_sequence, offset)
        )
        self._left[length] -= num_pieces
        self._keep(
            _SequenceRun(run.gap, run.first + num_used, run.sequences - num_used)
        )
        return _SequenceRun(run.gap - length * per_sequence, run.first, num_used)

    def _keep(self, run: _SequenceRun) -> None:
        if run.gap and run.sequences:
            insort(self._runs, run)

    def match_large(self) -> None:
        lengths = sorted(
            length for length in +self._left if 3 * length > self._capacity
        )
        while lengths:
            longest = lengths[-1]
            num_candidates = bisect_right(lengths, self._capacity - longest)
            if num_candidates == len(lengths) and self._left[longest] == 1:
                num_candidates -= 1
            selected_lengths = (
                [longest, lengths[num_candidates - 1]] if num_candidates else [longest]
            )
            run = self._open(
                min(
                    self._left[size] // selected_lengths.count(size)
                    for size in selected_lengths
                )
            )
            for length in selected_lengths:
                run = self._fill(run, length, 1)
                if not self._left[length]:
                    lengths.remove(length)
            self._keep(run)

    def best_fit_rest(self) -> None:
        for length in sorted(+self._left, reverse=True):
            while remaining := self._left[length]:
                best_fit_index = bisect_left(self._runs, (length,))
                if best_fit_index < len(self._runs):
                    run = self._runs.pop(best_fit_index)
                else:
                    run = self._open(max(1, remaining // (self._capacity // length)))
                # A sequence remains the best fit until it has no room for another piece.
                self._keep(self._fill(run, length, min(remaining, run.gap // length)))


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths between 1 and ``capacity``."""
    planner = _PackingPlanner(histogram, capacity)
    planner.match_large()
    planner.best_fit_rest()
    return planner.placements


def _tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    eos_token_id: int,
    with_ids: bool,
) -> DataFrame:
    """Tokenize each document, append the EOS token and split into pieces of at most ``capacity``."""

    def tokenize_batch(batch: pa.RecordBatch, encoder: WordEncoder) -> Columns:
        token_ids, offsets = encoder.encode(get_utf8_texts(batch))
        token_ids = np.insert(token_ids, offsets[1:], eos_token_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        piece_indices = concat_ranges(0, piece_counts)
        piece_lengths = np.minimum(
            np.repeat(doc_lengths, piece_counts) - piece_indices * capacity, capacity
        )
        pieces = np.split(token_ids, np.cumsum(piece_lengths)[:-1])
        columns = {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), piece_counts),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids_crc32": [zlib.crc32(piece) for piece in pieces],
        }
        return columns | (
            {"ids": [piece.view("<i4") for piece in pieces]} if with_ids else {}
        )

    load_encoder = make_encoder_loader(docs.sparkSession, tokenizer_file)
    schema = f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA
    return map_texts(
        get_document_texts(docs),
        tokenize_batch,
        schema,
        load_encoder,
        ENCODE_BATCH_BYTES,
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2_048,
    eos_token_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and ``offset`` in that sequence.

    Only documents longer than ``capacity`` are split. Each row has ``doc_id``, the ``piece`` index,
    its ``start`` token offset in the document, ``length``, the ``ids_crc32`` checksum of its
    little-endian 32-bit token ids and, if ``with_ids`` is set, the token ``ids``. Pieces are
    contiguous within a sequence. Pieces of equal length are ordered by a hash of their id, so the
    result does not depend on partitioning.

    A null or empty text yields one piece containing only ``eos_token_id``. Rows with a null id are
    dropped, duplicate ids keep the greatest text, and other columns are ignored. Empty input
    produces an empty result.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    pieces = materialize_iteration(
        _tokenize_and_split(docs, tokenizer_file, capacity, eos_token_id, with_ids)
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    plan = np.array(plan_packing(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    placements = docs.sparkSession.createDataFrame(
        pa.table(list(plan.T), Placement._fields)
    )

    relative_index = col("number") - col("first")
    sequence_id = col("first_sequence") + call_function(
        "div", relative_index, col("per_sequence")
    )
    offset = col("first_offset") + relative_index % col("per_sequence") * col("length")
    return (
        with_shuffled_row_number(
            pieces, "number", ["length"], ["doc_id", "piece"], sum(histogram.values())
        )
        .join(broadcast_if_small(placements, plan.nbytes), "length")
        .filter((relative_index >= 0) & (relative_index < col("pieces")))
        .select(
            *pieces.columns, sequence_id.alias("sequence_id"), offset.alias("offset")
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its token ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    ``pieces`` must be the output of :func:`pack_documents` with ``with_ids=True``.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            flatten("parts.ids").alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
