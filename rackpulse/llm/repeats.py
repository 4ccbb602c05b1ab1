"""Exact deduplication of repeated text windows across a corpus.

The corpus is too large to index in one task, and one row per window would be many times its size.
Instead, documents are hashed into *partitions* of bounded size (the ``shelf`` column), and each
window is routed by its anchor (see :mod:`rackpulse.llm.fragments`) to a *bucket* (the ``block``
column), which co-locates identical windows:

1. Partitions emit anchor counts, and buckets return the anchors that occur more than once.
2. Partitions emit the text fragments around those anchors, and a detector finds the repeats within
   each bucket. Hashes are only used for routing; the comparison uses the actual text.
3. Partitions receive the positions of their repeated windows and remove them.

Texts are shuffled once, and each exchange between a partition and a bucket is one row of arrays.
To avoid skew, exact duplicate documents emit nothing, each partition deduplicates its fragments
before sending them, and the windows of a hot anchor are spread across buckets by their own hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, sha2, unhex, xxhash64

from rackpulse.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    ranges_to_mask,
    find_segment_ids,
    concat_ranges,
    find_true_runs,
)
from rackpulse.llm.batches import (
    SUB_BATCH_BYTES,
    SPANS_TYPE,
    Columns,
    arrow_schema,
    build_list_array,
    build_span_array,
    get_utf8_texts,
)
from rackpulse.llm.documents import get_document_texts
from rackpulse.llm.fragments import ByteUnits, Fragments, split_into_fragments
from rackpulse.llm.words import sliding_uint64_view, hash_spans

# Takes fragment texts in corpus order, their document ids and the window size, and returns a mask
# over all the fragments' windows that is true for repeats.
RepeatDetector = Callable[[pa.BinaryArray, np.ndarray, int], np.ndarray]

_MIN_PARTITION_BYTES = 8 << 20
_ROW_BYTES = 16

# A mark is a (first window, window count, source) triple. The source is either this sentinel, for
# known repeats, or the start of an identical range of windows whose repeat flags are copied.
_REPEATED = -1

_ROUTING_SCHEMA = "shelf int, block int"
_ANCHORS_SCHEMA = f"{_ROUTING_SCHEMA}, keys array<int>, counts array<int>"
_SHARED_ANCHORS_SCHEMA = f"{_ROUTING_SCHEMA}, keys array<int>, crowded array<boolean>"
_FRAGMENTS_SCHEMA = (
    f"{_ROUTING_SCHEMA}, keys array<int>, doc_ids array<bigint>, starts array<int>, counts array<int>, "
    "texts array<binary>, marks array<int>"
)
_MARKS_SCHEMA = "shelf int, marks array<int>"
_RESULT_SCHEMA = (
    f"doc_id bigint, n_units bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary"
)


@dataclass(frozen=True)
class DedupStrategy:
    """Unit type, window size, repeat detector, and whether repeats within a document count."""

    units: type[ByteUnits]
    window: int
    judge: RepeatDetector
    within_documents: bool


def _flatten_list_column(rows: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(rows[name]).to_numpy()


def _repeat_per_key(rows: pa.Table, name: str) -> np.ndarray:
    """Repeat a scalar column's value once per element of the row's ``keys``."""
    key_counts = pc.list_value_length(rows["keys"]).fill_null(0).to_numpy()
    return np.repeat(rows[name].to_numpy(), key_counts)


def _group_by_destination(
    destination_col: str, destinations: np.ndarray, **columns: np.ndarray | pa.Array
) -> Columns:
    """Return one row per destination, collecting each column's values into a list."""
    order = np.argsort(destinations, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(destinations[order]))
    offsets = np.append(group_starts, len(order))
    list_columns = {
        name: build_list_array(offsets, pc.take(values, order))
        for name, values in columns.items()
    }
    return {destination_col: destinations[order][group_starts], **list_columns}


def _hash_texts(texts: pa.BinaryArray) -> np.ndarray:
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    return hash_spans(
        sliding_uint64_view(b"".join(texts.to_numpy(False))), offsets[:-1], offsets[1:]
    )


class _DocumentPartition:
    """A partition's documents, sorted by id. A row with null text flags an exact duplicate."""

    def __init__(self, rows: pa.Table, strategy: DedupStrategy):
        docs = rows.drop_null().sort_by("doc_id")
        self.number = rows["shelf"][0].as_py()
        self.method = strategy
        self.ids = docs["doc_id"].to_numpy()
        self.is_copy = np.isin(
            self.ids, rows["doc_id"].filter(rows["text"].is_null()).to_numpy()
        )
        self.units = strategy.units(get_utf8_texts(docs))

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        return find_segment_ids(self.units.bounds, positions)

    def fragments(self) -> Fragments:
        all_fragments = split_into_fragments(self.units, self.method.window)
        keep_mask = ~self.is_copy[self.documents_at(all_fragments.starts)]
        return Fragments(*(column[keep_mask] for column in all_fragments))

    def merge_equal(
        self, starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, pa.BinaryArray, np.ndarray]:
        """Deduplicate fragments; return first-occurrence indices, their texts and duplicates' marks."""
        texts = self.units.cut(starts, starts + counts + self.method.window - 1)
        encoded = pa.array(texts, pa.binary()).dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_first = run_start_mask(np.maximum.accumulate(codes))
        sources = starts[is_first][codes]
        in_later_doc = self.documents_at(sources) != self.documents_at(starts)
        sources[in_later_doc | self.method.within_documents] = _REPEATED
        marks = np.column_stack((starts, counts, sources))[~is_first]
        return np.flatnonzero(is_first), encoded.dictionary, marks

    def removed_units(self, marks: np.ndarray) -> np.ndarray:
        """Return a mask of the units covered by a repeated window."""
        offsets = self.units.bounds
        window_size = self.method.window
        starts, counts, sources = marks.astype(np.int64).T
        is_resolved = sources == _REPEATED
        is_repeated = ranges_to_mask(
            offsets[-1], starts[is_resolved], (starts + counts)[is_resolved]
        )
        target_windows, source_windows = (
            concat_ranges(positions[~is_resolved], counts[~is_resolved])
            for positions in (starts, sources)
        )
        # Propagate twice: a fragment may reference another whose own windows reference others.
        for _ in range(2):
            is_repeated[target_windows] = is_repeated[source_windows]
        starts, ends = find_true_runs(is_repeated, offsets)
        is_fully_removed = self.is_copy & (np.diff(offsets) >= window_size)
        return ranges_to_mask(
            offsets[-1],
            np.concatenate((starts, offsets[:-1][is_fully_removed])),
            np.concatenate((ends + window_size - 1, offsets[1:][is_fully_removed])),
        )


@dataclass(frozen=True)
class _DedupSteps:
    """Deduplication steps for ``parts`` partitions and the same number of buckets.

    An anchor with more than ``crowd`` occurrences is treated as a hot key.
    """

    method: DedupStrategy
    parts: int
    crowd: int

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to routing keys: bucket id in the high 32 bits, in-bucket key in the low 32."""
        return (hashes % np.uint64(self.parts << 32)).astype(np.int64)

    def _to_blocks(
        self, partition: _DocumentPartition, routing_keys: np.ndarray, **columns
    ) -> Columns:
        rows = _group_by_destination(
            "block", routing_keys >> 32, keys=routing_keys.astype(np.int32), **columns
        )
        return {"shelf": np.full(len(rows["block"]), partition.number), **rows}

    def report_anchors(self, docs: pa.Table) -> Columns:
        partition = _DocumentPartition(docs, self.method)
        fragments = partition.fragments()
        routing_keys = np.repeat(
            self._addresses(fragments.anchors), fragments.occurrences
        )
        unique_keys, counts = np.unique(routing_keys, return_counts=True)
        return self._to_blocks(partition, unique_keys, counts=counts)

    def answer_shared(self, anchor_counts: pa.Table) -> Columns:
        keys = _flatten_list_column(anchor_counts, "keys")
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        totals = np.bincount(codes, _flatten_list_column(anchor_counts, "counts"))[
            codes
        ]
        is_shared = totals > 1
        partition_ids = _repeat_per_key(anchor_counts, "shelf")
        is_hot = totals > self.crowd
        rows = _group_by_destination(
            "shelf",
            partition_ids[is_shared],
            keys=keys[is_shared],
            crowded=is_hot[is_shared],
        )
        return {
            "block": np.full(len(rows["shelf"]), anchor_counts["block"][0].as_py()),
            **rows,
        }

    def send_fragments(self, docs: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        partition = _DocumentPartition(docs, self.method)
        bucket_ids = _repeat_per_key(shared_anchors, "block").astype(np.int64)
        shared_keys = bucket_ids << 32 | _flatten_list_column(
            shared_anchors, "keys"
        ).view(np.uint32)
        hot_keys = shared_keys[_flatten_list_column(shared_anchors, "crowded")]

        starts, counts, anchors, _ = partition.fragments()
        routing_keys = self._addresses(anchors)
        candidates = np.flatnonzero(pc.is_in(routing_keys, pa.array(shared_keys)))
        unique_indices, texts, marks = partition.merge_equal(
            starts[candidates], counts[candidates]
        )
        is_hot = np.isin(routing_keys[candidates[unique_indices]], hot_keys)
        regular_indices = candidates[unique_indices][~is_hot]
        hot_indices = candidates[unique_indices][is_hot]
        window_starts = concat_ranges(starts[hot_indices], counts[hot_indices])
        unique_window_indices, window_texts, window_marks = partition.merge_equal(
            window_starts, np.ones_like(window_starts)
        )

        starts = np.concatenate(
            (starts[regular_indices], window_starts[unique_window_indices])
        )
        fragment_rows = self._to_blocks(
            partition,
            np.concatenate(
                (
                    routing_keys[regular_indices],
                    self._addresses(_hash_texts(window_texts)),
                )
            ),
            doc_ids=partition.ids[partition.documents_at(starts)],
            starts=starts,
            counts=np.concatenate(
                (counts[regular_indices], np.ones_like(unique_window_indices))
            ),
            texts=pa.concat_arrays([texts.filter(~is_hot), window_texts]),
        )
        # Pass the partition's local marks through one bucket so they return with the other marks.
        marks = np.concatenate((marks, window_marks)).ravel()
        local_marks_row = {
            "shelf": [partition.number],
            "block": [partition.number],
            "marks": [marks],
        }
        return pa.concat_tables(
            [pa.table(fragment_rows), pa.table(local_marks_row)],
            promote_options="default",
        )

    def judge_block(self, rows: pa.Table) -> Columns:
        texts = pc.list_flatten(rows["texts"]).combine_chunks()
        doc_ids, starts, counts = (
            _flatten_list_column(rows, name) for name in ("doc_ids", "starts", "counts")
        )
        source_partitions = _repeat_per_key(rows, "shelf")
        marks = [_flatten_list_column(rows, "marks").reshape(-1, 3)]
        target_partitions = [np.full(len(marks[0]), rows["block"][0].as_py())]

        # Fragments with different keys share no windows, so detection can be batched by key.
        batch_ids = _flatten_list_column(rows, "keys") % (
            1 + texts.nbytes // SUB_BATCH_BYTES
        )
        order = np.lexsort((starts, doc_ids, batch_ids))
        for batch in np.split(order, np.flatnonzero(run_start_mask(batch_ids[order])))[
            1:
        ]:
            is_repeated = self.method.judge(
                texts.take(batch), doc_ids[batch], self.method.window
            )
            offsets = sizes_to_offsets(counts[batch])
            run_starts, run_ends = find_true_runs(is_repeated, offsets)
            fragment_indices = find_segment_ids(offsets, run_starts)
            positions = (
                starts[batch[fragment_indices]] + run_starts - offsets[fragment_indices]
            )
            marks.append(
                np.column_stack(
                    (
                        positions,
                        run_ends - run_starts,
                        np.full_like(run_ends, _REPEATED),
                    )
                )
            )
            target_partitions.append(source_partitions[batch[fragment_indices]])
        destinations = np.repeat(np.concatenate(target_partitions), 3)
        return _group_by_destination(
            "shelf", destinations, marks=np.concatenate(marks).ravel()
        )

    def cut_out(self, docs: pa.Table, marks: pa.Table) -> Columns:
        partition = _DocumentPartition(docs, self.method)
        offsets = partition.units.bounds
        num_docs = len(partition.ids)
        is_removed = partition.removed_units(
            _flatten_list_column(marks, "marks").reshape(-1, 3)
        )
        starts, ends = find_true_runs(is_removed, offsets)
        doc_indices = partition.documents_at(starts)
        kept_starts, kept_ends = find_true_runs(~is_removed, offsets)
        kept_segments = pa.array(
            partition.units.cut(kept_starts, kept_ends), pa.binary()
        )
        return {
            "doc_id": partition.ids,
            "n_units": np.diff(offsets),
            "n_removed": np.bincount(doc_indices, ends - starts, num_docs).astype(
                np.int64
            ),
            "spans": build_span_array(
                num_docs,
                doc_indices,
                starts - offsets[doc_indices],
                ends - offsets[doc_indices],
            ),
            "kept": pc.binary_join(
                build_list_array(np.searchsorted(kept_starts, offsets), kept_segments),
                b"",
            ),
        }


def _apply_to_groups(
    step: Callable[..., Columns | pa.Table],
    ddl: str,
    groups: GroupedData,
    other_groups: GroupedData | None = None,
) -> DataFrame:
    """Apply ``step`` to each group, cogrouping with ``other_groups`` if provided."""
    schema = arrow_schema(ddl)

    def run_step(*tables: pa.Table) -> pa.Table:
        return pa.table(step(*tables)).select(schema.names).cast(schema)

    if other_groups is None:
        return groups.applyInArrow(lambda rows: run_step(rows), ddl)
    return groups.cogroup(other_groups).applyInArrow(
        lambda rows, other_rows: run_step(rows, other_rows), ddl
    )


def _find_exact_duplicate_ids(texts: DataFrame) -> DataFrame:
    """Return the ids of documents that are exact duplicates of a document with a smaller id."""
    digests = texts.select("doc_id", unhex(sha2("text", 256)).alias("digest"))
    canonical_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return texts.select("doc_id").join(canonical_ids, "doc_id", "left_anti")


def remove_repeats(
    docs: DataFrame, strategy: DedupStrategy, partition_bytes: int | None = None
) -> DataFrame:
    """Remove repeated windows from each document.

    Returns ``doc_id``, ``n_units``, ``n_removed``, the removed ``spans`` and the ``kept`` bytes.

    ``partition_bytes`` is the amount of text a task holds at once and does not affect the result.
    A bucket may receive a window from every partition, so the default scales with the square root
    of the corpus size, from a minimum of 8 MiB to 80 MB at 100 TB.
    """
    if strategy.window < 1:
        raise ValueError("A window must not be empty")
    texts = get_document_texts(docs)
    total_bytes = (
        texts.agg(F.sum(octet_length("text").cast("long") + _ROW_BYTES)).first()[0] or 0
    )
    partition_bytes = partition_bytes or max(
        _MIN_PARTITION_BYTES, 8 * math.isqrt(total_bytes)
    )
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        -(-total_bytes // partition_bytes),
    )
    steps = _DedupSteps(
        strategy, num_partitions, crowd=max(2, partition_bytes // 1_024)
    )

    def repartition_and_group(key: str, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(num_partitions, key).groupBy(key)

    rows = texts.unionByName(_find_exact_duplicate_ids(texts), allowMissingColumns=True)
    partition_id = pmod(xxhash64("doc_id"), lit(num_partitions)).cast("int")
    partitions = repartition_and_group("shelf", rows.withColumn("shelf", partition_id))
    anchor_counts = _apply_to_groups(steps.report_anchors, _ANCHORS_SCHEMA, partitions)
    shared_anchors = _apply_to_groups(
        steps.answer_shared,
        _SHARED_ANCHORS_SCHEMA,
        repartition_and_group("block", anchor_counts),
    )
    fragments = _apply_to_groups(
        steps.send_fragments,
        _FRAGMENTS_SCHEMA,
        partitions,
        repartition_and_group("shelf", shared_anchors),
    )
    marks = _apply_to_groups(
        steps.judge_block, _MARKS_SCHEMA, repartition_and_group("block", fragments)
    )
    return _apply_to_groups(
        steps.cut_out, _RESULT_SCHEMA, partitions, repartition_and_group("shelf", marks)
    )
