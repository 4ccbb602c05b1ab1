"""Test that packed sequences round-trip to token IDs and the plan matches per-chunk bin packing."""

from __future__ import annotations

import struct
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rackpulse.llm.encoding import resolve_tokenizer_path
from rackpulse.llm.packing import assemble_sequences, pack_documents, plan_packing
from rackpulse.llm.queries import PACKING_TOKENIZER, packed_sequences
from tests.llm.corpus import EDGE_CASE_TEXTS, sample_texts


def reference_chunks(
    texts: dict[int, str], capacity: int
) -> dict[tuple[int, int], list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    token_ids_by_doc = {
        doc_id: [*encoding.ids, 0] for doc_id, encoding in zip(texts, encodings)
    }
    return {
        (doc_id, start // capacity): token_ids[start : start + capacity]
        for doc_id, token_ids in token_ids_by_doc.items()
        for start in range(0, len(token_ids), capacity)
    }


def check_packing(rows, texts: dict[int, str], capacity: int) -> Counter:
    assert sorted(row[:5] for row in rows) == sorted(
        (
            doc_id,
            chunk_index,
            chunk_index * capacity,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )
        for (doc_id, chunk_index), ids in reference_chunks(texts, capacity).items()
    )
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_sample_packing_overhead_is_within_one_percent(spark, sample_dir):
    rows = packed_sequences(spark, sample_dir).collect()
    sequence_lengths = check_packing(rows, sample_texts(sample_dir), 2_048)
    assert len(sequence_lengths) <= 1.01 * sequence_lengths.total() / 2_048


def test_edge_case_documents_round_trip_through_sequences(odd_docs, no_docs):
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    chunks_df = pack_documents(odd_docs, tokenizer_path, capacity=100, with_ids=True)
    rows = chunks_df.collect()
    check_packing(rows, EDGE_CASE_TEXTS, 100)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(chunks_df).collect()
    }
    assert reference_chunks(EDGE_CASE_TEXTS, 100) == {
        (row.doc_id, row.piece): sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
        for row in rows
    }
    assert pack_documents(no_docs, tokenizer_path).collect() == []


def reference_bin_fills(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bin_fills = []
    while large_lengths:
        bin_fills.append(large_lengths.pop())
        if paired_length := max(
            (n for n in large_lengths if bin_fills[-1] + n <= capacity), default=0
        ):
            large_lengths.remove(paired_length)
            bin_fills[-1] += paired_length
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if best_fit := max(
            (fill for fill in bin_fills if fill + length <= capacity), default=0
        ):
            bin_fills.remove(best_fit)
        bin_fills.append(best_fit + length)
    return sorted(bin_fills)


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_histogram_plan_matches_per_chunk_packing(histogram):
    sequence_lengths = Counter()
    ranks_by_length = defaultdict(list)
    for placement in plan_packing(histogram, 30):
        for index in range(placement.pieces):
            sequence_index, slot = divmod(index, placement.per_sequence)
            sequence_id = placement.first_sequence + sequence_index
            assert (
                sequence_lengths[sequence_id]
                == placement.first_offset + slot * placement.length
            )
            sequence_lengths[sequence_id] += placement.length
            ranks_by_length[placement.length].append(placement.first + index)
    assert ranks_by_length == {
        length: list(range(count)) for length, count in histogram.items()
    }
    assert sorted(sequence_lengths.values()) == reference_bin_fills(
        list(Counter(histogram).elements()), 30
    )
