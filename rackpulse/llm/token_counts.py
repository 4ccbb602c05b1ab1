"""Exact token counts for documents of any size, using overlap resynchronisation.

A large document is split into overlapping chunks, which are encoded with offsets across the
cluster. Tokens near a chunk boundary may be wrong, so adjacent chunks are spliced inside their
overlap, at an offset where both start a pre-token. That splice point is stable: no token crosses a
pre-token boundary, and the pre-tokenizer regex has no lookbehind. If the left chunk matches the
full-text encoding up to that point, the right chunk therefore matches from there on. If an overlap
has no splice point, the document is retried with wider overlaps.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    count,
    greatest,
    inline,
    lag,
    least,
    lit,
    map_keys,
    octet_length,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)
from tokenizers import Tokenizer

from rackpulse.llm.arrays import run_start_mask
from rackpulse.llm.batches import Columns, map_texts, get_utf8_texts
from rackpulse.llm.documents import get_document_texts
from rackpulse.llm.encoding import ENCODE_BATCH_BYTES, WordEncoder, make_encoder_loader
from rackpulse.llm.expressions import let
from rackpulse.sources.workspace import materialize_iteration

_COUNTS_SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint"
# Both maps are keyed by a pre-token's byte offset in the document. ``head`` counts the chunk's
# tokens before that offset, and ``tail`` counts those at or after it.
_ENCODED_CHUNK_SCHEMA = f"{_COUNTS_SCHEMA}, start bigint, head map<bigint, bigint>, tail map<bigint, bigint>"

_WIDENING_FACTOR = 8

# Bytes of lookahead the pre-tokenizer regex may need to identify the start of a pre-token.
_LOOK_AHEAD = 12


def _count_unchunked(batch: pa.RecordBatch, encoder: WordEncoder) -> Columns:
    _, offsets = encoder.encode(get_utf8_texts(batch))
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": batch["n_bytes"],
        "n_tokens": np.diff(offsets),
    }


def _encode_chunk(
    tokenizer: Tokenizer, chunk: bytes, start: int, stride: int, overlap: int
) -> tuple[int, list, list]:
    """Return a chunk's token count and the candidate splice points in its two overlaps."""
    # Only characters split by a chunk boundary fail to decode.
    encoding = tokenizer.encode(chunk.decode(errors="ignore"), add_special_tokens=False)
    char_starts = np.flatnonzero(np.frombuffer(chunk, np.uint8) >> 6 != 2)
    token_indices = np.flatnonzero(
        run_start_mask(np.array(encoding.word_ids, np.int64))
    )
    char_offsets = encoding.offsets
    byte_offsets = char_starts[
        [char_offsets[index][0] for index in token_indices.tolist()]
    ]

    # Near a chunk boundary, a truncated added token or contraction may parse as other pre-tokens.
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    margin = _LOOK_AHEAD + max(
        (len(token.content.encode()) for token in added_tokens), default=0
    )
    is_stable = (
        run_start_mask(byte_offsets)
        & (byte_offsets >= margin)
        & (byte_offsets <= len(chunk) - margin)
    )

    def build_map_entries(mask: np.ndarray, counts: np.ndarray) -> list:
        return list(zip((start + byte_offsets[mask]).tolist(), counts[mask].tolist()))

    head = build_map_entries(is_stable & (byte_offsets < overlap), token_indices)
    tail = build_map_entries(
        is_stable & (byte_offsets >= stride), len(encoding) - token_indices
    )
    return len(encoding), head, tail


def _count_chunked(
    texts: DataFrame, load_encoder: Callable[[], WordEncoder], stride: int, overlap: int
) -> DataFrame:
    """Count tokens using a chunk every ``stride`` bytes; the count is null if any splice fails."""

    def encode_batch(batch: pa.RecordBatch, encoder: WordEncoder) -> Columns:
        chunks = zip(get_utf8_texts(batch), batch["start"].to_pylist())
        encoded = [
            _encode_chunk(encoder.tokenizer, *chunk, stride, overlap)
            for chunk in chunks
        ]
        passthrough_columns = {
            name: batch[name] for name in ("doc_id", "n_bytes", "start")
        }
        return passthrough_columns | dict(
            zip(("n_tokens", "head", "tail"), map(list, zip(*encoded)))
        )

    def split_into_chunks(data: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            size = least(lit(stride + overlap), col("n_bytes") - start)
            text = data.substr(start.cast("int") + 1, size.cast("int"))
            return struct(start.alias("start"), text.alias("text"))

        max_start = greatest(col("n_bytes") - overlap - 1, lit(0))
        return transform(sequence(lit(0), max_start, lit(stride)), build_chunk)

    chunks = texts.select(
        "doc_id", "n_bytes", inline(let(col("text").cast("binary"), split_into_chunks))
    )
    encoded = map_texts(
        chunks.repartition("doc_id", "start"),
        encode_batch,
        _ENCODED_CHUNK_SCHEMA,
        load_encoder,
    )

    prev_tail = lag("tail").over(Window.partitionBy("doc_id").orderBy("start"))
    splice_offset = array_min(array_intersect(map_keys("before"), map_keys("head")))
    overlap_tokens = try_element_at("before", splice_offset) + try_element_at(
        "head", splice_offset
    )
    net_tokens = col("n_tokens") - when(col("start") == 0, 0).otherwise(overlap_tokens)
    total_tokens = when(count("gained") == count("*"), F.sum("gained"))
    spliced = encoded.withColumn("before", prev_tail).withColumn("gained", net_tokens)
    return spliced.groupBy("doc_id", "n_bytes").agg(
        total_tokens.alias("n_tokens"), count("*").alias("n_chunks")
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_bytes: int = 32_768,
    overlap_bytes: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and the final ``n_chunks`` for each document.

    The count matches the tokenizer's for the full text, without added special tokens, truncation or
    padding. A document that fits in one chunk needs no splicing and is encoded without
    repartitioning. A document consisting of one very long word ends up as a single chunk.

    Null and empty texts have no tokens. Rows with a null id are dropped, duplicate ids keep the row
    with the greatest text, and other columns are ignored. Empty input returns no rows.
    """
    if not 0 < overlap_bytes <= chunk_bytes:
        raise ValueError("The overlap must be positive and no larger than a chunk")
    load_encoder = make_encoder_loader(docs.sparkSession, tokenizer_file)
    texts = get_document_texts(docs).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    fits_one_chunk = col("n_bytes") <= chunk_bytes + overlap_bytes
    counts = map_texts(
        texts.filter(fits_one_chunk),
        _count_unchunked,
        _COUNTS_SCHEMA,
        load_encoder,
        ENCODE_BATCH_BYTES,
    )
    counts = counts.withColumn("n_chunks", lit(1).cast("long"))

    pending = texts.filter(~fits_one_chunk)
    overlap = overlap_bytes
    while True:
        chunked_counts = materialize_iteration(
            _count_chunked(pending, load_encoder, max(chunk_bytes, overlap), overlap)
        )
        counts = counts.unionByName(chunked_counts.dropna(subset="n_tokens"))
        failed = chunked_counts.filter(col("n_tokens").isNull())
        if failed.isEmpty():
            return counts
        pending = texts.filter(~fits_one_chunk).join(failed, "doc_id", "left_semi")
        overlap *= _WIDENING_FACTOR
