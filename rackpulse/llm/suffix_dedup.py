"""Byte-level substring deduplication across documents using suffix arrays (Lee et al., 2022).

Suffixes that may share a long prefix are grouped into the same block (see
:mod:`rackpulse.llm.repeats`). Bucket-pointer refinement then sorts them until each bucket holds the
occurrences of one substring. Occurrences outside the earliest document are duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rackpulse.llm.arrays import sizes_to_offsets, concat_ranges
from rackpulse.llm.fragments import ByteUnits
from rackpulse.llm.repeats import DedupStrategy, remove_repeats
from rackpulse.llm.suffixes import sort_suffixes


def _find_repeated_substrings(
    fragments: pa.BinaryArray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    # Dictionary-encode so that the suffixes of identical fragments are sorted only once.
    encoded = fragments.dictionary_encode()
    text = np.frombuffer(b"".join(encoded.dictionary.to_numpy(False)), np.uint8)
    sizes = pc.binary_length(encoded.dictionary).to_numpy()
    dict_indices = encoded.indices.to_numpy()
    window_counts = sizes[dict_indices] - length + 1
    buckets = sort_suffixes(text, length).pointers[
        concat_ranges(sizes_to_offsets(sizes)[dict_indices], window_counts)
    ]

    window_doc_ids = np.repeat(doc_ids, window_counts)
    min_doc_ids = np.full(len(text), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, buckets, window_doc_ids)
    return min_doc_ids[buckets] < window_doc_ids


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, partition_bytes: int | None = None
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Texts are read as UTF-8. Substrings are matched against the original input and never cross
    document boundaries, and repeats confined to one document are kept. The result has ``doc_id``,
    ``n_bytes``, ``n_removed``, the maximal removed ``spans`` with exclusive ends, and the ``kept``
    bytes, which are binary because a span may end inside a character.

    Null texts are treated as empty. A text shorter than ``length`` is kept, even if it is a
    duplicate, and long texts are searched in full. Rows with a null id are dropped, duplicate ids
    keep the row with the greatest text, and other columns are ignored. Empty input returns no rows.
    """
    strategy = DedupStrategy(
        ByteUnits, length, _find_repeated_substrings, within_documents=False
    )
    return remove_repeats(docs, strategy, partition_bytes).withColumnRenamed(
        "n_units", "n_bytes"
    )
