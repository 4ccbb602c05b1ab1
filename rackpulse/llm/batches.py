"""Helpers for running vectorized code on size-limited Arrow batches and building its output."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rackpulse.llm.arrays import chunk_by_size

Columns = dict[str, object]

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Processing uses tens of bytes of memory per byte of text and is fastest when it fits in CPU cache.
SUB_BATCH_BYTES = 1 << 18

# Spark's default 10,000-row batches suit narrow tables. With documents they reach tens of
# megabytes, held off-heap by both the JVM and the Python worker.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4_000_000


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to the Arrow schema used for task output."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_texts(
    df: DataFrame,
    batch_fn: Callable[..., Columns],
    ddl: str,
    setup_fn: Callable[[], object] | None = None,
    sub_batch_bytes: int = SUB_BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to record batches holding about ``sub_batch_bytes`` of whole texts.

    If provided, ``setup_fn`` runs once per non-empty task, and its result is passed to ``batch_fn``
    as a second argument. Also sets the session's Arrow batch byte limit if it is not configured.
    """
    schema = arrow_schema(ddl)
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        extra_args = None
        for batch in batches:
            if extra_args is None:
                extra_args = (setup_fn(),) if setup_fn else ()
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for start, end in chunk_by_size(sizes, sub_batch_bytes):
                yield pa.record_batch(
                    batch_fn(batch[start:end], *extra_args), schema=schema
                )
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, ddl)


def get_utf8_texts(batch: pa.RecordBatch | pa.Table) -> list[bytes]:
    """Return the ``text`` column as a list of UTF-8 byte strings."""
    return batch["text"].cast(pa.large_binary()).to_pylist()


def build_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Build a list column by splitting ``values`` into rows at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_span_array(
    num_rows: int, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Build a ``SPANS_TYPE`` column from spans sorted by row index."""
    spans = pa.StructArray.from_arrays(
        [pa.array(starts), pa.array(ends)], ["start", "end"]
    )
    return build_list_array(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), spans
    )
