"""Corpus table readers and the input rules shared by all document operators.

- Rows with a null ``doc_id`` are dropped, since results cannot reference them.
- Rows are deduplicated by ``doc_id``, keeping the one with the maximum text.
- Null text is treated as empty. Invalid UTF-8 bytes are read as replacement characters.
- Other columns are ignored, so their names and null values have no effect.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from rackpulse.operators.joins import checkpoint_with_size
from rackpulse.sources import files
from rackpulse.sources.tables import table_path

# Below this many bytes per core, a table has too few input splits to use all cores.
_SPLIT_BYTES = 3 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_and_repartition(spark: SparkSession, path: str) -> DataFrame:
    """Read documents, repartitioning across all cores if the input is too small to split well."""
    docs = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(cores)
        if files.size(spark, path) < cores * _SPLIT_BYTES
        else docs
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return read_and_repartition(spark, table_path(data_dir, "documents"))


def _select_by_position(df: DataFrame, positions: Iterable[int]) -> DataFrame:
    names = df.columns
    renamed = df.toDF(*(f"c{i}" for i in range(len(names))))
    return renamed.select(*(col(f"c{i}").alias(names[i]) for i in positions))


def select_and_cast(df: DataFrame, **types: str) -> DataFrame:
    """Select and cast the first column matching each name exactly, even if names are ambiguous."""
    selected = _select_by_position(df, map(df.columns.index, types))
    return selected.select(
        *(col(name).cast(dtype).alias(name) for name, dtype in types.items())
    )


def _has_duplicate_ids(df: DataFrame) -> bool:
    """Check for duplicates by reading only ids, to avoid shuffling texts in the common case."""
    return not df.groupBy("doc_id").count().filter(col("count") > 1).isEmpty()


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text`` columns, deduplicated by ``doc_id``."""
    text = make_valid_utf8(coalesce("text", lit(""))).alias("text")
    texts = (
        select_and_cast(docs, doc_id="long", text="string")
        .dropna(subset="doc_id")
        .select("doc_id", text)
    )
    if _has_duplicate_ids(texts):
        return texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    return texts


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, with its column values unchanged.

    Spark resolves column names case-insensitively, so among names that differ only in case, one is
    kept: the exact ``doc_id`` or ``text`` column, otherwise the first.
    """
    positions = {name.lower(): i for i, name in reversed(list(enumerate(docs.columns)))}
    positions |= {name: docs.columns.index(name) for name in ("doc_id", "text")}
    valid_docs = _select_by_position(docs, sorted(positions.values())).filter(
        col("doc_id").isNotNull()
    )
    if not _has_duplicate_ids(valid_docs):
        return valid_docs
    row_structs = valid_docs.select(struct("*").alias("row"))
    max_row = max_by("row", struct("row.text", to_json("row"))).alias("row")
    return row_structs.groupBy("row.doc_id").agg(max_row).select("row.*")


def with_original_struct(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` and nest each row in ``original`` to avoid name collisions."""
    return deduplicate_by_id(docs).select("doc_id", struct("*").alias("original"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, keeping all their columns.

    The excluded ids are broadcast if their measured size is small, to avoid shuffling the texts.
    """
    unique_docs = deduplicate_by_id(docs)
    ids = checkpoint_with_size(
        excluded.select(col("doc_id").alias("unwanted"))
    ).for_join()
    return unique_docs.join(ids, unique_docs["doc_id"] == ids["unwanted"], "left_anti")
