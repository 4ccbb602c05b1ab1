"""Queries that run the operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    inline,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    xxhash64,
)

from rackpulse.llm import text_measures as measures
from rackpulse.llm.decontamination import flag_contaminated
from rackpulse.llm.documents import (
    select_and_cast,
    read_corpus_table,
    read_documents,
    get_document_texts,
)
from rackpulse.llm.encoding import resolve_tokenizer_path
from rackpulse.llm.expressions import let
from rackpulse.llm.line_dedup import remove_repeated_lines
from rackpulse.llm.near_dedup import cluster_near_duplicates
from rackpulse.llm.packing import pack_documents
from rackpulse.llm.quality import STYLE_RULES, apply_rules, is_repetitive, is_too_short
from rackpulse.llm.sharding import assign_shards
from rackpulse.llm.substring_dedup import remove_repeated_passages
from rackpulse.llm.suffix_dedup import remove_repeated_bytes
from rackpulse.llm.token_counts import count_tokens
from rackpulse.llm.toxic_tagger import Tagger
from rackpulse.llm.toxicity import score_toxicity, train_tagger
from rackpulse.sources.workspace import materialize_iteration

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.5

_ID_BYTES = 8
_NUM_FOLDS = 5


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating identical texts."""
    docs = materialize_iteration(
        get_document_texts(read_corpus_table(spark, data_dir, "documents")).select(
            "doc_id",
            (octet_length("text").cast("long") + _ID_BYTES).alias("size"),
            crc32("text").alias("text_crc32"),
            xxhash64("text").alias("link"),
        )
    )
    return docs.join(
        assign_shards(docs, links=docs, shards=num_shards), "doc_id"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules.

    The base rules are derived from the reported metrics, so the cascade only runs the style rules.
    """
    text = col("text")

    def compute_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": measures.count_word_characters(words),
            "n_symbols": measures.count_symbols(text),
            "n_dup_lines": measures.count_duplicates(measures.non_blank_lines(text)),
            "n_repeat_words": measures.count_repeated_words(words),
        }
        return array(
            struct(
                *(metric.cast("long").alias(name) for name, metric in metrics.items())
            )
        )

    evaluated = apply_rules(read_documents(spark, data_dir), STYLE_RULES)
    doc_metrics = evaluated.select(
        "doc_id", inline(let(measures.split_words(text), compute_metrics)), "kept"
    )
    n_words = col("n_words")
    base_failed = is_too_short(n_words) | is_repetitive(n_words, col("n_repeat_words"))
    all_passed = ~base_failed & col("kept")
    return doc_metrics.select(
        *doc_metrics.columns[:-1],
        base_failed.alias("base_failed"),
        all_passed.alias("kept"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows; return word counts and a hash of each cleaned text."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte windows seen in earlier documents; return counts and a hash of each cleaned text."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the representative."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn("kept", col("doc_id") == col("class_id"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    max_tokens: int = 1_024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds ``max_tokens``."""
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    over_limit = (col("n_tokens") > max_tokens).alias("over_limit")
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_path)
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's placement."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(read_documents(spark, data_dir), tokenizer_path)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and runs of lines from each document."""
    return remove_repeated_lines(read_documents(spark, data_dir)).select(
        "doc_id", size("removed_lines").cast("long").alias("n_removed"), "text"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % _NUM_FOLDS == 0


def train_corpus_tagger(spark: SparkSession, data_dir: str) -> Tagger:
    """Train a toxicity tagger on the labelled documents, holding out one fifth of them."""
    labels = select_and_cast(
        read_corpus_table(spark, data_dir, "labels"), doc_id="long", toxic="int"
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    return train_tagger(docs, labels.filter(~_is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, toxic spans and holdout flag."""
    return score_toxicity(
        read_documents(spark, data_dir), train_corpus_tagger(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and identify the item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_documents(spark, data_dir), benchmark).drop("tiles")
