"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and is
written as Parquet. All but the last preserve the input columns, including any extra columns
regardless of their names.

Every stage drops rows with a null ``doc_id``, deduplicates by id keeping the greatest text, treats
null text as empty, and passes through nulls in other columns. Texts are never truncated, ties are
broken by the smaller id, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from rackpulse.llm.decontamination import flag_contaminated
from rackpulse.llm.documents import (
    read_corpus_table,
    read_documents,
    read_and_repartition,
    exclude_documents,
)
from rackpulse.llm.encoding import resolve_tokenizer_path
from rackpulse.llm.expressions import WORD_CHARACTER
from rackpulse.llm.line_dedup import remove_repeated_lines
from rackpulse.llm.near_dedup import cluster_near_duplicates
from rackpulse.llm.packing import pack_documents
from rackpulse.llm.queries import (
    PACKING_TOKENIZER,
    TOXICITY_THRESHOLD,
    train_corpus_tagger,
)
from rackpulse.llm.toxicity import score_toxicity
from rackpulse.sources.workspace import unique_folder_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a tagger trained on the labels in ``sf_dir``.

    Null and empty texts are kept. If there are no labels, all documents are kept.
    """
    scores = score_toxicity(docs, train_corpus_tagger(spark, sf_dir))
    return exclude_documents(docs, scores.filter(col("score") >= TOXICITY_THRESHOLD))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose all words.

    ``n_chars`` is recomputed when the text changes. Texts that were already null or empty are
    kept unchanged.
    """
    is_changed = size("removed_lines") > 0
    row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = when(
            is_changed, F.length("text").cast(docs.schema["n_chars"].dataType)
        )
        row = row.withField("n_chars", length.otherwise(col("original.n_chars")))
    should_keep = ~is_changed | col("text").rlike(WORD_CHARACTER)
    return (
        remove_repeated_lines(docs)
        .filter(should_keep)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null texts and texts without words form a single cluster.
    """
    clusters = cluster_near_duplicates(docs)
    return exclude_documents(docs, clusters.filter(col("doc_id") != col("class_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item in ``sf_dir``.

    Null and empty texts are kept. If the benchmark is empty, all documents are kept.
    """
    flags = flag_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, flags.filter("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences; an empty text counts as one token."""
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is written to ``<output>/<name>``, which must not exist yet. By default the output is
    a new directory under ``spark.checkpoint.dir``.
    """
    output = output or unique_folder_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(path := f"{output}/{name}")
        docs = read_and_repartition(spark, path)
    return spark.read.parquet(path)
