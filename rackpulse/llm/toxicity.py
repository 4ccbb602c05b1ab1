"""Toxicity scores and toxic spans for a corpus (see :mod:`rackpulse.llm.toxic_tagger`)."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from rackpulse.llm.batches import SPANS_TYPE, Columns, map_texts, build_span_array
from rackpulse.llm.documents import select_and_cast, get_document_texts
from rackpulse.llm.toxic_tagger import Tagger, fit_tagger

# Fractions of the training sample budget allocated to toxic and clean documents.
_LABEL_FRACTIONS = {True: 1 / 3, False: 2 / 3}


def _sample_by_label(
    texts: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[list[str], list[bool]]:
    """Collect a stratified sample of texts and labels, selected deterministically by id hash."""
    valid_labels = (
        select_and_cast(labels, doc_id="long", toxic="boolean")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts, "doc_id", "left_semi")
        .withColumn("lot", xxhash64("doc_id", lit("sample")))
    )
    toxic_sample, clean_sample = (
        valid_labels.filter(col("toxic") == label)
        .orderBy("lot")
        .limit(int(fraction * max_documents))
        for label, fraction in _LABEL_FRACTIONS.items()
    )
    candidates = texts.join(broadcast(toxic_sample.union(clean_sample)), "doc_id")
    candidate_sizes = candidates.select(
        "lot", "doc_id", "toxic", octet_length("text")
    ).collect()

    remaining_bytes = {
        label: fraction * max_bytes for label, fraction in _LABEL_FRACTIONS.items()
    }
    selected_labels = {}
    for _, doc_id, label, size in sorted(candidate_sizes):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_labels[doc_id] = label
    selected_ids = pa.table({"doc_id": pa.array(list(selected_labels), pa.int64())})
    selected_texts = texts.join(
        broadcast(texts.sparkSession.createDataFrame(selected_ids)), "doc_id"
    )
    text_by_id = dict(selected_texts.collect())
    return [text_by_id[doc_id] for doc_id in selected_labels], list(
        selected_labels.values()
    )


def train_tagger(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6_000,
    max_bytes: int = 12 << 20,
) -> Tagger:
    """Train a tagger on a sample of documents, using the 0/1 ``toxic`` column of ``labels``.

    Training runs on the driver. The sample is deterministic and limited to ``max_documents`` full
    texts and ``max_bytes`` in total. Toxic documents may use up to a third of each limit.

    Null labels and labels for unknown documents are ignored, and a document with conflicting labels
    is treated as toxic. Without labels, the tagger gives every text the same low score.
    """
    return fit_tagger(
        *_sample_by_label(get_document_texts(docs), labels, max_documents, max_bytes)
    )


def score_toxicity(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the toxic ``spans`` for each document.

    Spans are code point offsets with exclusive ends. Scores depend only on the text, so identical
    texts get the same score. The tagger's size is bounded by the size of its training sample.

    Null and empty texts get the baseline score and no spans. Long texts are tagged in full. Rows
    with a null id are dropped, duplicate ids keep the row with the greatest text, and other columns
    are ignored. Empty input returns no rows.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        scores, *spans = tagger.tag(batch["text"].to_pylist())
        return {
            "doc_id": batch["doc_id"],
            "score": scores,
            "spans": build_span_array(len(batch), *spans),
        }

    return map_texts(
        get_document_texts(docs),
        score_batch,
        f"doc_id bigint, score double, spans {SPANS_TYPE}",
    )
