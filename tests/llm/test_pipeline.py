"""Test that each pipeline stage is applied to the output of the previous stage."""

from __future__ import annotations

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rackpulse.llm.queries import benchmark_contamination, toxicity_scores
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    sample_texts,
    split_words,
)
from tests.llm.test_line_dedup import brute_force_line_dedup
from tests.llm.test_near_dedup import exact_classes
from tests.llm.test_packing import check_packing


@pytest.fixture(scope="module")
def sample_dir(sample_dir, tmp_path_factory) -> str:
    """Copy the sample and add a text wrapped at two widths, a duplicate only near dedup detects."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", corpus_dir / f"{name}.parquet")
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    rows = docs.sort_by("doc_id").to_pylist()
    for line_words in (9, 11):
        text = generate_text("wrapped", 99, line_words)
        last_row = rows[-1]
        rows.append(
            last_row
            | {"doc_id": last_row["doc_id"] + 1, "text": text, "n_chars": len(text)}
        )
    pq.write_table(
        pa.Table.from_pylist(rows, docs.schema), corpus_dir / "documents.parquet"
    )
    return str(corpus_dir)


def test_pipeline_end_to_end_on_sample(spark, sample_dir, tmp_path):
    packed_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for df in stage_dfs:
        assert df.dtypes == spark.read.parquet(f"{sample_dir}/documents.parquet").dtypes
        assert df.filter("n_chars != length(text)").isEmpty()
    non_toxic, line_deduped, near_deduped, decontaminated = (
        collect_by_id(df, "text") for df in stage_dfs
    )

    is_toxic = collect_by_id(toxicity_scores(spark, sample_dir), "predicted")
    assert non_toxic == {
        i: text for i, text in sample_texts(sample_dir).items() if not is_toxic[i]
    }
    expected_line_dedup = brute_force_line_dedup(non_toxic)
    assert line_deduped == {
        i: text for i, (text, _) in expected_line_dedup.items() if split_words(text)
    }
    assert near_deduped == {
        i: line_deduped[i] for i in exact_classes(line_deduped).values()
    }
    is_contaminated = collect_by_id(
        benchmark_contamination(spark, sample_dir), "contaminated"
    )
    assert (
        decontaminated.items()
        >= {
            i: text for i, text in near_deduped.items() if not is_contaminated[i]
        }.items()
    )
    assert not any(
        is_contaminated[i] and text == non_toxic[i]
        for i, text in decontaminated.items()
    )
    assert (
        len(is_toxic)
        > len(non_toxic)
        > len(line_deduped)
        > len(near_deduped)
        > len(decontaminated)
    )
    check_packing(packed_df.collect(), decontaminated, 2_048)


def test_keeps_shared_footer_only_in_first_document(spark, sample_dir):
    texts = {n: f"page {n}\nfooter" for n in range(3)} | {3: "footer"}
    deduped_df = corpus_pipeline.drop_repeated_lines(
        spark, documents(spark, texts), sample_dir
    )
    assert collect_by_id(deduped_df, "text") == {0: texts[0], 1: "page 1", 2: "page 2"}


@pytest.mark.parametrize(
    ("name", "dropped"),
    [("toxicity", []), ("line_dedup", [3]), ("near_dedup", [0, 1, 3, 2**63 - 1])]
    + [("decontamination", []), ("packing", [])],
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, sample_dir, odd_docs, no_docs, name, dropped
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = stage(spark, odd_docs, sample_dir).collect()
    assert {row.doc_id for row in rows} == EDGE_CASE_TEXTS.keys() - set(dropped)
    if name != "packing":
        assert len(rows) == len(EDGE_CASE_TEXTS) - len(dropped)
        for row in rows:
            extra_columns = dict.fromkeys(
                CONFLICTING_COLUMNS[1:], "extra" if row.doc_id > 3 else None
            )
            assert row.asDict() == {
                "doc_id": row.doc_id,
                "text": row.text,
                **extra_columns,
            }
    assert stage(spark, no_docs, sample_dir).collect() == []
