"""Test text quality metrics against a Python reference, plus rule ordering and short-circuiting."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import assert_true, lit, pmod, when, xxhash64

from rackpulse.llm.documents import get_document_texts
from rackpulse.llm.quality import (
    ALL_RULES,
    RuleProfile,
    apply_rules,
    order_rules,
    profile_rules,
)
from rackpulse.llm.queries import quality_cascade
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    sample_texts,
    split_words,
)

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_measures(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_sample_metrics_match_reference_and_predictions_match_labels(spark, sample_dir):
    result_df = quality_cascade(spark, sample_dir)
    expected = {
        doc_id: reference_measures(text)
        for doc_id, text in sample_texts(sample_dir).items()
    }
    assert collect_by_id(result_df, *MEASURES) == expected
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().toString()
    )

    is_kept = collect_by_id(result_df, "kept")
    assert not any(is_kept[doc_id] for doc_id, values in expected.items() if values[-1])
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    eligible_labels = [row for row in labels if not expected[row["doc_id"]][-1]]
    assert sum(
        is_kept[row["doc_id"]] == row["quality"] for row in eligible_labels
    ) >= 0.98 * len(eligible_labels)


def test_edge_case_metrics_match_reference(spark, odd_docs, tmp_path):
    get_document_texts(odd_docs).write.parquet(str(tmp_path / "documents.parquet"))
    expected = {
        doc_id: reference_measures(text) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert collect_by_id(quality_cascade(spark, str(tmp_path)), *MEASURES) == expected


def test_rules_handle_edge_cases_and_empty_input(odd_docs, no_docs):
    is_kept = collect_by_id(apply_rules(odd_docs), "kept")
    assert is_kept == {
        doc_id: doc_id in (-(2**63), 2, 3, 4, 6, 2**63 - 1)
        for doc_id in EDGE_CASE_TEXTS
    }
    assert apply_rules(no_docs).collect() == []


def test_each_rule_rejects_matching_low_quality_text(spark):
    clean_text = generate_text("clean", 120)
    texts = {
        None: clean_text,
        "too_short": generate_text("short", 49),
        "repetitive": " ".join([generate_text("loop", 9)] * 12),
        "many_symbols": clean_text.replace(" ", "## "),
        "shouting": clean_text.upper(),
        "many_digits": " ".join(str(10_000 + 7 * n) for n in range(80)),
        "repeated_lines": "".join(
            f"{line}\nmenu\nhome\n" for line in clean_text.split("\n")
        ),
        "odd_word_length": " ".join(word * 4 for word in split_words(clean_text)),
    }
    result_df = apply_rules(documents(spark, dict(enumerate(texts.values()))))
    assert collect_by_id(result_df, "rejected_by") == dict(enumerate(texts))


def test_orders_rules_by_marginal_rejections_per_cost():
    costs = {"slow": 100, "twin": 11, "cheap": 10, "rare": 10}

    def make_profile(count: int, *rule_names: str) -> RuleProfile:
        return RuleProfile(
            frozenset(rule_names), count, {n: count * cost for n, cost in costs.items()}
        )

    profiles = [
        make_profile(30, "cheap", "twin"),
        make_profile(40, "slow"),
        make_profile(5, "rare"),
        make_profile(25),
    ]
    assert order_rules(list(costs), profiles) == ["cheap", "rare", "slow", "twin"]
    assert order_rules(list(costs), []) == list(costs)


def test_profiling_measures_rule_runtime(spark):
    docs_df = documents(
        spark, {doc_id: generate_text(doc_id, 20_000) for doc_id in range(12)}
    )
    rules = {"repetitive": ALL_RULES["repetitive"], "empty": lambda text: text == ""}
    (profile,) = profile_rules(docs_df, rules, 100)
    assert profile.documents == 12
    assert profile.nanoseconds["repetitive"] > profile.nanoseconds["empty"]


def test_rules_short_circuit_after_first_rejection(spark):
    ids_df = spark.range(200).toDF("doc_id")
    is_sampled = pmod(xxhash64("doc_id"), lit(10)) == 0
    docs_df = ids_df.withColumn(
        "text", when(is_sampled, "junk").otherwise("junk that is fatal")
    )
    rules = {
        "fragile": lambda text: assert_true(~text.contains("fatal")).isNotNull(),
        "junk": lambda text: text.startswith("junk"),
    }
    assert set(
        collect_by_id(
            apply_rules(docs_df, rules, sample_size=20), "rejected_by"
        ).values()
    ) == {"junk"}
