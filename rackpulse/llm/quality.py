"""Quality rules applied as a short-circuiting cascade, ordered by selectivity and cost.

Every rule is profiled on a sample. The rule with the most rejections per nanosecond runs first, and
each later rule is chosen using the documents that pass the preceding ones (Babu et al., 2004).
The order affects cost but not which documents pass: a document is kept if no rule rejects it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from itertools import compress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    java_method,
    lit,
    pmod,
    regexp_count,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rackpulse.llm import text_measures as measures
from rackpulse.llm.documents import get_document_texts
from rackpulse.llm.expressions import let

log = logging.getLogger(__name__)

# A rule is a predicate on the text column that is true for documents to reject.
Rule = Callable[[Column], Column]

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOL_RATIO = 0.05
MAX_UPPERCASE_RATIO = 0.3
MAX_DIGIT_RATIO = 0.3
MAX_REPEATED_LINE_RATIO = 0.5
MEAN_WORD_LENGTH_RANGE = (3, 12)


def is_too_short(n_words: Column) -> Column:
    """Return whether a text has too few words to be useful for training."""
    return n_words < MIN_WORDS


def is_repetitive(n_words: Column, n_repeat_words: Column) -> Column:
    """Return whether the share of words in repeated phrases exceeds ``MAX_REPEAT_PERCENT``."""
    return 100 * n_repeat_words.cast("long") > MAX_REPEAT_PERCENT * n_words.cast("long")


def _too_short_rule(text: Column) -> Column:
    return is_too_short(size(measures.split_words(text)))


def _repetitive_rule(text: Column) -> Column:
    return let(
        measures.split_words(text),
        lambda words: is_repetitive(size(words), measures.count_repeated_words(words)),
    )


def _symbol_ratio_rule(text: Column) -> Column:
    return measures.count_symbols(text) > MAX_SYMBOL_RATIO * F.length(text)


def _uppercase_ratio_rule(text: Column) -> Column:
    return regexp_count(text, lit(r"\p{Lu}")) > MAX_UPPERCASE_RATIO * F.length(text)


def _digit_ratio_rule(text: Column) -> Column:
    return regexp_count(text, lit("[0-9]")) > MAX_DIGIT_RATIO * F.length(text)


def _repeated_lines_rule(text: Column) -> Column:
    return let(
        measures.non_blank_lines(text),
        lambda lines: measures.count_duplicates(lines)
        > MAX_REPEATED_LINE_RATIO * size(lines),
    )


def _mean_word_length_rule(text: Column) -> Column:
    mean_length = let(
        measures.split_words(text),
        lambda words: try_divide(measures.count_word_characters(words), size(words)),
    )
    return let(mean_length, lambda length: ~length.between(*MEAN_WORD_LENGTH_RANGE))


BASE_RULES: Mapping[str, Rule] = {
    "too_short": _too_short_rule,
    "repetitive": _repetitive_rule,
}
STYLE_RULES: Mapping[str, Rule] = {
    "many_symbols": _symbol_ratio_rule,
    "shouting": _uppercase_ratio_rule,
    "many_digits": _digit_ratio_rule,
    "repeated_lines": _repeated_lines_rule,
    "odd_word_length": _mean_word_length_rule,
}
ALL_RULES: Mapping[str, Rule] = {**BASE_RULES, **STYLE_RULES}


class RuleProfile(NamedTuple):
    """Document count and per-rule runtime for sampled documents rejected by the same set of rules."""

    rejected_by: frozenset[str]
    documents: int
    nanoseconds: Mapping[str, int]


def _time_rule(predicate: Column) -> Column:
    def nano_time() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def build_timed_result(start: Column) -> Column:
        return struct(
            predicate.alias("rejects"), (nano_time() - start).alias("nanoseconds")
        )

    return let(nano_time(), build_timed_result)


def profile_rules(
    texts: DataFrame, rules: Mapping[str, Rule], sample_size: int
) -> list[RuleProfile]:
    """Run and time every rule on about ``sample_size`` documents, sampled by id hash."""
    stride = max(1, texts.count() // sample_size)
    sample = texts.filter(pmod(xxhash64("doc_id"), lit(stride)) == 0)
    timed_results = array(*(_time_rule(rule(col("text"))) for rule in rules.values()))
    total_runtimes = (
        F.sum(col("trials")[index]["nanoseconds"]) for index in range(len(rules))
    )
    grouped = sample.select(timed_results.alias("trials")).groupBy("trials.rejects")
    return [
        RuleProfile(
            frozenset(compress(rules, reject_flags)),
            count,
            dict(zip(rules, nanoseconds)),
        )
        for reject_flags, count, *nanoseconds in grouped.agg(
            F.count("*"), *total_runtimes
        ).collect()
    ]


def order_rules(names: Sequence[str], profiles: Sequence[RuleProfile]) -> list[str]:
    """Greedily order rules by rejections per unit cost on the documents that pass earlier rules.

    Ties are broken by lower cost on the full sample, then by position in ``names``.
    """

    def total_cost(name: str, subset: Sequence[RuleProfile]) -> int:
        return 1 + sum(profile.nanoseconds[name] for profile in subset)

    def score_rule(name: str) -> tuple[float, int]:
        num_rejected = sum(
            profile.documents for profile in remaining if name in profile.rejected_by
        )
        return num_rejected / total_cost(name, remaining), -total_cost(name, profiles)

    order: list[str] = []
    remaining = list(profiles)
    while len(order) < len(names):
        order.append(max((name for name in names if name not in order), key=score_rule))
        remaining = [
            profile for profile in remaining if order[-1] not in profile.rejected_by
        ]
    return order


def apply_rules(
    docs: DataFrame, rules: Mapping[str, Rule] = ALL_RULES, sample_size: int = 1_000
) -> DataFrame:
    """Apply the rules and return ``doc_id``, ``text``, ``rejected_by`` and ``kept`` per document.

    ``rejected_by`` names the first rule that rejects the document; later rules are not evaluated.
    If several rules would reject it, the name depends on the profiled order, but ``kept`` does not.
    Neither a null rule result nor a value exactly at its threshold causes a rejection.

    A null text is treated as empty, and is therefore too short. Texts are never truncated. Rows
    with a null id are dropped, duplicate ids keep the greatest text, and other columns are ignored.
    Empty input produces an empty result.
    """
    if not rules:
        raise ValueError("A cascade needs at least one rule")
    texts = get_document_texts(docs)
    order = order_rules(list(rules), profile_rules(texts, rules, sample_size))
    log.info("Quality rules run in this order: %s", ", ".join(order))
    first_failed_rule = coalesce(
        *(when(rules[name](col("text")), name) for name in order)
    )
    evaluated = texts.withColumn("rejected_by", first_failed_rule)
    return evaluated.withColumn("kept", col("rejected_by").isNull())
