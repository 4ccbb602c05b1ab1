"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import make_df

# Names that collide with columns the operators use internally.
CONFLICTING_COLUMNS = (
    "TEXT count shelf block shard slot link keys load class_id starts original row unwanted "
    "score spans kept start length n_bytes n_words removed_lines contaminated"
).split()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int, line_words: int = 9) -> str:
    """Generate lines of synthetic words. Different seeds share at most a few consecutive words."""
    rng = random.Random(str(seed))
    syllables = "ka lo mi ne su ta ri vo é ñu ße an ot ul".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, num_words, line_words)
    )


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    """Create a multi-partition DataFrame from a mapping of document ID to text."""
    return make_df(
        spark, "doc_id bigint, text string", list(texts.items())
    ).repartition(3)


def sample_texts(data_dir: str) -> dict[int, str]:
    """Read the document texts in ``data_dir``, keyed by document ID."""
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


EDGE_CASE_ROWS = [
    (None, generate_text("nameless", 80)),
    (-(2**63), generate_text("least", 70)),
    (-5, None),
    (0, ""),
    (1, " \t\r\n\v\f "),
    (2, generate_text("tie", 90)),
    (3, generate_text("tie", 90)),
    (4, generate_text("repeated row", 60)),
    (4, generate_text("repeated row", 60)),
    (5, "a lesser version"),
    (5, "the greater version"),
    (5, None),
    (6, generate_text("long", 60_000)),
    (7, "x" * 70_000),
    (8, "ab " * 20_000),
    (9, "nul\x00 here\x1c\x85\xa0 漢字 😀 İİ é <|endoftext|> it's\r\n" * 9),
    (10, "x" * 300 + " ab" * 40),
    (2**63 - 1, generate_text("least", 70) + " and more"),
]

# EDGE_CASE_ROWS as the operators normalize them: max text per non-null ID, with null text as "".
EDGE_CASE_TEXTS = {
    doc_id: max(text or "" for other_id, text in EDGE_CASE_ROWS if other_id == doc_id)
    for doc_id, _ in EDGE_CASE_ROWS
    if doc_id is not None
}
