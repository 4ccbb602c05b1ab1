"""Edge-case and empty corpus fixtures used to test every operator."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, when

from tests.comparing import make_df
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return a corpus with nulls, empty and very long texts, ties, duplicates and column conflicts."""
    extra_columns = (
        when(col("doc_id") > 3, "extra").alias(name) for name in CONFLICTING_COLUMNS
    )
    return (
        make_df(spark, "doc_id bigint, text string", EDGE_CASE_ROWS)
        .repartition(3)
        .select("*", *extra_columns)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, {})
