"""Compare exactly specified queries with their SQL on sample, edge-case and empty inputs."""

from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest

from rackpulse.llm.queries import (
    quality_cascade,
    repeated_bytes,
    repeated_lines,
    repeated_passages,
)
from rackpulse.sql_definitions import sql_definition
from tests.awkward_tables import arrow_table
from tests.comparing import SPARK_TYPES, assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def folders(sample_dir, tmp_path_factory) -> dict[str, str]:
    dataset_dirs = {"sample": sample_dir}
    for name, rows in {
        "odd": [*EDGE_CASE_TEXTS.items(), (11, None)],
        "empty": [],
    }.items():
        dataset_dirs[name] = str(tmp_path_factory.mktemp(name))
        table = arrow_table("doc_id bigint, text string", rows)
        pq.write_table(table, f"{dataset_dirs[name]}/documents.parquet")
    return dataset_dirs


@pytest.mark.parametrize("texts", ["sample", "odd", "empty"])
@pytest.mark.parametrize(
    "query", [quality_cascade, repeated_bytes, repeated_lines, repeated_passages]
)
def test_query_matches_sql_definition(spark, folders, query, texts):
    result = query(spark, folders[texts])
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{folders[texts]}/documents.parquet'"
        )
        expected = conn.sql(sql_definition(query))
        types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_rows(result, expected.fetchall())
