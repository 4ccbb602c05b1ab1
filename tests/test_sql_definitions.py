"""Check each report against its SQL definition on sample, edge-case and empty tables."""

from __future__ import annotations

import pytest

from rackpulse.catalog import REPORTS
from rackpulse.sql_definitions import sql_definition
from rackpulse.streaming.consumer_groups import GROUPS
from tests.comparing import assert_matches_sql, assert_rows
from tests.running_ahead import run_checks_in_background

CASES = [
    (name, tables)
    for name, report in REPORTS.items()
    for tables in ("sample", "awkward", "empty")
    if sql_definition(report) or tables == "empty"
]

IDLE_GROUPS = [
    (group.name, t.name, 0, 0, 0, None, 0) for group in GROUPS for t in group.topics
]


@pytest.fixture(scope="module")
def check_report(request, spark, sample_dir, awkward_dir, empty_dir):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def check(name: str, tables: str) -> None:
        result = REPORTS[name](spark, data_dirs[tables])
        if statement := sql_definition(REPORTS[name]):
            assert_matches_sql(result, statement, data_dirs[tables])
        else:
            assert_rows(result, IDLE_GROUPS if name == "run_consumer_groups" else [])

    yield from run_checks_in_background(request, check)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_report_matches_sql_definition(check_report, name, tables):
    check_report(name=name, tables=tables)
