"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from rackpulse.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with a half-hour UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of shared sample tables at scale factor 0.01."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables with nulls, duplicates, ties and boundary values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
