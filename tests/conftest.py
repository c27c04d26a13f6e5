"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from flightlake.session import build_session, session_settings
from flightlake.sources.exports import ExportFolder
from flightlake.sources.store import TableStore
from flightlake.sources.tables import INPUT_TABLES
from tests.awkward_data import build_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Allow two attempts per task so that failed tasks are retried, as on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def untuned_spark(spark):
    """Yield the session with Spark's default write settings, as in a caller's application."""
    tuned_keys = (
        "spark.sql.maxConcurrentOutputFileWriters",
        "spark.sql.codegen.hugeMethodLimit",
    )
    with session_settings(spark, {key: spark.conf.get(key) for key in tuned_keys}):
        for key in tuned_keys:
            spark.conf.unset(key)
        yield spark


def get_data_dir(name):
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(root, name))


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_TABLES, ())
    )


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")


@pytest.fixture
def exports(spark, tmp_path):
    return ExportFolder(spark, tmp_path / "exports")
