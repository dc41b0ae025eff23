"""Shared Spark session and data directory fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.builders import write_data_dir
from tickmark.plans.skew import HOT_KEY_SETTING
from tickmark.session import build_session

STRESS_SETTINGS = {
    HOT_KEY_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A local Spark session with the standard test configuration."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def stressed(spark: SparkSession) -> SparkSession:
    """A session that treats tiny tables as large and skewed, in a time zone that observes DST.

    Auto-broadcast joins and AQE partition coalescing are disabled, and four rows make a hot key.
    """
    session = spark.newSession()
    for key, value in STRESS_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the provided sample dataset for a small company."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to edge-case tables with nulls, malformed values, ties, cycles and hot keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset in which every table is empty."""
    return write_data_dir(tmp_path_factory.mktemp("empty"))
