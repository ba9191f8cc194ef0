"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from habitlens.limits import BROADCAST_ROWS, FP_GROWTH_ITEMS, MATRIX_ROWS, MAX_TASK_ROWS
from habitlens.session import build_session
from tests import awkward_tables
from tests.helpers import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a time zone with daylight saving time; results must not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(awkward_tables.build_tables(), [])
    )


@pytest.fixture
def nothing_fits(spark):
    """Lower the size limits so that small tables exercise the code paths for large inputs."""
    overrides = {
        BROADCAST_ROWS.setting: 0,
        MATRIX_ROWS.setting: 7,
        MAX_TASK_ROWS.setting: 50,
        FP_GROWTH_ITEMS.setting: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
    }
    with settings(spark, overrides):
        yield
