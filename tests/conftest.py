"""Fixtures for the Spark session and input table directories.

Tests that use ``tables`` run twice: on the smallest sample under ``TEST_DATA_DIR``, and on synthetic
tables of edge cases. Set ``TEST_SAMPLES=sf0.01,sf0.1`` to run them on other samples instead.
"""

import os
from pathlib import Path

import pytest

from lanewatch.runtime import CHECKPOINT_SETTING, build_session
from lanewatch.sinks.warehouse import Warehouse
from tests.support.odd_tables import write_edge_case_tables

SYNTHETIC = "made-up"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of samples")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd_tables"))


@pytest.fixture(
    scope="session", params=os.getenv("TEST_SAMPLES", f"sf0.001,{SYNTHETIC}").split(",")
)
def tables(request, odd_tables):
    if request.param == SYNTHETIC:
        return odd_tables
    return str(request.getfixturevalue("samples") / request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
