"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.builders import write_data_folder
from tests.market import generate_edge_case_market
from tickwright.session import build_session
from tickwright.sources.store import PriceStore


@pytest.fixture(scope="session")
def spark():
    """Create a small local Spark session that retries a failed task once.

    The session uses a non-UTC time zone to catch results that depend on the time zone.
    """
    settings = {
        "spark.master": "local[4, 2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tickwright tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return PriceStore(spark, tmp_path / "store")


@pytest.fixture(scope="session")
def recorded_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def market():
    return generate_edge_case_market()


@pytest.fixture(scope="session")
def awkward_data(market, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("awkward"), market)


@pytest.fixture(scope="session")
def empty_data(market, tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("empty"), {table_spec: [] for table_spec in market}
    )
