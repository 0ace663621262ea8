"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from gridspark.session import build_session
from gridspark.sources.warehouse import Warehouse
from tests.odd_market import write_edge_case_market
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Far from both UTC and market time, with its own DST rules. No result may depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("gridspark-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR does not name the sample folders."
    )


@pytest.fixture(scope="session")
def sample_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_market(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse_with(spark, tmp_path):
    """Return a factory that creates a warehouse backed by a snapshot of the given rows."""

    def create_warehouse(**rows_by_table):
        return Warehouse(
            spark,
            tmp_path / "warehouse",
            write_tables(tmp_path / "snapshot", **rows_by_table),
        )

    return create_warehouse
