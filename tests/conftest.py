"""Fixtures shared by all tests."""

import pytest

from saldera.session import local_session
from saldera.storage.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        # Use a time zone with DST transitions, which must not affect wall-clock timestamps.
        "spark.sql.session.timeZone": "Europe/Warsaw",
    }
    session = local_session(4, conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
