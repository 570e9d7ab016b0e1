"""Shared fixtures for Spark sessions, sandbox warehouses and test data folders."""

import pytest

from tallyhouse.session import start_session
from tallyhouse.sources.warehouse import Warehouse
from tests import odd_data
from tests.helpers import get_sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = start_session("local[*]", settings)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """A session with auto-broadcast disabled to simulate large tables, in a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.sandbox(spark)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Data folders keyed by name: the smallest sample, edge-case rows and empty tables."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    odd_data.write_folder(edge_case_dir, odd_data.generate_edge_case_tables())
    odd_data.write_folder(empty_dir, {})
    return {
        "sample": get_sample_data_dir("sf0.001"),
        "odd": str(edge_case_dir),
        "empty": str(empty_dir),
    }
