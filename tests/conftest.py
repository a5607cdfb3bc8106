"""Shared fixtures. TEST_DATA_DIR must point to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from waitline.session import build_session
from waitline.sources.warehouse import Warehouse


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    }
    with build_session("local[*]", spark_conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def small_dir():
    """Path to the supplied dataset with about 20 providers."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Path to the supplied dataset with about 200 providers, large enough for statistical assertions."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to a small synthetic dataset with nulls, ties, duplicates and cycles."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.open(spark, tmp_path / "warehouse")
