"""Shared fixtures for the Spark session and the test data folders."""

import os
from pathlib import Path

import pytest

from apron.session import build_session
from tests.building import write_inputs
from tests.odd_tables import build_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST, which must not affect any result."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Limit JIT: thousands of tiny jobs spend most of their time compiling code that runs once.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("apron tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def input_dir(request) -> str:
    """Parametrize a test over the sample tables and the deliberately dirty edge-case tables."""
    return request.getfixturevalue(request.param)
