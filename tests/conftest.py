"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import builders
from tests.awkward import generate_edge_case_tables
from tilltune.session import build_session


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--seed", type=int, default=1, help="seed of the random awkward data"
    )
    parser.addoption(
        "--data",
        default="awkward,sf0.01",
        help="where to compare the queries with SQL: awkward, empty, or folders in TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        # Spread even tiny inputs across several tasks and partitions, as a large table would be.
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # This zone had a DST gap at midnight in 2017, which exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Retry a failed task once to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    """Return the path to a dataset large enough to measure the accuracy of estimates and models."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_rows(pytestconfig: pytest.Config) -> dict[str, list[dict]]:
    return generate_edge_case_tables(pytestconfig.getoption("seed"))


@pytest.fixture(scope="session")
def awkward_dir(
    spark: SparkSession, awkward_rows: dict, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return builders.write_input_tables(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return builders.write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds an input DataFrame from a table name and rows."""
    return partial(builders.table, spark)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
