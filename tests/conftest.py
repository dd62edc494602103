"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from tests.support import DuckDBReference
from tillwise.operators.joins import BROADCAST_OPTION
from tillwise.plans.value_run import run_valuation
from tillwise.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["broadcast", "too large to broadcast"])
def either_join(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with broadcast joins, and with the join strategy used for large tables."""
    if request.param != "broadcast":
        spark.conf.set(BROADCAST_OPTION, 0)
    yield
    spark.conf.unset(BROADCAST_OPTION)


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def samples_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples_dir: str) -> str:
    return f"{samples_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(samples_dir: str) -> str:
    return f"{samples_dir}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def small(small_dir: str) -> DuckDBReference:
    return DuckDBReference(small_dir)


@pytest.fixture(scope="session")
def medium(medium_dir: str) -> DuckDBReference:
    return DuckDBReference(medium_dir)


@pytest.fixture(scope="session")
def awkward(awkward_dir: str) -> DuckDBReference:
    return DuckDBReference(awkward_dir)


@pytest.fixture(scope="session")
def finished_run(
    spark: SparkSession, small_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> Path:
    """Return the output directory of a full valuation run. Tests must treat it as read-only."""
    output_dir = tmp_path_factory.mktemp("run")
    run_valuation(spark, small_dir, str(output_dir))
    return output_dir
