"""Shared fixtures for the Spark session and source data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallystar import Build, Source, Star, Warehouse, retail
from tallystar.queries.workspace import get_or_create_build
from tallystar.session import build_session, overridden
from tests.odd_tables import generate_edge_case_tables, write_source_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_source_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_source_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_source_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def large_dimensions(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate production-sized dimension tables."""
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["sample", "odd", "empty"])
def any_dir(request) -> str:
    """Parametrize over source directories. Edge-case data uses the large-dimension code paths."""
    if request.param == "odd":
        request.getfixturevalue("large_dimensions")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def source(spark, odd_dir) -> Source:
    return Source(spark, odd_dir)


@pytest.fixture(scope="session")
def star(source) -> Star:
    return retail.load_star(source)


@pytest.fixture(scope="session")
def build(source) -> Build:
    return get_or_create_build(source)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
