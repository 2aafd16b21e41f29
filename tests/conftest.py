from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from cardmill.session import build_session
from cardmill.sources.database import Database
from tests.odd_rows import generate_edge_case_tables
from tests.support import large_data_paths, session_settings, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "cardmill-tests", session_settings(tmp_path_factory.mktemp("spark"))
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def run(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Return a helper that runs a query on source tables passed by keyword. All other tables are empty."""
    return lambda query, **tables: query(spark, write_sources(tmp_path, **tables))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with large_data_paths(spark):
        yield


@pytest.fixture
def database(spark: SparkSession) -> Database:
    """Return an empty in-memory Derby database embedded in Spark's JVM."""
    return Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", max_connections=3
    )
