"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from masthead import TableStore, build_session
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import session_settings, write_tables

# Each example is a whole table and costs several Spark jobs.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a shared local session, in a zone far from UTC to expose time zone dependencies."""
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Dfile.encoding=UTF-8",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_folder: Path) -> str:
    """Return the path to sample tables of realistic, dirty data."""
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tables(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes the given rows to each table, leaving other tables empty."""
    return lambda **rows_by_table: write_tables(tmp_path / "inputs", rows_by_table)


@pytest.fixture
def store_with(
    spark: SparkSession, tmp_path: Path, tables: Callable
) -> Callable[..., TableStore]:
    """Return a factory that creates a store with the given input rows."""
    return lambda **rows_by_table: TableStore(
        spark, str(tmp_path / "store"), tables(**rows_by_table)
    )


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so joins are planned as they are for large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
