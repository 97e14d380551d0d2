"""Fixtures for the shared Spark session, the sample tables and small generated tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallywatch.schema import TABLE_SCHEMAS
from tallywatch.session import build_session, settings
from tests.builders import make_edge_case_tables, write_table

# Disable automatic broadcasts and partition coalescing so small inputs are planned like large ones.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def pytest_collection_finish(session: pytest.Session) -> None:
    needs_samples = any("sample_dir" in item.fixturenames for item in session.items)
    if needs_samples and not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01.", 4
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "tallywatch-tests",
        {
            # Retry a failed task once to mimic cluster behaviour.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory: about 20,000 transactions (300 frauds) and related tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    for name, rows in make_edge_case_tables().items():
        for part in range(3):
            write_table(folder, name, rows[part::3], part)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_table(folder, name, [])
    return str(folder)
