"""Shared Spark session and helpers for the test suite.

The session runs locally with a fresh warehouse and checkpoint folder per
test run. Tests that read the shared test tables take their folder from the
``TEST_DATA_DIR`` environment variable (holding sf0.001, sf0.01, sf0.1).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import DataFrame, SparkSession


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerloom-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch: str) -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerloom-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf0001(test_data_dir: str) -> str:
    return f"{test_data_dir}/sf0.001"


def strings(spark: SparkSession, columns: list[str], rows: list[tuple]) -> DataFrame:
    """A DataFrame of string columns from literal rows."""
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame(rows, schema)


def stored(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as one Parquet file and read it back, so it has a stored order."""
    df.coalesce(1).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)
