"""Shared Spark fixtures and pytest command-line options."""

import os

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from ratecraft.session import build_session

DEFAULT_TABLES = ["made-up", "sf0.001"]
MAX_CONCURRENT_QUERIES = 6
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="data for the query tests: 'made-up', 'empty' or a folder under TEST_DATA_DIR",
    )
    parser.addoption(
        "--as-if-large",
        action="store_true",
        help="run the query tests without broadcasts and with hot keys, packs and slices tiny",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and tuples."""

    def create_df(ddl: str, rows):
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)

    return create_df


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large-data plans."""
    for name, value in LARGE_DATA_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_DATA_SETTINGS:
        spark.conf.unset(name)
