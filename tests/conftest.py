"""Spark session and directory fixtures shared by all tests."""

import os

import pytest
from pyspark.sql import SparkSession

from snapwake.operators.skew import HOT_ROWS_SETTING
from snapwake.sources.scratch import SHARED_FOLDER_SETTING, create_local_table
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and row tuples."""
    return lambda schema, rows: create_local_table(spark, rows, schema)


@pytest.fixture(params=["plain", "hot"])
def either_path(request, spark):
    """Run a test twice: with the defaults, and with the hot-key threshold set to three rows."""
    with settings(spark, {HOT_ROWS_SETTING: "3"} if request.param == "hot" else {}):
        yield
