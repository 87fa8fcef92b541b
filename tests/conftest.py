"""Shared fixtures for the Spark session and input data."""

import os

import pytest
from pyspark.sql import SparkSession

from feedlens.session import HOT_ROWS_SETTING, configure_session
from tests.support.frames import settings
from tests.support.runs import InputTables
from tests.support.world import generate_edge_case_tables, write_tables

_LOW_ROW_THRESHOLD = "6"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("feedlens tests")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.retainedExecutions", "1")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A time zone with a half-hour offset and DST exposes code that assumes UTC.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure_session(session)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory, at a scale factor large enough to train models."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def world():
    """Return small tables with nulls, duplicates, ties and hot keys, as lists of tuples."""
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def world_dir(world, tmp_path_factory):
    return write_tables(world, tmp_path_factory.mktemp("world"))


@pytest.fixture(scope="module", params=["sample", "awkward"])
def tables(request, spark):
    """Provide the sample tables, then the edge-case tables with almost every key treated as hot."""
    if request.param == "sample":
        return InputTables(spark, request.getfixturevalue("sample_dir"))
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, _LOW_ROW_THRESHOLD)
    return InputTables(session, request.getfixturevalue("world_dir"))


@pytest.fixture
def all_hot(spark):
    """Lower the hot-key threshold so that small groups exercise the skew-handling code."""
    with settings(spark, {HOT_ROWS_SETTING: _LOW_ROW_THRESHOLD}):
        yield


@pytest.fixture(params=["ordinary", "hot"])
def either_path(request):
    """Run a test once without and once with hot keys."""
    if request.param == "hot":
        request.getfixturevalue("all_hot")
