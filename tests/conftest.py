"""Shared fixtures for Spark sessions and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from metricrank.runtime import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from tests.odd_tables import write_empty_tables, write_edge_case_tables

# The tests run thousands of tiny jobs, which the optimising JIT compiler only slows down.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Local session that retries a failed task once, to mimic task retries on a cluster."""
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    """Session with low thresholds, so tiny tables hit the code paths for large, skewed data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    session.conf.set(BROADCAST_BYTES_KEY, "1500")
    session.conf.set(GROUP_ROWS_KEY, "100")
    return session


@pytest.fixture(params=["spark", "cramped"])
def session(request):
    """Parametrize a test over the default and low-threshold sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir():
    """Path to the input tables, at a scale factor large enough to train a meaningful model."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
