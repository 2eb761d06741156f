"""Shared Spark session and test data fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from clickrank.operators.skew import HOT_ROWS_SETTING
from clickrank.queries.catalog import QUERIES
from clickrank.sources.tables import BUCKETS_SETTING
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(BUCKETS_SETTING, "2")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large, fractional-hour UTC offset to expose any time zone dependence.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def touchy_spark(spark):
    """A session that forces large-data plans: a 40-row hot-key threshold and no auto-broadcast."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def tiny_log(spark, tiny_dir):
    return spark.read.parquet(f"{tiny_dir}/impressions.parquet")


@pytest.fixture(scope="session")
def small_log(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/impressions.parquet")


@pytest.fixture(scope="module")
def started_queries(request):
    """Run the queries of a module's selected tests on four threads, as small jobs mostly wait."""
    pool = ThreadPoolExecutor(4)

    def submit_query(name, session_fixture="spark", data_fixture="small_dir"):
        args = [
            request.getfixturevalue(fixture)
            for fixture in (session_fixture, data_fixture)
        ]
        return pool.submit(lambda: QUERIES[name].run(*args).toArrow())

    yield {
        test: submit_query(*marker.args)
        for test in request.session.items
        if test.module is request.module
        for marker in test.iter_markers("query")
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_queries):
    """The result of the query named by the test's `query` marker, as an Arrow table."""
    return started_queries[request.node].result()


@pytest.fixture
def out(tmp_path):
    """A temporary output path for a job."""
    return str(tmp_path / "out")
