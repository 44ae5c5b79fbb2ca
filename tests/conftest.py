import os
import time

import pytest

from featurequery import settings
from featurequery.session import build_session
from tests import helpers
from tests.brute.tables import Tables

DEFAULT_TABLES = "sf0.01"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=DEFAULT_TABLES,
        help="the folder below TEST_DATA_DIR to test the jobs on",
    )
    parser.addoption(
        "--no-broadcast",
        action="store_true",
        help="run every test as if no table were small",
    )


def pytest_configure(config):
    helpers.ROWS_REQUIRED = config.getoption("--tables") == DEFAULT_TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    os.environ["TZ"] = "UTC"
    time.tzset()
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
    }
    if pytestconfig.getoption("--no-broadcast"):
        options |= {settings.BROADCAST_BYTES: "2000", settings.ROWS_PER_TASK: "200"}
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data(pytestconfig):
    return Tables(
        os.path.join(os.environ["TEST_DATA_DIR"], pytestconfig.getoption("--tables"))
    )


@pytest.fixture
def run(spark, data):
    """Run a job on the test tables and collect its rows."""
    return lambda job, **options: job(spark, data.folder, **options).collect()


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, spark):
    """Run a test with the session settings, then with thresholds low enough to treat its input as large and skewed."""
    overrides = (
        {settings.BROADCAST_BYTES: 600, settings.ROWS_PER_TASK: 40}
        if request.param == "shuffled"
        else {}
    )
    with settings.configured(spark, overrides):
        yield
