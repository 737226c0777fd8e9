"""Shared fixtures for the Spark session and test data folders."""

import pytest

from caseflow.session import start_session
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_SCALE_CONF, settings, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = start_session(
        "caseflow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            # Use a zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=["small", "as_if_huge"])
def either_plan(request, spark):
    """Run a test with the small-data query plans, then with the plans for skewed keys and large lookup tables."""
    with settings(spark, LARGE_SCALE_CONF if request.param == "as_if_huge" else {}):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))
