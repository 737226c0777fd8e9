"""Tests that compare each query with its reference SQL on the supplied, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from caseflow.catalog import QUERIES
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_reference_sql,
    data_dir,
    has_reference_sql,
    settings,
)

QUERIES_WITH_REFERENCE_SQL = [
    name for name, query in QUERIES.items() if has_reference_sql(query)
]
# These queries return one row per stage or variable even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {"daily_run": 5, "profile_features": 15}


class ConcurrentQueryTestBase:
    """Run a test class's selected queries concurrently, since each mostly waits on small Spark jobs."""

    session_settings = {}

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, folder):
        query_names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is cls
        ]
        with settings(spark, cls.session_settings), ThreadPoolExecutor(4) as pool:
            yield {
                name: pool.submit(
                    lambda query: query(spark, folder).toArrow(), QUERIES[name]
                )
                for name in query_names
            }
            pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
    def test_matches_reference_sql(self, name, results, folder):
        assert_matches_reference_sql(results[name].result(), QUERIES[name], folder)


class TestSuppliedTables(ConcurrentQueryTestBase):
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls):
        return data_dir("sf0.01")


class TestAwkwardTablesAsIfHuge(ConcurrentQueryTestBase):
    session_settings = LARGE_SCALE_CONF

    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, awkward_dir):
        return awkward_dir


class TestEmptyTables(ConcurrentQueryTestBase):
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, empty_dir):
        return empty_dir

    @pytest.mark.parametrize(
        "name", sorted(QUERIES.keys() - QUERIES_WITH_REFERENCE_SQL)
    )
    def test_empty_input_returns_expected_row_count(self, name, results):
        assert results[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
