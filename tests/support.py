"""Helpers for building small test tables and comparing query results with their reference SQL."""

import datetime as dt
import io
import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseflow import schema
from caseflow.operators.components import SINGLE_TASK_MAX_EDGES_KEY
from caseflow.operators.skew import HOT_KEY_ROWS_SETTING
from caseflow.operators.sparse_joins import MAX_FILTER_BYTES_SETTING
from caseflow.sources.tables import Table
from caseflow.statements import get_sql_statement

TABLE_SCHEMAS = {
    "case_store": schema.STORE,
    "case_feed": schema.FEED,
    "case_archive": schema.ARCHIVE,
    "case_updates": schema.UPDATES,
    "feature_rows": schema.FEATURE_TABLE,
    "feed_responses": schema.RESPONSES,
}

# Spark settings that force the large-scale execution plans on small test data.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS_SETTING: "5",
    SINGLE_TASK_MAX_EDGES_KEY: "0",
    MAX_FILTER_BYTES_SETTING: "100000",
}


def data_dir(scale: str) -> str:
    """Return the test data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(text: str) -> dt.datetime:
    """Parse an ISO 8601 string as a wall-clock datetime."""
    return dt.datetime.fromisoformat(text)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_table(
    path: Path, records: Iterable[Mapping], table_schema: StructType
) -> Table:
    """Write records to a Parquet file, filling missing fields with null."""
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(table_schema)), path
    )
    return Table(str(path))


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given records to a data folder and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, table_schema in TABLE_SCHEMAS.items():
        write_table(folder / f"{name}.parquet", tables.get(name, ()), table_schema)
    return str(folder)


def read_json(path: Path | str) -> dict:
    """Read and parse a JSON file."""
    return json.loads(Path(path).read_text())


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a data folder."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def has_reference_sql(query: Callable) -> bool:
    """Return whether the query has a reference SQL statement."""
    try:
        return bool(get_sql_statement(query))
    except FileNotFoundError:
        return False


def assert_matches_reference_sql(
    actual: DataFrame | pa.Table, query: Callable, folder: str
) -> None:
    """Assert that ``actual`` matches the columns, types and rows returned by the query's reference SQL."""
    actual, expected = _to_arrow_table(actual), run_sql(
        get_sql_statement(query), folder
    )
    assert [_format_type(column.type) for column in actual.schema] == [
        _format_type(column.type) for column in expected.schema
    ]
    assert_same_rows(actual, expected)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match, ignoring order. NaNs compare equal, and floats are compared with a tolerance."""
    actual, expected = _to_arrow_table(actual), _to_arrow_table(expected)
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        *(sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected))
    ):
        assert _values_match(actual_row, expected_row), (actual_row, expected_row)


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _format_type(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_key(value) -> tuple:
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 7))
    return (0,) if value is None else (2, value)


def _values_match(found, wanted) -> bool:
    if isinstance(found, dict) and isinstance(wanted, dict):
        return _values_match(list(found.values()), list(wanted.values()))
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


class SimulatedClusterFailure(Exception):
    """Raised to simulate a cluster failure."""


@contextmanager
def stopping_at(
    module, function_name: str, when: Callable[..., bool] = lambda *_, **__: True
) -> Iterator[None]:
    """Inject a failure into a module's function for calls matching ``when``, and assert that the block raises it."""
    original = getattr(module, function_name)

    def inject_failure(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedClusterFailure("stopped on purpose")
        return original(*args, **kwargs)

    with mock.patch.object(module, function_name, inject_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def counting_scans(spark: SparkSession, table: Table) -> Iterator[Callable[[], float]]:
    """Yield a function that returns the number of scans of ``table`` in the block (rows read / total rows)."""
    rows_read = spark.sparkContext.accumulator(0)
    original_read = Table.read
    n_rows = pq.read_metadata(table.path).num_rows

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_and_count(self, *args, **kwargs):
        df = original_read(self, *args, **kwargs)
        return df.mapInArrow(count_rows, df.schema) if self == table else df

    with mock.patch.object(Table, "read", read_and_count):
        yield lambda: rows_read.value / n_rows


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total shuffle records written. Adaptive query execution must be disabled."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return sum_shuffle_records(plan)
