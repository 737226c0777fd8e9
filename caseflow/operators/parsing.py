"""Parsing of raw documents into typed cases."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.times import COLUMN_FORMATS, parse_time
from caseflow.operators.ordering import add_global_row_number


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expensive expression only once.

    Predicate pushdown inlines projected expressions into downstream filters, so they are evaluated again.
    Wrapping them in a generator prevents this, while filters on other columns are still pushed to the scan.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    exploded = df.withColumn("_once", F.explode(F.array(values)))
    return exploded.withColumns(
        {name: F.col(f"_once.{name}") for name in columns}
    ).drop("_once")


def parse_time_column(name: str) -> Column:
    """Parse one of the raw store's five timestamp columns, returning null for unparseable values."""
    return parse_time(F.col(name), COLUMN_FORMATS[name])


def parse_times(
    documents: DataFrame, columns: Iterable[str] = tuple(COLUMN_FORMATS)
) -> DataFrame:
    """Replace the given timestamp columns with their parsed values."""
    return with_columns_once(
        documents, {name: parse_time_column(name) for name in columns}
    )


def prepare_cases(documents: DataFrame) -> DataFrame:
    """Parse documents with a neighborhood into typed cases. ``unparsed_times`` counts timestamp parse failures."""
    non_null_count = sum(F.col(name).isNotNull().cast("int") for name in COLUMN_FORMATS)
    with_neighborhood = documents.where(F.col("neighborhood").isNotNull()).withColumn(
        "unparsed_times", non_null_count
    )
    return parse_times(with_neighborhood).withColumn(
        "unparsed_times", F.col("unparsed_times") - non_null_count
    )


def rank_newest_first(documents: DataFrame) -> DataFrame:
    """Add a ``sort_order`` row number by ``opened`` descending, with unparseable timestamps last."""
    order_by = [F.desc_nulls_last("opened"), F.asc("record_id")]
    return add_global_row_number(
        parse_times(documents, ["opened"]), order_by, "sort_order"
    )
