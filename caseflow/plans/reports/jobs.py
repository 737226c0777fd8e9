"""Jobs that build a typed table and reports from the raw store."""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import schema
from caseflow.operators import parsing, reports
from caseflow.session import run_concurrently
from caseflow.sources.files import require_disjoint_paths
from caseflow.sources.tables import Table, save

CASES_VIEW = "cases"


class ReportSpec(NamedTuple):
    """A standard report's aggregation function and the names of its label and average columns."""

    compute: Callable[[DataFrame], DataFrame]
    label: str
    average: str


STANDARD_REPORTS = {
    "resolution_by_category": ReportSpec(
        reports.resolution_by_category, "category", "avg_days_to_close"
    ),
    "cases_by_neighborhood": ReportSpec(
        reports.cases_by_neighborhood, "neighborhood", "avg_days_to_close"
    ),
    "monthly_counts": ReportSpec(reports.monthly_counts, "opened_month", "avg_cases"),
    "resolution_by_neighborhood": ReportSpec(
        reports.resolution_by_neighborhood, "neighborhood", "avg_days_to_close"
    ),
}


def prepare(spark: SparkSession, store: Table, output: str) -> DataFrame:
    """Write store documents that have a neighborhood to a typed Parquet table and return it."""
    require_disjoint_paths(spark, store.path, output)
    return save(
        parsing.prepare_cases(store.read(spark, schema.STORE, spread=True)), output
    )


def save_report(cases: DataFrame, name: str, output: str) -> DataFrame:
    """Write one of the ``STANDARD_REPORTS`` to its own subdirectory of ``output`` and return it."""
    return save(STANDARD_REPORTS[name].compute(cases), f"{output}/{name}")


def aggregate(spark: SparkSession, store: Table, output: str) -> dict[str, DataFrame]:
    """Build the typed table, register it as the temp view ``cases``, and write the four standard reports.

    Timestamps are parsed once, and each report reads only the columns it needs from the typed table.
    Returns the saved DataFrames keyed by subdirectory name.
    """
    cases = prepare(spark, store, f"{output}/{CASES_VIEW}")
    cases.createOrReplaceTempView(CASES_VIEW)
    report_dfs = run_concurrently(
        spark, (partial(save_report, cases, name, output) for name in STANDARD_REPORTS)
    )
    return {CASES_VIEW: cases, **dict(zip(STANDARD_REPORTS, report_dfs))}


def ask(spark: SparkSession, cases: str, statement: str) -> DataFrame:
    """Register a Parquet table, such as the prepared cases, as the temp view ``cases`` and run a SQL statement."""
    spark.read.parquet(cases).createOrReplaceTempView(CASES_VIEW)
    return spark.sql(statement)


def union_reports(reports_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four standard reports into a DataFrame with one row per report and label."""
    report_dfs = (
        reports_by_name[name].withColumns(
            {
                "report": F.lit(name),
                "label": F.col(spec.label).cast("string"),
                "average": F.col(spec.average),
            }
        )
        for name, spec in STANDARD_REPORTS.items()
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
    return combined.select(
        "report", "label", "total_cases", "average", "latitude", "longitude"
    )
