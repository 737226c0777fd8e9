"""Reporting queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import parsing, reports, sketches
from caseflow.plans.reports import jobs
from caseflow.schema import CASE_FIELDS
from caseflow.scratch import new_scratch_path
from caseflow.sources.data_folder import read_archive, read_store, get_store_table


def prepare_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return store documents that have a neighborhood, with all five timestamp columns parsed."""
    cases = jobs.prepare(
        spark, get_store_table(data_dir), new_scratch_path(spark, "cases")
    )
    return cases.select(
        "record_id", *CASE_FIELDS, "data_as_of", "data_loaded_at", "unparsed_times"
    )


def aggregate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four standard reports from the raw store and return their union."""
    return jobs.union_reports(
        jobs.aggregate(
            spark, get_store_table(data_dir), new_scratch_path(spark, "reports")
        )
    )


def resolution_time_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the average days to close per category, slowest first."""
    return jobs.save_report(
        read_archive(spark, data_dir),
        "resolution_by_category",
        new_scratch_path(spark, "report"),
    )


def cases_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case count, average days to close and a map point per neighborhood, highest count first."""
    return reports.cases_by_neighborhood(read_archive(spark, data_dir))


def monthly_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average case count per calendar month across years, busiest month first."""
    return reports.monthly_counts(read_archive(spark, data_dir)).drop("total_cases")


def resolution_time_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average days to close per neighborhood, slowest first."""
    return reports.resolution_by_neighborhood(read_archive(spark, data_dir))


def neighborhood_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored documents per neighborhood, highest count first."""
    return reports.count_documents_by_neighborhood(read_store(spark, data_dir))


def slowest_categories(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the categories with the longest resolution times, citywide and per neighborhood."""
    return reports.find_slowest_categories(read_archive(spark, data_dir), top)


def cases_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored documents by parsed ``opened`` timestamp, newest first, for export and pagination."""
    return parsing.rank_newest_first(
        read_store(spark, data_dir).select("record_id", "case_id", "opened", "category")
    )


def report_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of report metrics over category, neighborhood and year, including subtotals."""
    return reports.build_drilldown_cube(read_archive(spark, data_dir))


def mix_adjusted_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each neighborhood's resolution time with the citywide expectation for its case mix."""
    return reports.compute_mix_adjusted_delay(read_archive(spark, data_dir))


def resolution_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of hours to close per category and year, since means can mislead."""
    return sketches.estimate_resolution_percentiles(read_archive(spark, data_dir))


def distinct_addresses_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct address count per neighborhood and year."""
    return sketches.estimate_distinct_addresses(read_archive(spark, data_dir))


def frequent_addresses_approx(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find the addresses that account for a significant share of all cases (heavy hitters)."""
    return sketches.find_frequent_addresses(read_archive(spark, data_dir), one_in)
