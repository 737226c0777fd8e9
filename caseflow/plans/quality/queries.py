"""Data quality audit and repair queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import harmonize, quality, reports
from caseflow.operators.parsing import parse_times
from caseflow.plans.quality import jobs
from caseflow.scratch import new_scratch_path
from caseflow.sources.data_folder import (
    get_archive_table,
    read_archive,
    read_store,
    get_store_table,
)


def timestamp_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per format and parse failures for each timestamp column in the store."""
    return quality.audit_times(read_store(spark, data_dir, spread=True))


def store_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and cardinality per store column to guide imputation and indexing."""
    return quality.profile_columns(read_store(spark, data_dir, spread=True))


def validate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every quality issue that would cause reports, maps or features to drop or miscount an archived case."""
    return jobs.validate(
        spark, get_archive_table(data_dir), new_scratch_path(spark, "validation")
    )


def repair_duplicate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest document for each case, with the number of copies before deduplication."""
    deduplicated = jobs.repair(
        spark, get_store_table(data_dir), new_scratch_path(spark, "repair")
    )
    parsed = parse_times(deduplicated, ["closed", "updated"])
    return parsed.select(
        "record_id", "case_id", "closed", "updated", "status", "copies"
    )


def harmonize_renamed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant and former name of a category or request type to its canonical label."""
    return jobs.find_labels(
        spark, get_archive_table(data_dir), new_scratch_path(spark, "labels")
    )


def harmonized_category_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly case volume and days to close per category, merging spelling variants and former names."""
    label_map = harmonize_renamed_labels(spark, data_dir)
    return reports.summarize_category_years(
        harmonize.apply_label_map(read_archive(spark, data_dir), label_map)
    )
