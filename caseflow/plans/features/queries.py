"""Queries that build and inspect features from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import features, profiling, splits, upsert
from caseflow.operators.features import LabelIndexes
from caseflow.operators.splits import Cutoffs
from caseflow.plans.features import jobs
from caseflow.scratch import new_scratch_path
from caseflow.sources.data_folder import (
    get_features_path,
    read_archive,
    read_features,
    read_store,
    read_updates,
    get_store_table,
    get_updates_table,
)
from caseflow.sources.tables import file_row_position


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return feature arrays and resolution hours for the store's resolved cases."""
    return jobs.build(
        spark, get_store_table(data_dir), new_scratch_path(spark, "features")
    )


def build_feature_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for a deterministic sample of 10,000 documents and save them as JSON for inspection."""
    return jobs.build(
        spark,
        get_store_table(data_dir),
        new_scratch_path(spark, "features"),
        trial=True,
    )


def engineered_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's resolved cases with resolution hours, calendar fields and imputed values as named columns."""
    cases_df = features.parse_case_times(read_store(spark, data_dir, spread=True))
    return features.filter_resolved(cases_df).select(*features.ENGINEERED_COLUMNS)


def feature_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that the feature job excludes from the training data, by year and reason."""
    return features.compute_feature_funnel(read_store(spark, data_dir))


def label_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the label-to-index mapping, which can decode feature values back to labels."""
    return jobs.fit_and_save_indexes(
        engineered_cases(spark, data_dir), new_scratch_path(spark, "label-indexes")
    ).table


def label_index_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels that refitting after the updates would reindex, causing an existing model to misread them."""
    archive_df = read_archive(spark, data_dir)
    updated_df = upsert.upsert(
        archive_df, upsert.get_latest_updates(read_updates(spark, data_dir))
    ).state()
    old_indexes, new_indexes = (
        LabelIndexes.fit(features.filter_resolved(df))
        for df in (archive_df, updated_df)
    )
    return old_indexes.shifts_to(new_indexes)


def features_fit_on_train_years(
    spark: SparkSession, data_dir: str, last_fit_year: int = Cutoffs.last_train_year
) -> DataFrame:
    """Encode the archive's features with indexes fitted only on the training years to avoid data leakage."""
    resolved_df = features.filter_resolved(read_archive(spark, data_dir))
    indexes = jobs.fit_and_save_indexes(
        resolved_df, new_scratch_path(spark, "label-indexes"), last_fit_year
    )
    return indexes.encode(resolved_df, keep=["record_id", "case_id"])


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archive's feature table, then merge in the updates without refitting its indexes."""
    scratch_dir = new_scratch_path(spark, "features")
    jobs.build_from_cases(read_archive(spark, data_dir), scratch_dir)
    table_path = jobs.get_table_path(scratch_dir)
    indexes_path = jobs.get_indexes_path(scratch_dir)
    return jobs.refresh(
        spark,
        table_path,
        indexes_path,
        get_updates_table(data_dir),
        f"{scratch_dir}/refreshed",
    )


def unseen_label_rates(
    spark: SparkSession, data_dir: str, last_fit_year: int = Cutoffs.last_train_year
) -> DataFrame:
    """Count cases per year with labels unseen in the training years, as a retraining signal."""
    return features.count_unseen_labels(read_archive(spark, data_dir), last_fit_year)


def labelled_splits(
    spark: SparkSession,
    data_dir: str,
    last_train_year: int = Cutoffs.last_train_year,
    last_validation_year: int = Cutoffs.last_validation_year,
) -> DataFrame:
    """Return the time-based split and the clipped, log-transformed training label for each valid feature row."""
    labelled_df = splits.assign_labels_and_splits(
        read_features(spark, data_dir), Cutoffs(last_train_year, last_validation_year)
    )
    return splits.add_split_size(labelled_df).select(
        "case_id", "opened_year", "split_name", "label", "split_rows"
    )


def sample_splits(
    spark: SparkSession, data_dir: str, size: int = splits.SAMPLE_ROWS
) -> DataFrame:
    """Sample about ``size`` rows (default 5,000) per time-based split, deterministically for the same input files."""
    sample_df = splits.sample(
        splits.assign_labels_and_splits(read_features(spark, data_dir)),
        file_row_position(),
        size,
    )
    return sample_df.select("case_id", "split_name", "features", "resolution_hours")


def expand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the feature array into 14 named columns."""
    return profiling.expand_feature_array(read_features(spark, data_dir))


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, dispersion, range and percentiles of the target and each feature."""
    return jobs.profile(
        spark, get_features_path(data_dir), new_scratch_path(spark, "profile")
    )


def target_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of resolution time, in hours and days."""
    return profiling.compute_target_percentiles(read_features(spark, data_dir))


def check_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature rows with an invalid array, calendar value, target or case ID."""
    return profiling.validate_features(read_features(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among all features and the label."""
    return profiling.compute_correlations(
        splits.assign_labels_and_splits(read_features(spark, data_dir))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each feature and the label between the training years and later years."""
    return profiling.compute_drift(
        splits.assign_labels_and_splits(read_features(spark, data_dir))
    )
