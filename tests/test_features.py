"""Tests for the feature jobs, sampling and profiling."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array

from caseflow import schema
from caseflow.operators import features, splits
from caseflow.operators.profiling import PERCENTS
from caseflow.plans.features import jobs, queries
from caseflow.schema import FEATURE_NAMES, LABEL_COLUMNS
from caseflow.sources.data_folder import (
    get_features_path,
    read_archive,
    read_features,
    get_store_table,
    get_updates_table,
)
from caseflow.sources.feature_tables import load_features, save_features
from caseflow.sources.tables import from_records
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    data_dir,
    get_file_mtimes,
    read_json,
    run_sql,
    settings,
)


def test_encoding_matches_string_indexer_and_vector_assembler(spark, tmp_path):
    resolved_df = features.filter_resolved(read_archive(spark, data_dir("sf0.001")))
    indexer = StringIndexer(
        inputCols=list(LABEL_COLUMNS),
        outputCols=list(FEATURE_NAMES[8:]),
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=list(FEATURE_NAMES), outputCol="vector")
    pipeline_model = Pipeline(stages=[indexer, assembler]).fit(
        resolved_df.where("opened_year <= 2015")
    )
    features_col = vector_to_array("vector").alias("features")
    expected_df = pipeline_model.transform(resolved_df).select(
        "case_id", features_col, "resolution_hours"
    )
    jobs.fit_and_save_indexes(resolved_df, str(tmp_path), last_fit_year=2015)
    assert_same_rows(
        jobs.load_indexes(spark, str(tmp_path)).encode(resolved_df), expected_df
    )


def test_trial_build_preserves_full_table_and_writes_counts(
    spark, awkward_dir, tmp_path
):
    jobs.build(spark, get_store_table(awkward_dir), str(tmp_path))
    full_build_mtimes = get_file_mtimes(tmp_path)
    subset_df = jobs.build(
        spark, get_store_table(data_dir("sf0.1")), str(tmp_path), trial=True
    )
    assert_matches_reference_sql(
        subset_df, queries.build_feature_subset, data_dir("sf0.1")
    )
    assert full_build_mtimes.items() <= get_file_mtimes(tmp_path).items()
    counts = read_json(tmp_path / "trial/counts.json")
    assert counts == dict.fromkeys(
        ["after_filtering", "after_encoding"], subset_df.count()
    )


def test_sample_has_requested_size_when_all_hashes_are_large(spark):
    ids_by_hash = sorted(
        map(str, range(400)),
        key=lambda record_id: hashlib.md5(record_id.encode()).hexdigest(),
    )[200:]
    documents_df = from_records(
        spark,
        ({"record_id": record_id} for record_id in ids_by_hash[::-1]),
        schema.STORE,
    )
    assert {
        row.record_id
        for row in features.sample_deterministically(documents_df, 5).collect()
    } == set(ids_by_hash[:5])


def test_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    build_dir = f"{tmp_path}/built"
    updates_table = get_updates_table(awkward_dir)
    jobs.build_from_cases(read_archive(spark, awkward_dir), build_dir)
    first_df = jobs.refresh(
        spark,
        jobs.get_table_path(build_dir),
        jobs.get_indexes_path(build_dir),
        updates_table,
        f"{tmp_path}/once",
    )
    second_df = jobs.refresh(
        spark,
        f"{tmp_path}/once",
        jobs.get_indexes_path(build_dir),
        updates_table,
        f"{tmp_path}/twice",
    )
    assert_same_rows(second_df, first_df)


def test_splits_respect_cutoffs_for_any_finite_year(spark):
    split_by_year = {
        -1e300: "train",
        2010.9: "train",
        2011.0: "validation",
        2013.5: "validation",
    }
    split_by_year |= {2014.0: "test", 1e300: "test"}
    rows = [
        {"features": [year] * 14, "resolution_hours": 1e6} for year in split_by_year
    ]
    labelled = splits.assign_labels_and_splits(
        from_records(spark, rows, schema.FEATURE_TABLE), splits.Cutoffs(2010, 2013)
    ).collect()
    assert {row.features[7]: row.split_name for row in labelled} == split_by_year
    assert [row.label for row in labelled] == pytest.approx(
        [math.log(8761)] * len(split_by_year)
    )


def count_feature_rows(df):
    return Counter(
        (row.split_name, row.case_id, tuple(row.features), row.resolution_hours)
        for row in df.collect()
    )


def test_samples_are_representative_and_deterministic(spark):
    input_dir = data_dir("sf0.1")
    population = count_feature_rows(
        splits.assign_labels_and_splits(read_features(spark, input_dir))
    )
    sample = count_feature_rows(queries.sample_splits(spark, input_dir))
    assert sample <= population
    for split_name in splits.SPLITS:
        population_years, sample_years = (
            Counter(row[2][7] for row in rows.elements() if row[0] == split_name)
            for rows in (population, sample)
        )
        assert (
            sample_years == population_years
            if population_years.total() <= 5000
            else 4600 <= sample_years.total() <= 5400
        )
        for year, count in population_years.items():
            assert (
                abs(
                    sample_years[year] / sample_years.total()
                    - count / population_years.total()
                )
                < 0.04
            )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        assert count_feature_rows(queries.sample_splits(spark, input_dir)) == sample


def test_partitioning_by_year_preserves_splits(spark, awkward_dir, tmp_path):
    features_df = read_features(spark, awkward_dir)
    assert save_features(features_df, str(tmp_path)).count() == features_df.count()
    assert_same_rows(
        splits.assign_labels_and_splits(load_features(spark, str(tmp_path))),
        splits.assign_labels_and_splits(features_df),
    )
    assert (
        save_features(features_df.limit(0), str(tmp_path)).columns
        == features_df.columns
    )
    assert (
        splits.assign_labels_and_splits(load_features(spark, str(tmp_path))).count()
        == 0
    )


def test_split_filter_prunes_year_partitions(spark, tmp_path):
    features_df = read_features(spark, data_dir("sf0.001"))
    save_features(features_df, str(tmp_path))
    # Corrupt a later year's partition so that the read fails unless it is pruned.
    later_year_files = list(tmp_path.glob("opened_year=2023/*.parquet"))
    for file in later_year_files:
        file.write_bytes(b"damaged")
    train_df = splits.filter_splits(
        splits.assign_labels_and_splits(load_features(spark, str(tmp_path))),
        splits.TRAIN,
    )
    assert (
        later_year_files
        and train_df.count()
        == splits.count_split_rows(splits.assign_labels_and_splits(features_df))[
            splits.TRAIN
        ]
    )


def test_duplicate_rows_are_sampled_independently(spark, awkward_dir):
    assert (
        10
        < count_feature_rows(
            queries.sample_splits(spark, awkward_dir, size=50)
        ).most_common(1)[0][1]
        < 60
    )


@pytest.mark.parametrize("scale", ["sf0.1", None])
def test_profile_has_exact_statistics_and_approximate_percentiles(
    spark, awkward_dir, tmp_path, scale
):
    input_dir = data_dir(scale) if scale else awkward_dir
    features_sql = ", ".join(
        f"features[{index}] AS {name}" for index, name in enumerate(FEATURE_NAMES, 1)
    )
    reference_pdf = run_sql(
        f"SELECT resolution_hours, {features_sql} FROM feature_rows", input_dir
    ).to_pandas()
    profile = {
        row.variable: row
        for row in jobs.profile(
            spark, get_features_path(input_dir), str(tmp_path)
        ).collect()
    }
    assert set(profile) == set(reference_pdf.columns)
    for name, row in profile.items():
        values = np.sort(reference_pdf[name][np.isfinite(reference_pdf[name])])
        assert row[1:6] == pytest.approx(
            (len(values), values.mean(), values.std(ddof=1), values[0], values[-1])
        )
        for percentile in PERCENTS:
            ranks = np.flatnonzero(values == row[f"p{percentile}"]) + 1
            assert (
                np.abs(ranks - len(values) * percentile / 100).min()
                <= 0.001 * len(values) + 1
            )
    summary = read_json(tmp_path / "summary.json")
    assert summary["total_rows"] == len(reference_pdf)
    assert summary["target_days"]["p99"] == profile["resolution_hours"].p99 / 24
