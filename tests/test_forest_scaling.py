"""Tests for how random forest training data is partitioned as it grows. All cases are synthetic."""

import datetime as dt
from itertools import groupby

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from caseflow import schema
from caseflow.models import forest, studies
from caseflow.models.forest import FULL_FOREST, LIGHT_FOREST, ForestSettings
from caseflow.operators import splits
from caseflow.plans.training import jobs
from caseflow.streaming import queries as streams
from tests.support import at, counting_scans, write_data_folder, write_table

SHALLOW_FOREST_SETTINGS = ForestSettings(n_trees=24, max_depth=2)
TRAIN_ROWS, LATER_ROWS = 2400, 20
TASK_BYTES = 150_000


def task_input_bytes(n_rows, n_trees):
    """Estimate the input bytes Spark reports for a task that trains one level of the trees."""
    return n_rows * (345 + 12 * n_trees)


@pytest.fixture(scope="module")
def table(tmp_path_factory):
    years = [2020.0] * TRAIN_ROWS + [2022.0, 2023.0] * LATER_ROWS
    rows = [
        {
            "features": [0.0] * 7 + [year, 0.0, float(n % 5)] + [0.0] * 4,
            "resolution_hours": n + 1.0,
        }
        for n, year in enumerate(years)
    ]
    return write_table(
        tmp_path_factory.mktemp("forest") / "features.parquet",
        rows,
        schema.FEATURE_TABLE,
    )


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(forest, "_MAX_BYTES_PER_PARTITION", TASK_BYTES, raising=False)


@pytest.fixture
def fitted_rows(small_tasks, monkeypatch):
    """Record the row count of each forest fit, and fail if any task's input exceeds ``TASK_BYTES``."""
    row_counts = []
    original_fit = RandomForestRegressor.fit

    def checked_fit(self, df):
        partition_sizes = [
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert task_input_bytes(max(partition_sizes), self.getNumTrees()) <= TASK_BYTES
        row_counts.append(sum(partition_sizes))
        return original_fit(self, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", checked_fit)
    return row_counts


@pytest.mark.parametrize("size", [LIGHT_FOREST, FULL_FOREST])
def test_task_input_stays_bounded_as_row_count_grows(spark, table, size):
    labelled_df = splits.assign_labels_and_splits(
        table.read(spark, schema.FEATURE_TABLE)
    )
    for n_rows in (1_000_000, 3_000_000, 20_000_000):
        n_partitions = forest.prepare_training_set(
            labelled_df, size, n_rows
        ).rdd.getNumPartitions()
        assert task_input_bytes(n_rows / n_partitions, size.n_trees) <= 200 * 1024**2


def test_held_out_prediction_fits_all_training_rows_in_bounded_tasks(
    spark, table, fitted_rows, tmp_path
):
    assert (
        jobs.predict_held_out(
            spark, table.path, str(tmp_path), SHALLOW_FOREST_SETTINGS
        ).count()
        == 2 * LATER_ROWS
    )
    assert fitted_rows == [TRAIN_ROWS]


def test_training_fits_all_rows_in_bounded_tasks(spark, table, fitted_rows, tmp_path):
    report_df = jobs.train(
        spark,
        table.path,
        f"{tmp_path}/model",
        f"{tmp_path}/metrics.json",
        settings=SHALLOW_FOREST_SETTINGS,
    )
    assert fitted_rows == [report_df.first().train_rows] == [TRAIN_ROWS]


def test_tuning_bounds_task_input_per_candidate_and_counts_rows_once(
    spark, table, fitted_rows
):
    candidates = [ForestSettings(n_trees=2, max_depth=2), SHALLOW_FOREST_SETTINGS]
    with counting_scans(spark, table) as get_scan_count:
        studies.tune(
            splits.assign_labels_and_splits(table.read(spark, schema.FEATURE_TABLE)),
            candidates,
        )
    assert fitted_rows == [TRAIN_ROWS] * 2
    # Two scans for row counts and test error, plus three per candidate: partition size check, fit and validation error.
    assert get_scan_count() == 2 + 3 * len(candidates)


def test_large_training_set_clusters_similar_rows_regardless_of_input_order(
    spark, table, small_tasks
):
    labelled_df = splits.assign_labels_and_splits(
        table.read(spark, schema.FEATURE_TABLE)
    )
    prepared_rows, prepared_shuffled_rows = (
        forest.prepare_training_set(input_df, SHALLOW_FOREST_SETTINGS)
        .withColumn("task", F.spark_partition_id())
        .collect()
        for input_df in (labelled_df, labelled_df.repartition(7))
    )
    run_keys = [
        key
        for key, _ in groupby(
            (row.task, row[forest.VECTOR_COLUMN][9]) for row in prepared_rows
        )
    ]
    assert len(run_keys) == len(set(run_keys))
    assert prepared_rows == prepared_shuffled_rows
    assert sorted(row.label for row in prepared_rows) == sorted(
        row.label for row in labelled_df.collect()
    )


def test_checkpoint_interval_is_not_reached_with_one_pass_per_level():
    # Spark also counts the root level as an iteration.
    assert FULL_FOREST.as_params()["checkpointInterval"] > 1 + FULL_FOREST.max_depth


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    opened = at("2020-03-01")
    updated = at("2026-03-01")
    archive = [
        {
            "record_id": str(n),
            "case_id": n,
            "opened": opened,
            "closed": opened + dt.timedelta(hours=n + 1),
        }
        for n in range(TRAIN_ROWS)
    ]
    update = {
        "update_id": 1,
        "pull_date": updated.date(),
        "case_id": 1,
        "opened": updated,
        "updated": updated,
    }
    return write_data_folder(
        tmp_path_factory.mktemp("cases"), case_archive=archive, case_updates=[update]
    )


def test_streaming_scoring_fits_full_archive_in_bounded_tasks(
    spark, cases_dir, fitted_rows
):
    assert streams.stream_score_cases(spark, cases_dir).first().predicted_hours > 0
    assert fitted_rows == [TRAIN_ROWS]


def test_prediction_monitoring_fits_full_archive_in_bounded_tasks(
    spark, cases_dir, fitted_rows
):
    assert (
        streams.stream_prediction_outcomes(spark, cases_dir).first().predicted_hours > 0
    )
    assert fitted_rows == [TRAIN_ROWS]


def test_backtest_bounds_task_input_per_year_and_counts_rows_once(
    spark, table, fitted_rows
):
    with counting_scans(spark, table) as get_scan_count:
        studies.backtest(
            splits.assign_labels_and_splits(table.read(spark, schema.FEATURE_TABLE)),
            SHALLOW_FOREST_SETTINGS,
        )
    assert sorted(fitted_rows) == [TRAIN_ROWS, TRAIN_ROWS + LATER_ROWS]
    # Two scans for row counts and the frozen model's errors, plus three per year: partition size check, fit and errors.
    assert get_scan_count() == 2 + 3 * len(fitted_rows)
