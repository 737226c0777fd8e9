"""Tests that evaluate the models on held-out years and against independent calculations."""

import math
import random

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from caseflow import schema
from caseflow.models import closing, forest, ranges, studies, volume
from caseflow.models.forest import ForestSettings
from caseflow.operators import features, splits
from caseflow.plans.training import jobs, queries
from caseflow.plans.training.scoring import Scorer
from caseflow.sources.data_folder import (
    get_archive_table,
    get_features_path,
    read_archive,
    read_features,
    read_store,
)
from caseflow.sources.tables import Table, from_records
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    at,
    counting_scans,
    data_dir,
    read_json,
    settings,
    write_table,
)

TINY_FOREST_SETTINGS = ForestSettings(n_trees=3, max_depth=4)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def known(spark, folder):
    return splits.assign_labels_and_splits(read_features(spark, folder)).toPandas()


def get_split_labels(labeled_pdf, split_name):
    return labeled_pdf.label[labeled_pdf.split_name == split_name]


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def baseline_rmse(labeled_pdf, split_name):
    return rmse(
        get_split_labels(labeled_pdf, split_name)
        - get_split_labels(labeled_pdf, "train").mean()
    )


def make_feature_row(year, hours, category=0.0):
    return {
        "features": [0.0] * 7 + [float(year), 0.0, category] + [0.0] * 4,
        "resolution_hours": float(hours),
    }


def test_training_metrics_match_saved_model(spark, folder, known, tmp_path):
    model_path = f"{tmp_path}/model"
    metrics_path = f"{tmp_path}/metrics.json"
    report_df = jobs.train(spark, get_features_path(folder), model_path, metrics_path)
    report = {row.split_name: row for row in report_df.collect()}
    model = forest.load_model(model_path)
    assert (model.getNumTrees, model.getMaxDepth(), model.getSeed()) == (100, 10, 42)
    scored_df = forest.predict(
        model, splits.assign_labels_and_splits(read_features(spark, folder))
    ).checkpoint()
    for split_name in ("validation", "test"):
        row, split_df = report[split_name], splits.filter_splits(scored_df, split_name)
        expected_metrics = {
            metric: RegressionEvaluator(metricName=metric).evaluate(split_df)
            for metric in ("rmse", "mae", "r2")
        }
        assert (
            read_json(metrics_path)[split_name]
            == {metric: row[metric] for metric in expected_metrics}
            == pytest.approx(expected_metrics)
        )
        assert (row.train_rows, row.n_rows) == (
            len(get_split_labels(known, "train")),
            len(get_split_labels(known, split_name)),
        )
        assert row.label_stddev == pytest.approx(
            get_split_labels(known, split_name).std(ddof=0)
        )
        assert row.baseline_rmse == pytest.approx(baseline_rmse(known, split_name))
        assert row.rmse < 0.92 * row.baseline_rmse
    assert report["train"].rmse is None
    assert report["train"].unusable_rows == read_features(spark, folder).count() - len(
        known
    )


def test_trial_samples_about_5000_rows_per_split(spark):
    report = {
        row.split_name: row
        for row in queries.train_forest_trial(spark, data_dir("sf0.1")).collect()
    }
    assert report["validation"].sampled_rows == report["validation"].split_rows <= 5000
    assert all(
        4600 <= report[split_name].sampled_rows <= 5400 < report[split_name].split_rows
        for split_name in ("train", "test")
    )
    assert (
        report["train"].r2 is None
        and min(report["validation"].r2, report["test"].r2) > 0.15
    )


def test_constant_label_has_null_r2_and_empty_training_set_saves_no_model(
    spark, tmp_path
):
    def train(name, rows):
        table = write_table(tmp_path / f"{name}.parquet", rows, schema.FEATURE_TABLE)
        report_df = jobs.train(
            spark,
            table.path,
            f"{tmp_path}/{name}",
            f"{tmp_path}/{name}.json",
            settings=TINY_FOREST_SETTINGS,
        )
        return report_df.where("split_name = 'test'").first()

    test_rows = [make_feature_row(2024, 0.1)] * 7
    metrics = train("constant", [make_feature_row(2020, 5), *test_rows])
    assert (metrics.label_stddev, metrics.r2) == (0, None) and metrics.rmse > 0
    assert train("untrained", test_rows).rmse is None
    assert not (tmp_path / "untrained").exists()


def test_forest_is_unaffected_by_repartitioning_and_reloading(spark, folder, tmp_path):
    labeled_df = splits.assign_labels_and_splits(read_features(spark, folder))
    model, refitted_model = (
        forest.fit(df, TINY_FOREST_SETTINGS)
        for df in (labeled_df, labeled_df.repartition(7))
    )
    forest.save_model(refitted_model, str(tmp_path))
    assert_same_rows(
        forest.predict(forest.load_model(str(tmp_path)), labeled_df),
        forest.predict(model, labeled_df),
    )


def test_forest_is_unaffected_by_parallelism_and_skew_settings(
    spark, folder, monkeypatch
):
    labeled_df = splits.assign_labels_and_splits(read_features(spark, folder))
    labeled_df = labeled_df.union(
        splits.assign_labels_and_splits(
            from_records(
                spark, [make_feature_row(2020, 5)] * 2000, schema.FEATURE_TABLE
            )
        )
    )
    default_model = forest.fit(labeled_df, TINY_FOREST_SETTINGS)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "3"}):
        large_scale_model = forest.fit(labeled_df.repartition(5), TINY_FOREST_SETTINGS)
        partition_sizes = (
            forest.prepare_training_set(labeled_df, TINY_FOREST_SETTINGS)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert_same_rows(
        forest.predict(large_scale_model, labeled_df),
        forest.predict(default_model, labeled_df),
    )
    assert max(size for _, size in partition_sizes) < 2000


def test_training_scans_features_three_times(spark, folder, tmp_path):
    with counting_scans(spark, Table(get_features_path(folder))) as get_scan_count:
        jobs.train(
            spark,
            get_features_path(folder),
            f"{tmp_path}/model",
            f"{tmp_path}/metrics.json",
            settings=TINY_FOREST_SETTINGS,
        )
    assert get_scan_count() == 3


def test_empty_training_set_marks_saved_model_stale_until_retrained(spark, tmp_path):
    def train_and_load(year):
        table = write_table(
            tmp_path / f"{year}.parquet",
            [make_feature_row(year, 5)],
            schema.FEATURE_TABLE,
        )
        jobs.train(
            spark,
            table.path,
            f"{tmp_path}/model",
            f"{tmp_path}/metrics.json",
            settings=TINY_FOREST_SETTINGS,
        )
        return forest.load_model(f"{tmp_path}/model")

    train_and_load(2019)
    with pytest.raises(forest.StaleModelError):
        train_and_load(2024)
    assert train_and_load(2020).getNumTrees == TINY_FOREST_SETTINGS.n_trees


def test_closing_probabilities_have_high_auc_and_beat_constant_baseline(
    spark, tmp_path
):
    result_pdf = jobs.forecast_closings(
        spark, get_archive_table(data_dir("sf0.1")), str(tmp_path), at("2026-01-01")
    ).toPandas()
    closed = result_pdf.closed_in_time
    base_rate = result_pdf.closed_in_time.mean()
    assert result_pdf.chance.between(0, 1).all()
    assert (result_pdf.chance.rank()[closed].mean() - (closed.sum() + 1) / 2) / (
        ~closed
    ).sum() > 0.8
    assert np.mean((result_pdf.chance - closed) ** 2) < 0.85 * base_rate * (
        1 - base_rate
    )
    agencies_pdf = spark.read.parquet(f"{tmp_path}/agencies").toPandas()
    assert agencies_pdf.expected_closings.sum() == pytest.approx(
        agencies_pdf.actual_closings.sum(), rel=0.25
    )


def test_closing_probabilities_use_only_data_before_cutoff(
    spark, awkward_dir, either_plan
):
    cases_df = read_archive(spark, awkward_dir)
    cutoff = "TIMESTAMP_NTZ '2025-02-11 00:05:00'"
    snapshot_df = cases_df.where(f"opened < {cutoff}").withColumn(
        "closed", F.expr(f"if(closed < {cutoff}, closed, NULL)")
    )
    full_result_df, snapshot_result_df = (
        closing.estimate_closing_probabilities(df, at("2025-02-11T00:05"), 6)
        for df in (cases_df, snapshot_df)
    )
    assert_same_rows(
        full_result_df.drop("closed_in_time"), snapshot_result_df.drop("closed_in_time")
    )
    closed_within_horizon = f"opened < {cutoff} AND closed >= {cutoff} AND closed < {cutoff} + INTERVAL 6 DAYS"
    assert_same_rows(
        full_result_df.where("closed_in_time").select("record_id"),
        cases_df.where(closed_within_horizon).select("record_id"),
    )


def test_training_set_preserves_heavily_duplicated_rows(
    spark, awkward_dir, either_plan
):
    labeled_df = splits.assign_labels_and_splits(read_features(spark, awkward_dir))
    assert_same_rows(
        forest.prepare_training_set(labeled_df, ForestSettings(partitions=4)).select(
            "label"
        ),
        labeled_df.select("label"),
    )


def test_predictions_beat_training_mean_baseline(spark, folder, known):
    result_pdf = queries.forest_predictions(spark, folder).toPandas()
    assert result_pdf.prediction.between(
        get_split_labels(known, "train").min(), get_split_labels(known, "train").max()
    ).all()
    assert np.allclose(result_pdf.predicted_hours, np.expm1(result_pdf.prediction))
    for split_name in ("validation", "test"):
        split_pdf = result_pdf[result_pdf.split_name == split_name]
        assert sorted(split_pdf.label) == sorted(get_split_labels(known, split_name))
        assert rmse(split_pdf.prediction - split_pdf.label) < 0.92 * baseline_rmse(
            known, split_name
        )


def test_tuning_tests_and_saves_only_the_best_forest(spark, folder, known, tmp_path):
    result_rows = jobs.tune(spark, get_features_path(folder), str(tmp_path)).collect()
    best_row = min(result_rows, key=lambda row: row.validation_rmse)
    assert sorted(row[:2] for row in result_rows) == [
        (20, 5),
        (20, 10),
        (100, 5),
        (100, 10),
    ]
    assert (
        [row for row in result_rows if row.chosen]
        == [row for row in result_rows if row.test_rmse]
        == [best_row]
    )
    assert best_row.validation_rmse < 0.92 * baseline_rmse(known, "validation")
    saved_model = forest.load_model(f"{tmp_path}/model")
    assert (saved_model.getNumTrees, saved_model.getMaxDepth()) == best_row[:2]


def test_work_type_features_have_highest_importance(spark, folder):
    result_pdf = (
        queries.forest_feature_importance(spark, folder)
        .toPandas()
        .set_index("slot")
        .sort_index()
    )
    assert tuple(result_pdf.feature_name) == schema.FEATURE_NAMES
    assert (
        result_pdf.importance.sum() == pytest.approx(1)
        and (result_pdf.importance >= 0).all()
    )
    assert result_pdf.importance[
        [8, 9, 10]
    ].sum() > 1 / 3 and result_pdf.rmse_increase.idxmax() in (8, 9, 10)


def test_unused_features_have_zero_permutation_importance(spark, either_plan):
    rows = [
        make_feature_row(year, 10 ** (i % 3), float(i % 3))
        for year in (2020, 2022)
        for i in range(90)
    ]
    result_rows = studies.feature_importance(
        splits.assign_labels_and_splits(from_records(spark, rows, schema.FEATURE_TABLE))
    ).collect()
    assert {row.slot for row in result_rows if abs(row.rmse_increase) > 1e-12} == {9}
    assert {row.slot for row in result_rows if row.importance} == {9}


def test_errors_by_category_cover_all_test_rows(spark, folder, known):
    result_pdf = (
        queries.forest_errors_by_category(spark, folder)
        .toPandas()
        .set_index("category_idx")
        .sort_index()
    )
    categories = known.features.map(lambda values: values[9])
    train_groups, test_groups = (
        get_split_labels(known, split_name).groupby(categories)
        for split_name in ("train", "test")
    )
    assert result_pdf.test_rows.to_dict() == test_groups.size().to_dict()
    assert (
        result_pdf.train_rows.to_dict()
        == train_groups.size().reindex(result_pdf.index, fill_value=0).to_dict()
    )
    assert np.allclose(result_pdf.mean_label, test_groups.mean())
    assert (
        (result_pdf.mean_label - result_pdf.mean_prediction).abs()
        <= result_pdf.mae + 1e-12
    ).all()
    assert (result_pdf.mae <= result_pdf.rmse + 1e-12).all()
    assert math.sqrt(
        np.average(result_pdf.rmse**2, weights=result_pdf.test_rows)
    ) < 0.92 * baseline_rmse(known, "test")


def test_backtest_trains_only_on_prior_years(spark, folder, known):
    result_rows = sorted(queries.rolling_year_backtest(spark, folder).collect())
    assert [row.test_year for row in result_rows] == [2022, 2023, 2024, 2025, 2026]
    assert result_rows[0].retrained_rmse == result_rows[0].frozen_rmse
    for row in result_rows:
        train_labels = known.label[known.opened_year < row.test_year]
        test_labels = known.label[known.opened_year == row.test_year]
        assert (row.train_rows, row.n_rows) == (len(train_labels), len(test_labels))
        assert row.baseline_rmse == pytest.approx(
            rmse(test_labels - train_labels.mean())
        )
        assert row.retrained_rmse < row.baseline_rmse or row.n_rows < 200


def test_band_probabilities_beat_class_prior_baseline(spark, folder, known, tmp_path):
    result_pdf = jobs.classify_bands(
        spark, get_features_path(folder), str(tmp_path)
    ).toPandas()
    bands = np.searchsorted([24, 168, 720], known.resolution_hours)
    class_priors = np.eye(4)[bands[known.split_name == "train"]].mean(axis=0)
    probabilities = np.stack(result_pdf.chances)
    actual_one_hot = np.eye(4)[result_pdf.actual_bin]
    assert sorted(result_pdf.actual_bin) == sorted(bands[known.split_name != "train"])
    assert (
        np.allclose(probabilities.sum(axis=1), 1)
        and (probabilities.argmax(axis=1) == result_pdf.predicted_bin).all()
    )
    assert (
        np.square(probabilities - actual_one_hot).sum()
        < 0.97 * np.square(class_priors - actual_one_hot).sum()
    )
    test_pdf = result_pdf[result_pdf.split_name == "test"]
    saved_metrics = read_json(tmp_path / "metrics.json")["test"]
    assert saved_metrics["accuracy"] == pytest.approx(
        (test_pdf.actual_bin == test_pdf.predicted_bin).mean()
    )
    assert (
        saved_metrics["confusion"][1][0]
        == ((test_pdf.actual_bin == 1) & (test_pdf.predicted_bin == 0)).sum()
    )


def test_band_unseen_in_training_has_zero_probability(spark):
    rows = [make_feature_row(2020, 24)] * 20 + [make_feature_row(2023, 721)]
    rows = splits.assign_labels_and_splits(
        from_records(spark, rows, schema.FEATURE_TABLE)
    )
    model = ranges.fit_band_classifier(
        splits.filter_splits(rows, "train"), TINY_FOREST_SETTINGS
    )
    assert ranges.predict_bands(model, splits.filter_splits(rows, "test")).first()[
        2:
    ] == (3, 0, [1, 0, 0, 0])


def test_prediction_intervals_cover_about_80_percent_and_are_narrower_than_baseline(
    spark, folder, known
):
    result_pdf = queries.prediction_intervals(spark, folder).toPandas()
    assert len(result_pdf) == len(get_split_labels(known, "test"))
    assert (
        (0 <= result_pdf.low_hours)
        & (result_pdf.low_hours <= result_pdf.high_hours)
        & (result_pdf.high_hours <= 8760)
    ).all()
    assert (
        0.7
        <= result_pdf.clipped_hours.between(
            result_pdf.low_hours, result_pdf.high_hours
        ).mean()
        <= 0.9
    )
    train_p10, train_p90 = np.percentile(get_split_labels(known, "train"), [10, 90])
    assert (
        np.log1p(result_pdf.high_hours) - np.log1p(result_pdf.low_hours)
    ).mean() < train_p90 - train_p10


def test_open_case_predictions_correlate_with_category_resolution_times(spark, folder):
    cases_df = features.parse_case_times(read_store(spark, folder))
    scores_df = queries.score_open_cases(spark, folder)
    open_cases_df = cases_df.where("opened IS NOT NULL AND closed IS NULL")
    assert_same_rows(
        scores_df.drop("predicted_hours"),
        open_cases_df.select("record_id", "case_id", "opened", "category"),
    )
    assert (
        scores_df.where("predicted_hours > 0 AND predicted_hours <= 8760").count()
        == scores_df.count()
    )
    train_groups = (
        features.filter_resolved(cases_df)
        .where("opened_year <= 2021")
        .groupBy("category")
    )
    category_means_df = train_groups.agg(
        F.avg(F.log1p(splits.clipped_hours())).alias("usual")
    )
    assert (
        scores_df.join(category_means_df, "category")
        .agg(F.corr(F.log1p("predicted_hours"), "usual"))
        .first()[0]
        > 0.5
    )


def test_open_case_predictions_are_null_without_training_rows(spark, tmp_path):
    closed_case = {"case_id": 1, "opened": at("2024-01-01"), "closed": at("2024-01-02")}
    cases_df = from_records(
        spark, [closed_case, {"case_id": 2, "opened": at("2024-01-01")}], schema.ARCHIVE
    )
    scores_df = Scorer.train(cases_df, str(tmp_path)).score_open(cases_df, ["case_id"])
    assert [tuple(row) for row in scores_df.collect()] == [(2, None)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_volume_forecast_beats_historical_average(spark, scale):
    cases_df = read_archive(spark, data_dir(scale))
    result_pdf = volume.forecast_year(cases_df, 2025).toPandas()
    assert (result_pdf.forecast_cases >= 0).all() and np.isfinite(
        result_pdf.forecast_cases
    ).all()
    total_abs_errors = {
        column: (result_pdf[column] - result_pdf.actual_cases).abs().sum()
        for column in ("forecast_cases", "average_cases")
    }
    assert total_abs_errors["forecast_cases"] < 0.9 * total_abs_errors["average_cases"]


def test_volume_forecast_has_correct_counts_and_no_target_year_leakage(spark):
    rng = random.Random(5)
    category_months = [
        (rng.choice([None, "A", "B"]), rng.randint(2022, 2026), rng.randint(1, 12))
        for _ in range(600)
    ]
    category_months += [("Retired", 2022, 3), ("New", 2025, 1)]
    cases = [
        {"case_id": 1, "category": category, "opened": at(f"{year}-{month:02}-28")}
        for category, year, month in category_months
    ]
    cases = from_records(
        spark,
        [*cases, {"category": "Unnumbered", "opened": at("2024-01-01")}],
        schema.ARCHIVE,
    )
    forecast_df = volume.forecast_year(cases, 2025)
    result_rows = forecast_df.collect()
    assert len(result_rows) == 12 * 4
    for row in result_rows:
        counts_by_year = {
            year: category_months.count((row.category, year, row.opened_month))
            for year in range(2022, 2026)
        }
        assert row.actual_cases == counts_by_year.pop(2025)
        assert row.average_cases == pytest.approx(
            np.mean([count for count in counts_by_year.values() if count] or [0])
        )
        assert (row.forecast_cases == 0) == (row.category == "Retired")
    history_only_forecast_df = volume.forecast_year(
        cases.where("year(opened) < 2025"), 2025
    )
    assert_same_rows(
        history_only_forecast_df.drop("actual_cases"), forecast_df.drop("actual_cases")
    )
