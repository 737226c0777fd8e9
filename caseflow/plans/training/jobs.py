"""Jobs that train models on a feature table and save them with their metrics and predictions."""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import schema
from caseflow.models import closing, forest, metrics, ranges, studies
from caseflow.models.forest import FULL_FOREST, LIGHT_FOREST, ForestSettings
from caseflow.operators import splits
from caseflow.operators.splits import (
    DEFAULT_CUTOFFS,
    TEST,
    TRAIN,
    VALIDATION,
    Cutoffs,
    filter_splits,
)
from caseflow.scratch import materialize
from caseflow.session import run_concurrently
from caseflow.sources.feature_tables import load_features
from caseflow.sources.files import require_disjoint_paths, write_json
from caseflow.sources.tables import Table, from_records, file_row_position, save

log = logging.getLogger(__name__)

_SPLIT_REPORT_SCHEMA = schema.build_schema(
    split_name=schema.STRING,
    **dict.fromkeys(
        ("split_rows", "n_rows", "train_rows", "unusable_rows"), schema.BIGINT
    ),
    **dict.fromkeys(
        ("label_stddev", "baseline_rmse", "rmse", "mae", "r2"), schema.DOUBLE
    ),
)


def _read_labelled(spark: SparkSession, features: str, cutoffs: Cutoffs) -> DataFrame:
    return splits.assign_labels_and_splits(load_features(spark, features), cutoffs)


def train(
    spark: SparkSession,
    features: str,
    model_path: str,
    metrics_path: str,
    trial: bool = False,
    settings: ForestSettings = FULL_FOREST,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Fit a random forest on the training split, save it, and write validation and test metrics as JSON.

    Returns one row per non-empty split. ``split_rows`` is the split size and ``n_rows`` is the number of
    rows used: all of them, or about 5,000 in a trial run. ``baseline_rmse`` is the RMSE of always
    predicting the training mean. Metrics are null for the training split and when no model was trained.
    """
    require_disjoint_paths(spark, features, model_path)
    features_df = load_features(spark, features)
    labeled_df = splits.assign_labels_and_splits(features_df, cutoffs)
    full_stats = used_stats = splits.summarize_splits(features_df, cutoffs)
    if trial:
        labeled_df = materialize(splits.sample(labeled_df, file_row_position()))
        used_stats = splits.summarize_splits(labeled_df, cutoffs)
    split_sizes = {name: full_stats[name]["n_rows"] for name in splits.SPLITS}
    unusable_count = full_stats[None]["n_rows"]
    log.info("Rows per split: %s. Unusable rows: %d.", split_sizes, unusable_count)

    model, scores = (
        forest.fit(
            filter_splits(labeled_df, TRAIN), settings, used_stats[TRAIN]["n_rows"]
        ),
        {},
    )
    if model is None:
        log.warning(
            "There are no training rows, so no model is saved and any earlier one is void."
        )
        forest.save_model(None, model_path)
    else:
        holdout_df = filter_splits(labeled_df, VALIDATION, TEST)
        mean = used_stats[TRAIN]["mean"]
        actions = [
            lambda: _evaluate(forest.predict(model, holdout_df), mean),
            lambda: forest.save_model(model, model_path),
        ]
        scores, _ = run_concurrently(spark, actions)
    metrics_payload = {
        name: {key: values[key] for key in ("rmse", "mae", "r2")}
        for name, values in scores.items()
    }
    write_json(spark, metrics_path, metrics_payload)

    counts = {
        "train_rows": used_stats[TRAIN]["n_rows"],
        "unusable_rows": unusable_count,
    }
    report_rows = (
        {
            "split_name": name,
            "split_rows": size,
            "n_rows": used_stats[name]["n_rows"],
            **counts,
            **scores.get(name, {}),
        }
        for name, size in split_sizes.items()
        if size
    )
    return from_records(spark, report_rows, _SPLIT_REPORT_SCHEMA)


def _evaluate(predictions: DataFrame, training_mean: float) -> dict[str, dict]:
    metrics_df = predictions.groupBy("split_name").agg(
        metrics.label_stddev().alias("label_stddev"),
        metrics.rmse(F.lit(training_mean)).alias("baseline_rmse"),
        *metrics.regression_metrics(),
    )
    return {row.split_name: row.asDict() for row in metrics_df.collect()}


def predict_held_out(
    spark: SparkSession,
    features: str,
    output: str,
    settings: ForestSettings = FULL_FOREST,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Train and save a ``model`` under ``output``, then reload it and write validation and test ``predictions``."""
    require_disjoint_paths(spark, features, output)
    labeled_df = _read_labelled(spark, features, cutoffs)
    model = forest.fit(filter_splits(labeled_df, TRAIN), settings)
    holdout_df = labeled_df.limit(0)
    forest.save_model(model, f"{output}/model")
    if model is not None:
        model = forest.load_model(f"{output}/model")
        holdout_df = filter_splits(labeled_df, VALIDATION, TEST)
    columns = ("case_id", "split_name", "label", "prediction", "predicted_hours")
    return save(
        forest.predict_hours(model, holdout_df).select(*columns),
        f"{output}/predictions",
    )


def tune(
    spark: SparkSession,
    features: str,
    output: str,
    candidates: Sequence[ForestSettings] = studies.CANDIDATES,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Tune the forest size on the validation split and save the best ``model`` and the candidate ``comparison``."""
    require_disjoint_paths(spark, features, output)
    model, comparison = studies.tune(
        _read_labelled(spark, features, cutoffs), candidates
    )
    forest.save_model(model, f"{output}/model")
    return save(comparison.coalesce(1), f"{output}/comparison")


def classify_bands(
    spark: SparkSession,
    features: str,
    output: str,
    settings: ForestSettings = LIGHT_FOREST,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Save a resolution band ``model`` and its holdout ``predictions`` under ``output``; return the predictions.

    ``metrics.json`` holds each split's accuracy and confusion matrix (rows are actual, columns are predicted).
    """
    require_disjoint_paths(spark, features, output)
    labeled_df = _read_labelled(spark, features, cutoffs)
    model = ranges.fit_band_classifier(filter_splits(labeled_df, TRAIN), settings)
    forest.save_model(model, f"{output}/model")
    predictions = save(
        ranges.predict_bands(model, filter_splits(labeled_df, VALIDATION, TEST)),
        f"{output}/predictions",
    )
    write_json(spark, f"{output}/metrics.json", _compute_band_metrics(predictions))
    return predictions


def forecast_closings(
    spark: SparkSession,
    archive: Table,
    output: str,
    moment: dt.datetime,
    horizon_days: int = 30,
) -> DataFrame:
    """Write each open case's probability of closing within the horizon to ``chances`` and return the result.

    ``agencies`` compares expected closings per agency with the actual closings recorded in the archive so far.
    """
    require_disjoint_paths(spark, archive.path, output)
    cases = archive.read(spark, schema.ARCHIVE)
    probabilities = save(
        closing.estimate_closing_probabilities(cases, moment, horizon_days),
        f"{output}/chances",
    )
    save(closing.expected_closings(probabilities), f"{output}/agencies")
    return probabilities


def _compute_band_metrics(predictions: DataFrame) -> dict[str, dict]:
    bands = range(len(ranges.BAND_UPPER_BOUNDS) + 1)
    confusion_matrices = {}
    cell_counts = (
        predictions.groupBy("split_name", "actual_bin", "predicted_bin")
        .count()
        .collect()
    )
    for name, actual, predicted, count in cell_counts:
        confusion_matrices.setdefault(name, [[0 for _ in bands] for _ in bands])[
            actual
        ][predicted] = count
    return {
        name: {
            "accuracy": sum(matrix[band][band] for band in bands)
            / sum(map(sum, matrix)),
            "confusion": matrix,
        }
        for name, matrix in confusion_matrices.items()
    }
