"""Model training, evaluation and scoring queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.models import ranges, studies
from caseflow.operators.features import parse_case_times
from caseflow.operators.splits import assign_labels_and_splits
from caseflow.plans.training import jobs
from caseflow.plans.training.scoring import Scorer, score_store
from caseflow.scratch import new_scratch_path
from caseflow.sources.data_folder import (
    get_features_path,
    read_features,
    read_store,
    get_store_table,
)


def _train(spark: SparkSession, data_dir: str, trial: bool) -> DataFrame:
    output_dir = new_scratch_path(spark, "training")
    return jobs.train(
        spark,
        get_features_path(data_dir),
        f"{output_dir}/model",
        f"{output_dir}/metrics.json",
        trial,
    )


def train_resolution_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the full random forest, save it with its metrics, and return the validation and test metrics."""
    metrics_df = _train(spark, data_dir, trial=False).where(F.col("rmse").isNotNull())
    return metrics_df.select(
        "split_name",
        "train_rows",
        "n_rows",
        "label_stddev",
        "baseline_rmse",
        "rmse",
        "mae",
        "r2",
    )


def train_forest_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training on a random sample of about 5,000 rows per split as a smoke test before a full run."""
    report = _train(spark, data_dir, trial=True)
    return report.select(
        "split_name",
        "split_rows",
        F.col("n_rows").alias("sampled_rows"),
        "rmse",
        "mae",
        "r2",
    )


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the random forest, then score every validation and test row."""
    return jobs.predict_held_out(
        spark, get_features_path(data_dir), new_scratch_path(spark, "predictions")
    )


def score_open_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict hours to close for every open case in the store."""
    output_dir = new_scratch_path(spark, "scores")
    scorer = Scorer.train(
        parse_case_times(read_store(spark, data_dir)), f"{output_dir}/scorer"
    )
    return score_store(spark, get_store_table(data_dir), scorer, f"{output_dir}/scores")


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-split metrics for the category-mean baseline used to benchmark the random forest."""
    return studies.category_mean_baseline(
        assign_labels_and_splits(read_features(spark, data_dir))
    )


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four forest sizes on the validation split and report the test error of the best model."""
    return jobs.tune(
        spark, get_features_path(data_dir), new_scratch_path(spark, "tuning")
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of each of the random forest's 14 features."""
    return studies.feature_importance(
        assign_labels_and_splits(read_features(spark, data_dir))
    )


def forest_errors_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test error by category to show where the random forest is biased or unreliable."""
    return studies.errors_by_category(
        assign_labels_and_splits(read_features(spark, data_dir))
    )


def rolling_year_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a yearly retrained forest against a frozen one to check whether retraining prevents model decay."""
    return studies.backtest(assign_labels_and_splits(read_features(spark, data_dir)))


def resolution_bin_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout case's probability of closing within a day, a week, a month, or later."""
    return jobs.classify_bands(
        spark, get_features_path(data_dir), new_scratch_path(spark, "bands")
    )


def prediction_intervals(
    spark: SparkSession, data_dir: str, coverage: float = 0.8
) -> DataFrame:
    """Return a prediction interval for each test case's hours to close."""
    return ranges.predict_intervals(
        assign_labels_and_splits(read_features(spark, data_dir)), coverage
    )
