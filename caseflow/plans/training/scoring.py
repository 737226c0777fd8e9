"""Resolution time scoring for open cases, using a model and the label indexes saved with it."""

from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import schema
from caseflow.models import forest
from caseflow.models.forest import LIGHT_FOREST, ForestSettings
from caseflow.operators import features, splits
from caseflow.operators.features import LabelIndexes
from caseflow.operators.splits import DEFAULT_CUTOFFS, TRAIN, Cutoffs
from caseflow.plans.features import jobs as feature_jobs
from caseflow.sources.files import exists, require_disjoint_paths
from caseflow.sources.tables import Table, save


@dataclass(frozen=True)
class Scorer:
    """A random forest and the label indexes that encode its features. Predictions are null if there is no model."""

    indexes: LabelIndexes
    model: RandomForestRegressionModel | None

    @classmethod
    def load(cls, spark: SparkSession, indexes_path: str, model_path: str) -> "Scorer":
        """Load the label indexes saved by the feature job and the model saved by the training job."""
        if not exists(spark, model_path):
            raise FileNotFoundError(f"There is no model at {model_path}.")
        return cls(
            feature_jobs.load_indexes(spark, indexes_path),
            forest.load_model(model_path),
        )

    @classmethod
    def train(
        cls,
        cases: DataFrame,
        output: str,
        settings: ForestSettings = LIGHT_FOREST,
        cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    ) -> "Scorer":
        """Build features from typed cases, fit a forest, save the artifacts under ``output`` and reload them."""
        spark = cases.sparkSession
        indexes_path = feature_jobs.get_indexes_path(output)
        labeled_df = splits.assign_labels_and_splits(
            feature_jobs.build_from_cases(cases, output), cutoffs
        )
        model = forest.fit(splits.filter_splits(labeled_df, TRAIN), settings)
        if model is None:
            return cls(feature_jobs.load_indexes(spark, indexes_path), None)
        forest.save_model(model, f"{output}/model")
        return cls.load(spark, indexes_path, f"{output}/model")

    def score_open(self, cases: DataFrame, passthrough_columns: list[str]) -> DataFrame:
        """Return ``passthrough_columns`` and ``predicted_hours`` for typed cases that are opened but not closed."""
        open_cases = cases.where(F.col("opened").isNotNull() & F.col("closed").isNull())
        encoded = self.indexes.encode(
            features.engineer_features(open_cases), passthrough_columns
        )
        return forest.predict_hours(self.model, encoded).select(
            *passthrough_columns, "predicted_hours"
        )


def score(
    spark: SparkSession, store: Table, indexes: str, model: str, output: str
) -> DataFrame:
    """Predict hours to close for open cases in the store using a saved model and label indexes."""
    return score_store(spark, store, Scorer.load(spark, indexes, model), output)


def score_store(
    spark: SparkSession, store: Table, scorer: Scorer, output: str
) -> DataFrame:
    """Score open cases in the store, overwrite ``output`` with the predictions and return them."""
    require_disjoint_paths(spark, store.path, output)
    cases = features.parse_case_times(store.read(spark, schema.STORE))
    return save(
        scorer.score_open(cases, ["record_id", "case_id", "opened", "category"]), output
    )
