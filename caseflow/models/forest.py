"""Spark ML random forest for predicting resolution time.

Features are passed as plain arrays without metadata, so the label-encoded columns are treated as continuous.
Treating them as categorical would require a bin for each of over a thousand values.
"""

import math
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.numbers import integer_divide
from caseflow.operators.splits import SEED, slot, to_hours
from caseflow.schema import LABEL_COLUMNS
from caseflow.sources.files import exists, write_json

VECTOR_COLUMN = "feature_vector"

# Every partition builds and shuffles histograms for all active tree nodes, so small partitions only add overhead.
_MIN_ROWS_PER_PARTITION = 2_000
_DEFAULT_PARTITIONS = 8
# Maximum bytes a task may read from Spark's cache per tree level.
_MAX_BYTES_PER_PARTITION = 200 * 1024**2
# A task reads each row's binned features and per-tree bagging weights twice, and its per-tree node ids once.
_BYTES_PER_ROW = 345
_BYTES_PER_ROW_AND_TREE = 12
# On most small clusters, a multiple of this many tasks leaves no core idle in the last wave.
_PARTITION_STEP = 24

_STALE_MARKER = "_VOID.json"


class StaleModelError(ValueError):
    """The last training run had no rows, so the saved model was fitted on features that no longer exist."""


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. If unset, ``partitions`` is derived from the row and tree counts."""

    n_trees: int = 100
    max_depth: int = 10
    seed: int = SEED
    partitions: int | None = None

    def as_params(self) -> dict:
        """Return the params for Spark's random forest regressor or classifier.

        Caching node ids avoids traversing every tree for each row at every level. They are checkpointed only if
        training takes more passes than there are levels; a checkpoint after the last pass would never be read.
        """
        size_params = {"numTrees": self.n_trees, "maxDepth": self.max_depth}
        cache_params = {"cacheNodeIds": True, "checkpointInterval": self.max_depth + 2}
        return (
            size_params
            | cache_params
            | {"seed": self.seed, "featuresCol": VECTOR_COLUMN}
        )


FULL_FOREST = ForestSettings()
# Nearly as accurate at a fraction of the cost; used for evaluation and scoring.
LIGHT_FOREST = ForestSettings(n_trees=24, max_depth=8)


def _choose_num_partitions(n_rows: int, n_trees: int) -> int:
    """Choose a partition count that bounds the bytes per partition for any number of rows and trees."""
    max_rows = _MAX_BYTES_PER_PARTITION / (
        _BYTES_PER_ROW + n_trees * _BYTES_PER_ROW_AND_TREE
    )
    # Hash partitioning is uneven, so leave four standard deviations of headroom per partition.
    min_partitions = math.ceil(n_rows / max(1, max_rows - 4 * math.sqrt(max_rows)))
    if min_partitions > _DEFAULT_PARTITIONS:
        return _PARTITION_STEP * math.ceil(min_partitions / _PARTITION_STEP)
    return max(
        min_partitions,
        min(_DEFAULT_PARTITIONS, math.ceil(n_rows / _MIN_ROWS_PER_PARTITION)),
    )


def prepare_training_set(
    rows: DataFrame, settings: ForestSettings, n_rows: int | None = None
) -> DataFrame | None:
    """Build the training set from the ``features`` and ``label`` of ``rows``, or return None if it is empty.

    Bagging depends on a row's position in its partition, so rows are partitioned and sorted by content, with
    duplicates distributed round-robin. Sampling is then deterministic across clusters, input orders and
    recomputation of lost partitions. Pass ``n_rows`` to skip the count.

    Inputs that need more than the default number of partitions are sorted by agency, category, etc. first.
    Adjacent rows then fall into the same tree nodes, which improves CPU cache locality for the histograms.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    if n_rows == 0:
        return None
    n_partitions = settings.partitions or _choose_num_partitions(
        n_rows, settings.n_trees
    )
    is_large = not settings.partitions and n_partitions > _DEFAULT_PARTITIONS
    locality_keys = [slot(f"{name}_idx") for name in LABEL_COLUMNS] if is_large else []
    n_copies, salt = F.col("count"), F.col("turn")
    return (
        rows.groupBy("features", "label")
        .count()
        .withColumn(
            "turn",
            F.explode(
                F.sequence(F.lit(1), F.least(n_copies, F.lit(n_partitions)).cast("int"))
            ),
        )
        .repartitionById(
            n_partitions,
            (F.pmod(F.hash("features", "label"), F.lit(n_partitions)) + salt)
            % n_partitions,
        )
        .sortWithinPartitions(*locality_keys, "label", "features")
        .withColumn(
            "copy",
            F.explode(
                F.sequence(F.lit(0), integer_divide(n_copies - salt, n_partitions))
            ),
        )
        .select(array_to_vector("features").alias(VECTOR_COLUMN), "label")
    )


def fit(
    rows: DataFrame, settings: ForestSettings = FULL_FOREST, n_rows: int | None = None
) -> RandomForestRegressionModel | None:
    """Fit a random forest regressor on all the labeled ``rows``, or return None if there are none."""
    train_df = prepare_training_set(rows, settings, n_rows)
    return (
        None
        if train_df is None
        else RandomForestRegressor(**settings.as_params()).fit(train_df)
    )


def save_model(model: Transformer | None, path: str) -> None:
    """Save a fitted model, overwriting ``path``. If ``model`` is None, mark any existing model as stale."""
    if model is not None:
        model.write().overwrite().save(path)
    elif exists(SparkSession.active(), path):
        write_json(
            SparkSession.active(),
            f"{path}/{_STALE_MARKER}",
            {"reason": "no training rows"},
        )


def load_model(path: str) -> RandomForestRegressionModel:
    """Load a saved random forest regressor. Raise ``StaleModelError`` if it is marked as stale."""
    if exists(SparkSession.active(), f"{path}/{_STALE_MARKER}"):
        raise StaleModelError(
            f"The model at {path} is void: the last training had no rows."
        )
    return RandomForestRegressionModel.load(path)


def predict(model: Transformer | None, rows: DataFrame) -> DataFrame:
    """Add a ``prediction`` column computed from ``features``; it is null if ``model`` is None."""
    if model is None:
        return rows.withColumn("prediction", F.lit(None).cast("double"))
    return model.transform(
        rows.withColumn(VECTOR_COLUMN, array_to_vector("features"))
    ).drop(VECTOR_COLUMN)


def predict_hours(
    model: RandomForestRegressionModel | None, rows: DataFrame
) -> DataFrame:
    """Run ``predict`` and add ``predicted_hours``, the prediction converted back to hours."""
    return predict(model, rows).withColumn(
        "predicted_hours", to_hours(F.col("prediction"))
    )
