"""Uncertainty estimates for resolution time: band probabilities and prediction intervals."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.models import forest
from caseflow.models.forest import LIGHT_FOREST, ForestSettings
from caseflow.operators.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    clipped_hours,
    filter_splits,
    to_hours,
)

# Inclusive upper bounds in hours: a day, a week and a month. The last band is unbounded.
BAND_UPPER_BOUNDS = (24, 168, 720)

# Accuracy for percentile_approx: the residual quantiles have a relative rank error of at most 1 / this value.
_RANK_ACCURACY = 1000


def actual_band() -> Column:
    """Return the zero-based index of the band that contains a row's ``resolution_hours``."""
    return sum(
        (F.col("resolution_hours") > bound).cast("int") for bound in BAND_UPPER_BOUNDS
    )


def fit_band_classifier(
    df: DataFrame, settings: ForestSettings = LIGHT_FOREST
) -> RandomForestClassificationModel | None:
    """Fit a random forest classifier that predicts the band, or return None if ``df`` is empty."""
    train_df = forest.prepare_training_set(
        df.withColumn("label", actual_band().cast("double")), settings
    )
    if train_df is None:
        return None
    # Declare the number of classes so every band gets a probability, even if it has no training rows.
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": len(BAND_UPPER_BOUNDS) + 1}
    }
    return RandomForestClassifier(**settings.as_params()).fit(
        train_df.withMetadata("label", label_metadata)
    )


def predict_bands(
    model: RandomForestClassificationModel | None, df: DataFrame
) -> DataFrame:
    """Return each row's actual band, predicted band and class probabilities; empty if ``model`` is None."""
    if model is None:
        scored_df = df.limit(0).withColumn("chances", F.lit(None).cast("array<double>"))
    else:
        scored_df = forest.predict(model, df).withColumn(
            "chances", vector_to_array("probability")
        )
    predicted_band = (F.array_position("chances", F.array_max("chances")) - 1).cast(
        "int"
    )
    return scored_df.select(
        "case_id",
        "split_name",
        actual_band().alias("actual_bin"),
        predicted_band.alias("predicted_bin"),
        "chances",
    )


def predict_intervals(
    df: DataFrame, coverage: float = 0.8, settings: ForestSettings = LIGHT_FOREST
) -> DataFrame:
    """Return a prediction interval for each test row's clipped hours at the target ``coverage``.

    Uses split conformal prediction: a forest is fitted on the training split, and the quantiles of its
    residuals on the held-out validation split give the lower and upper offsets from each prediction.
    """
    model = forest.fit(filter_splits(df, TRAIN), settings)
    prediction = F.col("prediction")
    quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
    residual_quantiles = F.percentile_approx(
        F.col("label") - prediction, quantile_levels, _RANK_ACCURACY
    )
    offsets = (
        forest.predict(model, filter_splits(df, VALIDATION))
        .agg(residual_quantiles)
        .first()[0]
    )
    lower_offset, upper_offset = offsets or (0.0, 0.0)
    test_df = filter_splits(df, TEST) if offsets else df.limit(0)
    return forest.predict(model, test_df).select(
        "case_id",
        clipped_hours().alias("clipped_hours"),
        to_hours(prediction + lower_offset).alias("low_hours"),
        to_hours(prediction + upper_offset).alias("high_hours"),
    )
