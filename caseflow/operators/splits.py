"""Prepare feature rows for training: drop invalid rows, add labels and split by year."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.numbers import all_finite, is_finite
from caseflow.schema import FEATURE_NAMES

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
SPLITS = (TRAIN, VALIDATION, TEST)
YEAR_COLUMN = "opened_year"

# Clip hours to close at one year so that a few stale cases don't dominate the fit.
MAX_HOURS = 8760.0
SAMPLE_ROWS = 5000
SEED = 42

_MAX_INT = 2.0**31 - 1


@dataclass(frozen=True)
class Cutoffs:
    """The last years of the training and validation splits. Later years form the test split."""

    last_train_year: int = 2021
    last_validation_year: int = 2022

    def __post_init__(self):
        if self.last_validation_year < self.last_train_year:
            raise ValueError("The validation years must come after the training years.")


DEFAULT_CUTOFFS = Cutoffs()


def slot(name: str) -> Column:
    """Return the named feature, or null if the feature array is null or too short."""
    return F.get("features", FEATURE_NAMES.index(name))


def opened_year() -> Column:
    """Return the year feature as an integer."""
    return F.greatest(
        F.least(slot(YEAR_COLUMN), F.lit(_MAX_INT)), F.lit(-_MAX_INT)
    ).cast("int")


def has_valid_features() -> Column:
    """Check that the feature array has the expected length and only finite values."""
    return all_finite(F.col("features")) & (F.size("features") == len(FEATURE_NAMES))


def has_valid_target() -> Column:
    """Check that ``resolution_hours`` is finite and positive."""
    return is_finite(F.col("resolution_hours")) & (F.col("resolution_hours") > 0)


def clipped_hours() -> Column:
    """Return ``resolution_hours`` capped at ``MAX_HOURS``."""
    return F.least("resolution_hours", F.lit(MAX_HOURS))


def to_hours(label: Column) -> Column:
    """Convert a log-scale label back to hours, clipped between 0 and ``MAX_HOURS``."""
    hours = F.expm1(label)
    return F.when(hours < 0, 0.0).when(hours > MAX_HOURS, MAX_HOURS).otherwise(hours)


def assign_labels_and_splits(
    features_df: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Keep valid rows and add ``opened_year``, ``split_name`` and ``label``, which is ln(1 + clipped hours)."""
    return features_df.where(has_valid_features() & has_valid_target()).withColumns(
        _build_label_columns(features_df, cutoffs)
    )


def summarize_splits(
    features_df: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS
) -> dict[str | None, dict]:
    """Compute each split's ``n_rows`` and ``mean`` label in one scan. Invalid rows are counted under None."""
    is_valid = has_valid_features() & has_valid_target()
    label_cols = _build_label_columns(features_df, cutoffs)
    split_stats = features_df.groupBy(
        F.when(is_valid, label_cols["split_name"]).alias("name")
    ).agg(F.count("*").alias("n_rows"), F.avg(label_cols["label"]).alias("mean"))
    return {name: {"n_rows": 0} for name in (*SPLITS, None)} | {
        row.name: row.asDict() for row in split_stats.collect()
    }


def _build_label_columns(features_df: DataFrame, cutoffs: Cutoffs) -> dict[str, Column]:
    year = F.col(YEAR_COLUMN) if YEAR_COLUMN in features_df.columns else opened_year()
    split_name = (
        F.when(year <= cutoffs.last_train_year, TRAIN)
        .when(year <= cutoffs.last_validation_year, VALIDATION)
        .otherwise(TEST)
    )
    return {
        YEAR_COLUMN: year,
        "split_name": split_name,
        "label": F.log1p(clipped_hours()),
    }


def filter_splits(df: DataFrame, *split_names: str) -> DataFrame:
    """Keep the labelled rows that belong to the given splits."""
    return df.where(F.col("split_name").isin(*split_names))


def count_split_rows(df: DataFrame) -> dict[str, int]:
    """Count the labelled rows in each of the three splits."""
    return dict.fromkeys(SPLITS, 0) | dict(df.groupBy("split_name").count().collect())


def add_split_size(df: DataFrame) -> DataFrame:
    """Add ``split_rows``, the size of each labelled row's split."""
    split_sizes = df.groupBy("split_name").agg(F.count("*").alias("split_rows"))
    return df.join(F.broadcast(split_sizes), "split_name")


def sample(
    df: DataFrame, row_key: Column, size: int = SAMPLE_ROWS, seed: int = SEED
) -> DataFrame:
    """Sample about ``size`` rows from each split, keeping smaller splits in full.

    Sampling is based on a hash of ``row_key``, which should be unique even across duplicate rows. This
    makes the sample deterministic regardless of partitioning or task retries.
    """
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_key), 11) / 2.0**53
    with_split_size = add_split_size(df.withColumn("draw", uniform_hash))
    return with_split_size.where(F.col("draw") < size / F.col("split_rows")).select(
        *df.columns
    )
