"""Jobs that build, refresh and profile the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import schema
from caseflow.operators import features, profiling
from caseflow.operators.features import LabelIndexes
from caseflow.scratch import new_scratch_path
from caseflow.sources.feature_tables import save_features
from caseflow.sources.files import require_disjoint_paths, write_json
from caseflow.sources.tables import Table, save

TRIAL_SAMPLE_SIZE = 10_000

_LABEL_INDEX_SCHEMA = schema.build_schema(
    column_name=schema.STRING,
    label=schema.STRING,
    n_rows=schema.BIGINT,
    label_index=schema.INT,
)


def get_table_path(output: str) -> str:
    """Return the path where ``build`` writes the feature table, partitioned by year."""
    return f"{output}/table"


def get_indexes_path(output: str) -> str:
    """Return the path where ``build`` writes the label indexes."""
    return f"{output}/label_indexes"


def fit_and_save_indexes(
    engineered_df: DataFrame, path: str, last_fit_year: int | None = None
) -> LabelIndexes:
    """Fit, save and return label indexes, using only years up to ``last_fit_year`` if it is set."""
    if last_fit_year is not None:
        engineered_df = engineered_df.where(F.col("opened_year") <= last_fit_year)
    return LabelIndexes(save(LabelIndexes.fit(engineered_df).table, path))


def load_indexes(spark: SparkSession, path: str) -> LabelIndexes:
    """Load the label indexes written by ``fit_and_save_indexes``."""
    return LabelIndexes(Table(path).read(spark, _LABEL_INDEX_SCHEMA))


def build_from_cases(
    cases_df: DataFrame, output: str, last_fit_year: int | None = None
) -> DataFrame:
    """Build and return features from typed cases, writing ``table`` and ``label_indexes`` under ``output``."""
    # Materialize the required columns in one scan, so indexes and rows stay consistent even if the source changes.
    required_columns = (
        "case_id",
        *schema.PLACE_FEATURES,
        *schema.CALENDAR_FEATURES,
        *schema.LABEL_COLUMNS,
        "resolution_hours",
    )
    resolved_df = save(
        features.filter_resolved(cases_df).select(*required_columns),
        new_scratch_path(cases_df.sparkSession, "resolved"),
    )
    return save_features(
        fit_and_save_indexes(
            resolved_df, get_indexes_path(output), last_fit_year
        ).encode(resolved_df),
        get_table_path(output),
    )


def build(
    spark: SparkSession,
    store: Table,
    output: str,
    trial: bool = False,
    last_fit_year: int | None = None,
    trial_target: Table | None = None,
) -> DataFrame:
    """Build and return features from the raw store, overwriting any existing ones under ``output``.

    A trial run writes only to the ``trial`` subdirectory, leaving the full table unchanged. Pass
    ``trial_target`` to write its rows elsewhere, such as to a document database collection.
    """
    require_disjoint_paths(spark, store.path, output)
    documents_df = store.read(spark, schema.STORE, spread=not trial)
    if trial:
        require_disjoint_paths(spark, store.path, trial_target and trial_target.path)
        return build_subset(
            documents_df,
            f"{output}/trial",
            last_fit_year=last_fit_year,
            target=trial_target,
        )
    return build_from_cases(
        features.parse_case_times(documents_df), output, last_fit_year
    )


def build_subset(
    documents_df: DataFrame,
    output: str,
    sample_size: int = TRIAL_SAMPLE_SIZE,
    last_fit_year: int | None = None,
    target: Table | None = None,
) -> DataFrame:
    """Build and return features from a deterministic sample of the documents, for inspection.

    Rows are written to ``target``, which defaults to JSON in ``documents`` under ``output``. Row counts
    after filtering and after encoding are written to ``counts.json`` under ``output``.
    """
    resolved_df = features.filter_resolved(
        features.parse_case_times(
            features.sample_deterministically(documents_df, sample_size)
        )
    )
    encoded_df = fit_and_save_indexes(
        resolved_df, get_indexes_path(output), last_fit_year
    ).encode(resolved_df)
    saved_df = (target or Table(f"{output}/documents", "json")).replace(encoded_df)
    counts = {
        "after_filtering": resolved_df.count(),
        "after_encoding": saved_df.count(),
    }
    write_json(documents_df.sparkSession, f"{output}/counts.json", counts)
    return saved_df


def refresh(
    spark: SparkSession, table: str, indexes: str, updates: Table, output: str
) -> DataFrame:
    """Merge ``updates`` into a feature table using its saved indexes, writing a new table to ``output``."""
    require_disjoint_paths(spark, table, output)
    require_disjoint_paths(spark, indexes, output)
    existing_df = Table(table).read(spark, schema.FEATURE_TABLE)
    refreshed_df = features.refresh_features(
        existing_df, updates.read(spark, schema.UPDATES), load_indexes(spark, indexes)
    )
    return save_features(refreshed_df, output)


def profile(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Profile a feature table, write the per-variable statistics to ``variables`` and return them.

    Also writes ``summary.json`` with the row count and the target's percentiles in hours and days.
    """
    require_disjoint_paths(spark, table, output)
    features_df = Table(table).read(spark, schema.FEATURE_TABLE)
    profile_df = save(profiling.profile_features(features_df), f"{output}/variables")
    target_stats = profile_df.where(F.col("variable") == "resolution_hours").first()
    target_hours = {
        f"p{percentile}": target_stats[f"p{percentile}"]
        for percentile in profiling.PERCENTS
    }
    target_days = {
        name: None if value is None else value / 24
        for name, value in target_hours.items()
    }
    summary = {
        "total_rows": features_df.count(),
        "target_hours": target_hours,
        "target_days": target_days,
    }
    write_json(spark, f"{output}/summary.json", summary)
    return profile_df
