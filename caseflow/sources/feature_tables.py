"""Feature tables partitioned by year opened, so that time-based splits benefit from partition pruning."""

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators.splits import YEAR_COLUMN, opened_year
from caseflow.schema import FEATURE_TABLE, INT, extend_schema
from caseflow.sources.files import list_directory
from caseflow.sources.tables import Table, save


def save_features(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the features, partitioned by year, and return the saved table."""
    saved_df = save(
        df.withColumn(YEAR_COLUMN, opened_year()), path, [YEAR_COLUMN]
    ).drop(YEAR_COLUMN)
    # An empty partitioned write produces no data files, so write it unpartitioned to preserve the schema.
    return (
        saved_df
        if _is_partitioned_by_year(df.sparkSession, path)
        else save(df.limit(0), path)
    )


def load_features(spark: SparkSession, path: str) -> DataFrame:
    """Load a feature table. If it is partitioned by year, include that column for partition pruning."""
    schema = (
        extend_schema(FEATURE_TABLE, **{YEAR_COLUMN: INT})
        if _is_partitioned_by_year(spark, path)
        else FEATURE_TABLE
    )
    return Table(path).read(spark, schema)


def _is_partitioned_by_year(spark: SparkSession, path: str) -> bool:
    return any(
        name.startswith(f"{YEAR_COLUMN}=") for name in list_directory(spark, path)
    )
