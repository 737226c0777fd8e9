"""Accessors for the standard tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from caseflow import schema
from caseflow.sources.tables import Table


def get_store_table(data_dir: str) -> Table:
    """Return the raw document store table."""
    return Table(f"{data_dir}/case_store.parquet")


def get_archive_table(data_dir: str) -> Table:
    """Return the archive table of typed cases."""
    return Table(f"{data_dir}/case_archive.parquet")


def get_updates_table(data_dir: str) -> Table:
    """Return the table of typed case versions from the daily pulls."""
    return Table(f"{data_dir}/case_updates.parquet")


def get_responses_table(data_dir: str) -> Table:
    """Return the table of raw feed responses."""
    return Table(f"{data_dir}/feed_responses.parquet")


def get_features_path(data_dir: str) -> str:
    """Return the path to the feature table."""
    return f"{data_dir}/feature_rows.parquet"


def read_store(
    spark: SparkSession, data_dir: str, *, spread: bool = False
) -> DataFrame:
    """Read the raw documents, with timestamps as unparsed strings."""
    return get_store_table(data_dir).read(spark, schema.STORE, spread=spread)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw JSON lines from the daily pulls."""
    return Table(f"{data_dir}/case_feed.parquet").read(spark, schema.FEED, spread=True)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed cases from the archive."""
    return get_archive_table(data_dir).read(spark, schema.ARCHIVE)


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed case versions from the daily pulls."""
    return get_updates_table(data_dir).read(spark, schema.UPDATES)


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature table."""
    return Table(get_features_path(data_dir)).read(spark, schema.FEATURE_TABLE)


def land_feed(spark: SparkSession, data_dir: str, path: str) -> Table:
    """Append the feed to ``path`` as JSON Lines files, the landing format of the daily pulls."""
    landing_table = Table(path, "json")
    landing_table.append(read_feed(spark, data_dir))
    return landing_table
