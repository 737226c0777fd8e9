"""Readers for raw files downloaded from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.payloads import array_items


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of the text files at ``path`` as a ``payload``, with a ``place`` sort key (file, then line)."""
    lines_df = spark.read.text(path).withColumn(
        "in_split", F.monotonically_increasing_id()
    )
    sort_key = F.struct("_metadata.file_path", "_metadata.file_block_start", "in_split")
    return lines_df.select(sort_key.alias("place"), F.col("value").alias("payload"))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, but for files that each contain one response as a JSON array of records.

    Any other file, such as an error page, becomes a single payload and is quarantined downstream.
    """
    pages_df = spark.read.text(path, wholetext=True).select(
        "_metadata.file_path", "value"
    )
    records = F.coalesce(array_items(F.col("value")), F.array("value"))
    exploded_df = pages_df.select(
        "file_path", F.posexplode(records).alias("in_page", "payload")
    )
    return exploded_df.select(
        F.struct("file_path", "in_page").alias("place"), "payload"
    )
