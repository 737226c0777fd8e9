"""Readers for the corpus tables in a data directory, and helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from caseflow.schema import build_schema
from caseflow.scratch import new_scratch_path
from caseflow.sources.tables import Table

DOCUMENT_SCHEMA = build_schema(
    doc_id=LongType(),
    text=StringType(),
    lang=StringType(),
    source=StringType(),
    n_chars=LongType(),
)
LABEL_SCHEMA = build_schema(doc_id=LongType(), quality=IntegerType())
CONVERSATION_SCHEMA = build_schema(
    conv_id=LongType(), turn=LongType(), role=StringType(), text=StringType()
)

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D\x20]{2,}+|[\x09-\x0D]"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table."""
    return Table(f"{data_dir}/documents.parquet").read(
        spark, DOCUMENT_SCHEMA, spread=True
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, which cover a subset of the documents: ``quality`` is 1 for good and 0 for bad."""
    return Table(f"{data_dir}/labels.parquet").read(spark, LABEL_SCHEMA)


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table, which has one row per turn."""
    return Table(f"{data_dir}/conversations.parquet").read(spark, CONVERSATION_SCHEMA)


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace in ``text`` with a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE, " ")


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a scratch table on shared storage, where it survives executor loss, and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning in downstream steps.
    """
    return Table(
        new_scratch_path(df.sparkSession, name), options={"compression": "zstd"}
    ).replace(df)
