"""Pipeline stages that turn a raw corpus into packed training sequences, and their runner.

Each stage takes the Spark session, the previous stage's output documents, and the data directory.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import exact_dedup, near_dedup, packing, quality
from caseflow.llm.corpus import read_documents, read_labels
from caseflow.llm.pii import tagging
from caseflow.llm.queries import PACKING_END_ID, PACKING_TOKENIZER
from caseflow.llm.tokenizing import tokenizer_file
from caseflow.scratch import new_scratch_path
from caseflow.sources import files

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the rules calibrated on the labels in ``data_dir``."""
    labels = read_labels(spark, data_dir)
    return quality.drop_rejected(
        docs, quality.calibrate(quality.compute_labelled_metrics(docs, labels), labels)
    )


def keep_first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the first document in each group."""
    return exact_dedup.drop_duplicates(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates (at least 80% similar on five-word shingles), keeping the first in each group."""
    return near_dedup.drop_near_duplicates(docs)


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders and recompute ``n_chars``."""
    redacted = tagging.redact(docs, tagging.train_on_corpus(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions in packed 2,048-token sequences."""
    chunks = packing.chunk_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), PACKING_END_ID
    )
    packed = packing.place_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")))
    return packed.select(*(name for name in packed.columns if name != "ids"), "ids")


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the stages on the documents in ``data_dir``. Each stage writes its output for the next to read.

    Each completed stage records its ``folder`` and number of ``rows`` in ``<stage>.json`` under ``output_dir``, which
    defaults to a shared scratch path. Rerunning with the same ``output_dir`` skips completed stages.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")

    def run_stage(name: str, stage: Stage, input_df: DataFrame) -> dict:
        folder = f"{output_dir}/{name}-{uuid.uuid4().hex[:12]}"
        stage(spark, input_df, data_dir).write.parquet(folder)
        return {"folder": folder, "rows": spark.read.parquet(folder).count()}

    docs = read_documents(spark, data_dir)
    source = data_dir
    for name, stage in stages:
        checkpoint = files.run_once(
            spark,
            f"{output_dir}/{name}.json",
            {"source": source},
            partial(run_stage, name, stage, docs),
        )
        docs = spark.read.parquet(checkpoint["folder"])
        source = checkpoint["folder"]
    return docs
