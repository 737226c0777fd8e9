"""Queries that run each corpus operator on a data directory with its intended settings.

Results summarize each document with counts and hashes, so two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import (
    exact_dedup,
    near_dedup,
    packing,
    quality,
    records,
    segmentation,
    substrings,
)
from caseflow.llm.corpus import (
    read_documents,
    read_labels,
    collapse_whitespace,
    materialize_table,
)
from caseflow.llm.pii import tagging
from caseflow.llm.pii.patterns import PATTERN_KINDS
from caseflow.llm.tokenizing import ID_TYPE, tokenizer_file
from caseflow.scratch import new_scratch_path

RECORD_TOKENIZER = "word_bpe_49k.json"
RECORD_END_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
PIECE_MODEL = "piece_bpe_32k.model"
NEAR_DUPLICATE_SIMILARITY = near_dedup.Similarity(percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that substring deduplication removes from each document and hash the remaining text."""
    deduped = substrings.remove_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_removed = F.aggregate(
        "intervals",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.stop - span.start,
    )
    normalized = deduped.select(
        "doc_id",
        n_removed.alias("n_removed"),
        F.trim(collapse_whitespace(F.col("text"))).alias("kept"),
    )
    n_spaces = F.octet_length("kept") - F.octet_length(F.replace("kept", F.lit(" ")))
    n_kept = F.when(F.col("kept") == "", 0).otherwise(n_spaces + 1)
    return normalized.select(
        "doc_id",
        (n_kept + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_records(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as binary records of token ids, then read back and summarize each record."""
    folder = new_scratch_path(spark, "token-records")
    tokenizer_path = tokenizer_file(RECORD_TOKENIZER, tokenizer_dir)
    records.write_records(
        read_documents(spark, data_dir), folder, tokenizer_path, RECORD_END_ID
    )
    records_df = records.read_records(records.read_index(spark, folder), folder)
    return records_df.select(
        "doc_id", "start", _n_ids().alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is the one to keep."""
    return exact_dedup.mark_duplicates(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the label-calibrated rules for its language."""
    metrics = materialize_table(
        quality.compute_metrics(read_documents(spark, data_dir)), "quality-counts"
    )
    results = quality.apply_rules(
        metrics, quality.calibrate(metrics, read_labels(spark, data_dir))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_cols, *(name for name in results.columns if name not in leading_cols)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, detected by pattern matching and a tagger trained on the corpus."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_matches, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_documents(spark, data_dir)
    pattern_matches = F.filter("spans", lambda span: ~span.learned)
    return tagging.find_spans(docs, tagging.train_on_corpus(docs)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (at least 85% similar) and whether it is the one to keep."""
    return near_dedup.mark_near_duplicates(
        read_documents(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk after packing into 2,048-token sequences."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    chunks = packing.chunk_documents(
        read_documents(spark, data_dir), tokenizer_path, PACKING_END_ID
    )
    return packing.place_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def best_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the four best SentencePiece segmentations of each document and whether each decodes losslessly."""
    encoded = segmentation.encode(
        read_documents(spark, data_dir), tokenizer_file(PIECE_MODEL, tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return encoded.select(
        "doc_id", "rank", "score", _n_ids().alias("n_pieces"), checksum, "lossless"
    )


def _n_ids() -> Column:
    return (F.octet_length("ids") / ID_TYPE.itemsize).cast("long")
