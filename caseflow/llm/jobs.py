"""Parquet-to-Parquet jobs that run the corpus operators. No job overwrites existing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import (
    chat,
    exact_dedup,
    near_dedup,
    packing,
    quality,
    records,
    segmentation,
    substrings,
)
from caseflow.llm.chat_layouts import to_turns
from caseflow.llm.corpus import materialize_table
from caseflow.llm.pii import tagging
from caseflow.llm.token_counts import TokenLedger, count_tokens
from caseflow.sources.files import require_disjoint_paths


def filter_quality(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    stratum: str = "lang",
    guarantee: quality.RiskGuarantee = quality.RiskGuarantee(),
) -> DataFrame:
    """Calibrate per-stratum thresholds on the labels, then write the ``cutoffs`` and the passing ``documents``."""
    docs = _read(spark, documents, output)
    labels_df = _read(spark, labels, output)
    metrics = quality.compute_labelled_metrics(docs, labels_df, stratum)
    cutoffs = _write(
        quality.calibrate(metrics, labels_df, guarantee=guarantee), f"{output}/cutoffs"
    )
    return _write(
        quality.drop_rejected(docs, cutoffs, stratum=stratum), f"{output}/documents"
    )


def drop_copies(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Deduplicate texts that are identical after collapsing whitespace, keeping the first of each group."""
    return _write(exact_dedup.drop_duplicates(_read(spark, documents, output)), output)


def drop_near_copies(
    spark: SparkSession,
    documents: str,
    output: str,
    similarity: near_dedup.Similarity = near_dedup.Similarity(),
) -> DataFrame:
    """Remove near-duplicates, keeping the first document of each cluster."""
    return _write(
        near_dedup.drop_near_duplicates(_read(spark, documents, output), similarity),
        output,
    )


def cut_repeats(
    spark: SparkSession,
    documents: str,
    output: str,
    window: int = substrings.WINDOW_WORDS,
) -> DataFrame:
    """Remove substrings that already appear in an earlier document."""
    return _write(
        substrings.remove_duplicate_substrings(_read(spark, documents, output), window),
        output,
    )


def mask_personal_data(
    spark: SparkSession, documents: str, output: str, labelled: str | None = None
) -> DataFrame:
    """Replace PII with placeholders. The tagger is trained on ``labelled`` spans if given, otherwise on the corpus."""
    docs = _read(spark, documents, output)
    tagger = (
        tagging.train_on_labels(_read(spark, labelled, output))
        if labelled
        else tagging.train_on_corpus(docs)
    )
    return _write(tagging.redact(docs, tagger), output)


def format_chats(spark: SparkSession, chats: str, output: str) -> DataFrame:
    """Write JSON chat records as training text to ``formatted``, and those with an unknown layout to ``unmapped``."""
    turns = materialize_table(to_turns(_read(spark, chats, output)), "turns")
    _write(
        turns.where(F.col("layout").isNull()).drop("layout", "turns"),
        f"{output}/unmapped",
    )
    return _write(chat.format_chats(turns), f"{output}/formatted")


def segment(
    spark: SparkSession,
    documents: str,
    model: str,
    output: str,
    n_best: int = segmentation.N_BEST,
) -> DataFrame:
    """Write the n-best SentencePiece segmentations of each text."""
    return _write(
        segmentation.encode(_read(spark, documents, output), model, n_best), output
    )


def pack(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    output: str,
    tokens: int = packing.SEQUENCE_TOKENS,
) -> DataFrame:
    """Write the texts as packed sequences of at most ``tokens`` token ids."""
    chunks = packing.chunk_documents(
        _read(spark, documents, output), tokenizer, end_id, tokens
    )
    return _write(
        packing.assemble_sequences(packing.place_pieces(chunks, tokens)), output
    )


def write_records(
    spark: SparkSession, documents: str, tokenizer: str, end_id: int, output: str
) -> dict:
    """Write the texts as binary records of token ids, with an index."""
    return records.write_records(
        _read(spark, documents, output), output, tokenizer, end_id
    )


def update_token_totals(
    spark: SparkSession,
    ledger: str,
    batch_id: str,
    tokenizer: str,
    documents: str | None = None,
    deleted: str | None = None,
) -> DataFrame:
    """Upsert token counts for ``documents`` into the ledger, remove the ``deleted`` ids, and return the totals."""
    counts = (
        count_tokens(_read(spark, documents, ledger), [tokenizer])
        if documents
        else None
    )
    token_ledger = TokenLedger(spark, ledger)
    token_ledger.commit(
        batch_id, counts, _read(spark, deleted, ledger) if deleted else None
    )
    return token_ledger.totals()


def _read(spark: SparkSession, path: str, output: str) -> DataFrame:
    require_disjoint_paths(spark, path, output)
    return spark.read.parquet(path)


def _write(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
