"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

A ledger is stored in a folder. Each batch writes its signed entries, one per added or retracted count, and the
updated totals. A numbered file under ``commits`` is written last to commit the batch. An interrupted batch
therefore does not affect the totals, and a replayed batch is detected by its id and skipped.
Periodically, a batch compacts all entries into their net values, so an update reads about one entry per
document instead of the full history. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from caseflow.llm.corpus import materialize_table, sanitized_text
from caseflow.llm.tasks import map_texts
from caseflow.llm.tokenizing import TOKENIZER_BATCH_BYTES, SharedTokenizer
from caseflow.operators.sparse_joins import join_sparse
from caseflow.schema import build_schema
from caseflow.sources import files
from caseflow.sources.tables import from_records, save

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens")
TOTALS_SCHEMA = build_schema(
    **dict.fromkeys(KEYS, StringType()), **dict.fromkeys(MEASURES, LongType())
)
ENTRY_SCHEMA = StructType([*build_schema(doc_id=LongType()), *TOTALS_SCHEMA])
BATCHES_PER_COMPACTION = 50


def count_tokens(docs: DataFrame, tokenizer_paths: Sequence[str]) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, the ``tokenizer`` version and ``n_tokens`` per row and tokenizer."""
    tokenizers = [
        SharedTokenizer.load(docs.sparkSession, path) for path in tokenizer_paths
    ]
    key_cols = (
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
    )
    return map_texts(
        docs.select(*key_cols, sanitized_text().alias("text")),
        partial(_count_batch_tokens, tokenizers=tokenizers),
        "doc_id long, source string, lang string, tokenizer string, n_tokens long",
        TOKENIZER_BATCH_BYTES,
    )


@dataclass(frozen=True)
class TokenLedger:
    """A token count ledger stored in ``folder``, which need not exist yet."""

    spark: SparkSession
    folder: str
    batches_per_fold: int = BATCHES_PER_COMPACTION

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per non-empty (source, lang, tokenizer) group, including null keys."""
        return self._read(list(self._batches().values())[-1:], "totals", TOTALS_SCHEMA)

    def entries(self) -> DataFrame:
        """Return all committed signed entries, netted up to the last compaction. They sum to the totals."""
        return self._read(
            sorted(set(self._batches().values())), "entries", ENTRY_SCHEMA
        )

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Returns True if applied, or False if ``batch_id`` was already committed.

        ``counts``, as returned by ``count_tokens``, is upserted by ``doc_id`` and tokenizer, even if the source or
        language changed. ``deleted`` lists each ``doc_id`` to remove for all tokenizers. Deletes are applied first,
        and unknown ids are ignored. Every row of ``counts`` counts as a document, including empty and duplicate
        ones. Rows with null ids can never be updated or deleted.
        """
        batches = self._batches()
        if batch_id in batches:
            return False
        empty_df = from_records(self.spark, [], ENTRY_SCHEMA)
        upserts = (empty_df if counts is None else counts).withColumn(
            "n_docs", F.lit(1)
        )
        upserts = materialize_table(
            upserts.select(
                *(F.col(field.name).cast(field.dataType) for field in ENTRY_SCHEMA)
            ),
            "token-counts",
        )
        deltas = (
            upserts.union(
                self._taken_back(upserts, empty_df if deleted is None else deleted)
            )
            if batches
            else upserts
        )

        batch_dir = f"batches/{len(batches):08d}-{uuid.uuid4().hex[:12]}"
        previous_totals = self.totals()
        if len(set(batches.values())) >= self.batches_per_fold:
            deltas = _aggregate_entries(self.entries().union(deltas), ["doc_id", *KEYS])
            previous_totals = empty_df.drop("doc_id")
            batches = dict.fromkeys(batches, batch_dir)
        entries = save(deltas, f"{self.folder}/{batch_dir}/entries")
        save(
            _aggregate_entries(previous_totals.union(entries.drop("doc_id")), KEYS),
            f"{self.folder}/{batch_dir}/totals",
        )
        files.write_json(
            self.spark,
            f"{self.folder}/commits/{len(batches):08d}.json",
            {**batches, batch_id: batch_dir},
        )
        return True

    def _taken_back(self, upserts: DataFrame, deleted: DataFrame) -> DataFrame:
        """Return entries that retract the counts of updated or deleted documents. No other entries are shuffled."""
        changes = upserts.select(
            "doc_id", "tokenizer", F.lit(False).alias("deleted")
        ).unionByName(
            deleted.select(F.col("doc_id").cast("long"), F.lit(True).alias("deleted")),
            allowMissingColumns=True,
        )
        changed_docs = changes.groupBy("doc_id").agg(
            F.collect_set("tokenizer").alias("revised"),
            F.bool_or("deleted").alias("deleted"),
        )
        joined = join_sparse(
            self.entries(),
            materialize_table(changed_docs, "touched-documents"),
            ["doc_id"],
        )
        current_counts = _aggregate_entries(
            joined.where(
                F.col("deleted") | F.array_contains("revised", F.col("tokenizer"))
            ),
            ["doc_id", *KEYS],
        )
        return current_counts.withColumns({name: -F.col(name) for name in MEASURES})

    def _batches(self) -> dict[str, str]:
        """Map each committed batch id to the folder with its entries, in order. Truncated commits are ignored."""
        commit_files = sorted(
            files.list_directory(self.spark, f"{self.folder}/commits"), reverse=True
        )
        return next(
            filter(
                None,
                (
                    files.read_json(self.spark, f"{self.folder}/commits/{name}")
                    for name in commit_files
                ),
            ),
            {},
        )

    def _read(self, batch_dirs: list[str], table: str, schema: StructType) -> DataFrame:
        if not batch_dirs:
            return from_records(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{batch_dir}/{table}" for batch_dir in batch_dirs)
        )


def _aggregate_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        entries.groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
        .where(F.col("n_docs") != 0)
    )


def _count_batch_tokens(
    batch: pa.RecordBatch, tokenizers: Sequence[SharedTokenizer]
) -> pa.RecordBatch:
    return pa.concat_batches(
        batch.drop_columns("text")
        .append_column("tokenizer", pa.repeat(tokenizer.version, len(batch)))
        .append_column("n_tokens", pa.array(tokenizer.encoder.count(batch["text"])))
        for tokenizer in tokenizers
    )
