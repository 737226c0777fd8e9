"""Two-pass exact deduplication that shuffles only duplicate candidates.

The first pass builds two Bloom filters over the text hashes: one of bits set at least once, and a collision
filter of bits set more than once. Tasks build partial filters independently, and Spark merges them by range.
Every duplicated text matches the collision filter, with a false positive rate of about 0.5% for unique texts.
The second pass groups only these candidates by their full SHA-256 and passes all other rows through.

Only the collision filter is broadcast, folded to at most ``filter_words`` words. Exceeding that capacity
raises the false positive rate but does not change the result.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.numbers import integer_divide
from caseflow.llm.arrays import run_offsets, to_lists
from caseflow.llm.corpus import collapse_whitespace, materialize_table, sanitized_text
from caseflow.llm.tasks import Batches, coalesce_batches, map_partitions
from caseflow.operators.skew import join_lookup
from caseflow.operators.sparse_joins import Split

# Maximum size of the broadcast filter, in 64-bit words (256 MB).
FILTER_WORDS = 2**25

_ROWS_PER_WORD = 4
_BITS_PER_TEXT = 6
_WORDS_PER_PAGE = 64
_WORDS_PER_RANGE = 2**20
_MERGED_BYTES = 16 * 1024**2
_PARTIAL_FILTER_COLUMNS = ("word", "seen", "again")


def mark_duplicates(docs: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are duplicates if they are identical after collapsing ASCII whitespace. Exactly one row is kept per
    duplicate group: the one with the smallest id, with nulls ordered last. Fully identical rows each count toward
    ``group_size``, and only one of them is kept.
    """
    doc_id = F.col("doc_id").cast("long")
    sort_key = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.monotonically_increasing_id(),
    )
    digests = materialize_table(
        docs.select(sort_key.alias("place"), _text_digest().alias("digest")),
        "text-digests",
    )
    candidates, unique_rows = split_duplicate_candidates(
        digests, digests.count(), filter_words
    )
    groups = candidates.groupBy("digest").agg(
        F.min("place").alias("first"), F.count("*").alias("group_size")
    )
    grouped = join_lookup(
        candidates, materialize_table(groups, "copy-groups"), ["digest"], "inner"
    )
    singletons = unique_rows.withColumns(
        {"first": F.col("place"), "group_size": F.lit(1).cast("long")}
    )
    return grouped.unionByName(singletons).select(
        F.col("place.doc_id").alias("doc_id"),
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("place") == F.col("first")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """Return the rows kept by ``mark_duplicates``, unchanged. Each task shuffles at most one row per duplicate group."""
    hashed = docs.select(F.struct("*").alias("row"), _text_digest().alias("digest"))
    candidates, unique_rows = split_duplicate_candidates(
        hashed, docs.count(), filter_words
    )
    first_row = F.min_by(
        "row", F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"))
    )
    return (
        candidates.groupBy("digest")
        .agg(first_row.alias("row"))
        .unionByName(unique_rows)
        .select("row.*")
    )


def split_duplicate_candidates(
    df: DataFrame, n_rows: int, filter_words: int = FILTER_WORDS
) -> Split:
    """Split ``df``, without shuffling it, into rows whose ``digest`` may be duplicated and rows known to be unique."""
    n_pages = n_rows // (_ROWS_PER_WORD * _WORDS_PER_PAGE) + 1
    n_words = n_pages * _WORDS_PER_PAGE
    n_folded_pages = max(1, min(n_pages, filter_words // _WORDS_PER_PAGE))
    hashed = df.withColumns(
        {"_place": F.xxhash64("digest"), "_choice": F.xxhash64(F.lit(1), "digest")}
    )
    word_index = F.pmod("_place", F.lit(n_words))
    mask = F.expr(
        " | ".join(
            f"(1L << int((_choice >>> {6 * i}) & 63))" for i in range(_BITS_PER_TEXT)
        )
    )
    pages = _build_collision_pages(
        hashed.select(word_index.alias("word"), mask.alias("seen")), n_words
    )
    merged_words = F.array(
        *(F.bit_or(F.col("again")[i]) for i in range(_WORDS_PER_PAGE))
    )
    folded_pages = pages.groupBy((F.col("page") % n_folded_pages).alias("_page")).agg(
        merged_words.alias("_again")
    )
    broadcast_filter = F.broadcast(materialize_table(folded_pages, "repeat-filter"))
    collisions = F.get("_again", (word_index % _WORDS_PER_PAGE).cast("int"))
    is_candidate = (
        integer_divide(word_index, _WORDS_PER_PAGE) % n_folded_pages == F.col("_page")
    ) & (collisions.bitwiseAND(mask) == mask)
    return Split(
        *(
            hashed.join(broadcast_filter, is_candidate, how).select(*df.columns)
            for how in ("semi", "anti")
        )
    )


def _text_digest() -> Column:
    return F.sha2(collapse_whitespace(sanitized_text()), 256)


def _build_collision_pages(masks: DataFrame, n_words: int) -> DataFrame:
    partial_filters = map_partitions(
        masks,
        _build_partial_filters,
        "range int, word array<long>, seen array<long>, again array<long>",
    )
    n_ranges = math.ceil(n_words / _WORDS_PER_RANGE)
    return map_partitions(
        partial_filters.repartitionById(n_ranges, "range"),
        _merge_range,
        "page long, again array<long>",
    )


def _merge_filter_words(
    words: np.ndarray, seen: np.ndarray, collisions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge entries with the same word index. Bits seen in more than one entry are recorded as collisions."""
    order = np.argsort(words)
    words = words[order]
    seen = seen[order]
    collisions = collisions[order]
    while True:
        offsets = run_offsets(words)
        if len(offsets) > len(words):
            return words, seen, collisions
        # Pairwise reduction: halve every run by merging each odd-indexed entry into its predecessor.
        is_odd = (
            np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
        ) % 2 == 1
        odd_indices = np.flatnonzero(is_odd)
        collisions[odd_indices - 1] |= collisions[odd_indices] | (
            seen[odd_indices - 1] & seen[odd_indices]
        )
        seen[odd_indices - 1] |= seen[odd_indices]
        words = words[~is_odd]
        seen = seen[~is_odd]
        collisions = collisions[~is_odd]


def _build_partial_filters(batches: Batches) -> Batches:
    for batch in coalesce_batches(batches, _MERGED_BYTES):
        partial_filter = _merge_filter_words(
            batch["word"].to_numpy(),
            batch["seen"].to_numpy(),
            np.zeros(len(batch), np.int64),
        )
        range_ids = (partial_filter[0] // _WORDS_PER_RANGE).astype(np.int32)
        offsets = run_offsets(range_ids)
        list_columns = [to_lists(column, offsets) for column in partial_filter]
        yield pa.record_batch(
            [range_ids[offsets[:-1]], *list_columns],
            ["range", *_PARTIAL_FILTER_COLUMNS],
        )


def _merge_range(batches: Batches) -> Batches:
    merged = (np.zeros(0, np.int64),) * len(_PARTIAL_FILTER_COLUMNS)
    for batch in coalesce_batches(batches, _MERGED_BYTES):
        incoming = (
            pc.list_flatten(batch[name]).to_numpy() for name in _PARTIAL_FILTER_COLUMNS
        )
        merged = _merge_filter_words(*map(np.concatenate, zip(merged, incoming)))
    words, _, collisions = merged
    pages, row_indices = np.unique(words // _WORDS_PER_PAGE, return_inverse=True)
    dense = np.zeros((len(pages), _WORDS_PER_PAGE), np.int64)
    dense[row_indices, words % _WORDS_PER_PAGE] = collisions
    offsets = np.arange(len(pages) + 1) * _WORDS_PER_PAGE
    yield pa.record_batch({"page": pages, "again": to_lists(dense.ravel(), offsets)})
