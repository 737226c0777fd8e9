"""Substring deduplication: remove passages that already appear in an earlier document.

Each fixed-length word window gets two Rabin-Karp hashes. One selects the shuffle bucket, and the other
identifies the window within that bucket. Larger corpora use more buckets rather than larger ones, so the
false positive rate per window stays near 1e-13 at any corpus size.

Duplicates within a batch are resolved before the shuffle, and each bucket's task emits duplicates as they
arrive instead of retaining them. Even a passage shared by a third of all documents therefore causes no task skew.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.arrays import run_offsets, to_lists
from caseflow.llm.corpus import materialize_table, select_texts, sanitized_text
from caseflow.llm.tasks import (
    Batches,
    coalesce_batches,
    group_batches_by_key,
    map_partitions,
    text_batches,
    make_text_udf,
)
from caseflow.llm.words import OTHER_BASE, Words
from caseflow.operators.sparse_joins import join_sparse
from caseflow.session import SHUFFLE_PARTITIONS_SETTING

WINDOW_WORDS = 50
# Bytes of input text per bucket. A task needs about twelve times this much memory.
BUCKET_BYTES = 8 * 1024**2

_BLOCK_SCHEMA = "bucket int, repeated boolean, hashes array<long>, doc_ids array<long>, starts array<int>"


class _Windows(NamedTuple):
    hashes: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray

    def take(self, mask: np.ndarray) -> "_Windows":
        return _Windows(*(column[mask] for column in self))

    def find_repeats(self) -> np.ndarray:
        """Return a mask of the windows whose hash also occurs in a document with a smaller id."""
        order = np.argsort(self.hashes)
        offsets = run_offsets(self.hashes[order])
        doc_ids = self.doc_ids[order]
        is_duplicate = np.zeros(len(order), bool)
        is_duplicate[
            order[
                doc_ids
                > np.repeat(
                    np.minimum.reduceat(doc_ids, offsets[:-1]), np.diff(offsets)
                )
            ]
        ] = True
        return is_duplicate


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return all rows with duplicate passages removed from ``text``, along with the removed ``intervals``.

    Whitespace is preserved, except directly after a removed word. Texts with fewer than ``window`` words are
    unchanged. See ``find_removal_intervals`` for the matching rule and the handling of null and duplicate ids.
    """
    intervals = materialize_table(
        find_removal_intervals(docs, window, bucket_bytes), "removal-intervals"
    )
    remove_udf = make_text_udf(docs.sparkSession, _remove_intervals_batch, "string")
    keyed_docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    row = F.col("row").withField("intervals", F.col("intervals"))
    joined = (
        join_sparse(keyed_docs, intervals, ["doc_id"])
        .select(row.alias("row"))
        .select("row.*")
    )
    return joined.withColumns(
        {
            "text": remove_udf(sanitized_text(), "intervals"),
            "intervals": F.coalesce("intervals", F.array()),
        }
    )


def find_removal_intervals(
    docs: DataFrame, window: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the maximal word ``intervals`` to remove, as ``[start, stop)``, for each affected ``doc_id``.

    A word is removed if it falls in a window that also occurs in a document with a smaller id. Rows with null
    ids are ignored. Rows that share an id are treated as one document: they are not deduplicated against each
    other, and all get the same intervals.
    """
    texts = select_texts(docs).where(F.col("doc_id").isNotNull())
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(1, math.ceil(text_bytes / bucket_bytes))
    n_partitions = min(
        n_buckets, int(docs.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    )
    blocks = map_partitions(
        texts,
        partial(_bucket_windows, window=window, n_buckets=n_buckets),
        _BLOCK_SCHEMA,
    )
    duplicates = map_partitions(
        blocks.repartitionById(
            n_partitions, F.col("bucket") % n_partitions
        ).sortWithinPartitions("bucket"),
        partial(_find_duplicates_in_buckets, held_bytes=4 * bucket_bytes),
        "doc_id long, start int",
    )
    starts = duplicates.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("start")).alias("starts")
    )
    return starts.select(
        "doc_id", _merge_windows(F.col("starts"), window).alias("intervals")
    )


def _merge_windows(starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows. ``starts`` must be sorted in ascending order."""
    first_starts = F.filter(
        starts,
        lambda start, i: F.coalesce(start - F.get(starts, i - 1) > window, F.lit(True)),
    )
    last_starts = F.filter(
        starts,
        lambda start, i: F.coalesce(F.get(starts, i + 1) - start > window, F.lit(True)),
    )
    return F.zip_with(
        first_starts,
        last_starts,
        lambda first, last: F.struct(
            first.alias("start"), (last + window).alias("stop")
        ),
    )


def _bucket_windows(batches: Batches, window: int, n_buckets: int) -> Batches:
    """Group each batch's windows into one block per bucket, which is far more compact than one row per window."""
    for batch in text_batches(batches):
        words = Words.of(batch["text"])
        text_indices, starts = words.windows(window)
        positions = (starts - words.borders[text_indices]).astype(np.int32)
        windows = _Windows(
            words.hash_runs(starts, window),
            batch["doc_id"].to_numpy()[text_indices],
            positions,
        )
        is_duplicate = windows.find_repeats()
        buckets = words.hash_runs(starts[~is_duplicate], window, OTHER_BASE) % n_buckets
        yield _build_blocks(windows.take(~is_duplicate), buckets, repeated=False)
        # Known duplicates are only passed through, so they are bucketed by doc_id and need no hash.
        duplicates = windows.take(is_duplicate)
        yield _build_blocks(
            duplicates._replace(hashes=0 * duplicates.hashes),
            duplicates.doc_ids % n_buckets,
            repeated=True,
        )


def _build_blocks(
    windows: _Windows, buckets: np.ndarray, repeated: bool
) -> pa.RecordBatch:
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(buckets[order])
    key_cols = {
        "bucket": buckets[order[offsets[:-1]]].astype(np.int32),
        "repeated": np.full(len(offsets) - 1, repeated),
    }
    return pa.record_batch(
        key_cols
        | {
            name: to_lists(column[order], offsets)
            for name, column in windows._asdict().items()
        }
    )


def _find_duplicates_in_buckets(batches: Batches, held_bytes: int) -> Batches:
    for bucket_batches in group_batches_by_key(batches, "bucket"):
        yield from _find_duplicates_in_bucket(bucket_batches, held_bytes)


def _find_duplicates_in_bucket(batches: Batches, held_bytes: int) -> Batches:
    def flatten_blocks(blocks: pa.Table) -> _Windows:
        return _Windows(
            *(pc.list_flatten(blocks[name]).to_numpy() for name in _Windows._fields)
        )

    first_occurrences = None
    for blocks in coalesce_batches(batches, held_bytes):
        yield _window_positions(flatten_blocks(blocks.filter(blocks["repeated"])))
        windows = flatten_blocks(blocks.filter(pc.invert(blocks["repeated"])))
        if first_occurrences is not None:
            windows = _Windows(*map(np.concatenate, zip(first_occurrences, windows)))
        is_duplicate = windows.find_repeats()
        yield _window_positions(windows.take(is_duplicate))
        first_occurrences = windows.take(~is_duplicate)


def _window_positions(windows: _Windows) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": windows.doc_ids, "start": windows.starts})


def _remove_intervals_batch(texts: pa.Array, intervals: pa.Array) -> pa.Array:
    has_intervals = intervals.is_valid()
    contents = texts.filter(has_intervals).cast(pa.binary()).to_pylist()
    deduped_texts = list(
        map(_remove_intervals, contents, intervals.filter(has_intervals).to_pylist())
    )
    return pc.replace_with_mask(
        texts, has_intervals, pa.array(deduped_texts, texts.type)
    )


def _remove_intervals(content: bytes, intervals: list[dict]) -> bytes:
    byte_values = np.frombuffer(b" " + content, np.uint8)
    is_space = (byte_values == ord(" ")) | (
        (byte_values >= ord("\t")) & (byte_values <= ord("\r"))
    )
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(content))
    offsets = word_starts.take(
        [span[key] for span in intervals for key in ("start", "stop")], mode="clip"
    ).tolist()
    return b"".join(
        content[start:stop]
        for start, stop in zip([0, *offsets[1::2]], [*offsets[::2], len(content)])
    )
