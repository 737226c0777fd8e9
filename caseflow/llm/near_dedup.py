"""Near-deduplication using bottom-k MinHash sketches, with every match verified on the full shingle sets.

1. Hash all shingles with one hash function, and use each document's ``sketch_size`` smallest hashes as its sketch.
   Among documents with identical shingle sets, only the first proceeds to the next steps.
2. Build an inverted index with prefix filtering. Similar documents must share a minimum number of sketch values,
   so each document's most frequent values can be skipped. This keeps boilerplate from creating long posting lists.
3. Within each posting list, estimate each pair's similarity from the sketch of its union. Pairs that may reach
   the threshold are merged into candidate clusters.
4. Within each cluster, verify matches using the exact Jaccard similarity.

Pages generated from the same template can be too alike for sketches to distinguish, yet still fall below the
threshold. In such groups, counting the shingles exclusive to each rules out matches without pairwise comparisons.

No match is based on an estimate alone. A pair exactly at the threshold is missed with probability at most
``miss_chance``.
"""

from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm import binomial
from caseflow.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    row_and_element_indices,
    run_offsets,
    to_lists,
)
from caseflow.llm.corpus import materialize_table, select_texts
from caseflow.llm.linking import link_groups
from caseflow.llm.tasks import map_texts
from caseflow.llm.words import Words
from caseflow.operators.components import connected_components
from caseflow.operators.skew import join_lookup
from caseflow.operators.sparse_joins import (
    join_sparse,
    prefilter_by_keys,
    split_by_keys,
)

# Approximate limits on the document count and text size of one comparison block.
BLOCK_DOCUMENTS = 512
BLOCK_BYTES = 2 * 1024**2

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, sketch array<long>, must_share int"
)
_COLUMNS_PER_PRODUCT = 4096
# Near-duplicates share most of their posting lists, so a few lists almost always find all the matches.
_EARLY_LISTS = 3


@dataclass(frozen=True)
class Similarity:
    """Two documents are similar if their shingle sets have a Jaccard similarity of at least ``percent``."""

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent < 100:
            raise ValueError(
                "The similarity must lie strictly between 0 and 100 percent."
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text shorter than a shingle forms a single shingle."""
        words = Words.of(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        row_indices, positions = row_and_element_indices(counts)
        hashes = words.hash_runs(
            words.borders[row_indices] + positions, widths[row_indices]
        )
        sorted_hashes = (
            np.sort(hashes[start:stop])
            for start, stop in pairwise(lengths_to_offsets(counts).tolist())
        )
        return [
            doc_hashes[run_offsets(doc_hashes)[:-1]] for doc_hashes in sorted_hashes
        ]

    def sketch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Compute each text's sketch and the minimum number of values it must share with a similar text's sketch."""
        sets = self.shingle_sets(batch["text"])
        sizes = np.array([len(hashes) for hashes in sets], np.int64)
        sketch_sizes = np.minimum(sizes, self.sketch_size)
        # If even the largest similar set fits in a sketch, the overlap bound is exact rather than probabilistic.
        is_exact = 100 * sizes <= self.percent * self.sketch_size
        min_overlap = np.where(
            is_exact,
            (self.percent * sizes + 99) // 100,
            self._least_shared[sketch_sizes],
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "sketch": to_lists(
                    np.concatenate([hashes[: self.sketch_size] for hashes in sets]),
                    lengths_to_offsets(sketch_sizes),
                ),
                "must_share": min_overlap.astype(np.int32),
            }
        )

    def whole_sets(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Replace the ``text`` column with a ``shingles`` column holding each text's full shingle set."""
        sets = self.shingle_sets(batch["text"])
        shingles = to_lists(
            np.concatenate(sets), lengths_to_offsets([len(hashes) for hashes in sets])
        )
        return batch.drop_columns("text").append_column("shingles", shingles)

    def estimate(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return a boolean matrix of the pairs that may be similar, based on their sketches.

        Both sets are fully known up to the smaller of the two sketches' maximum values. The values up to that limit
        are a random sample of the union, and the fraction present in both sets estimates the Jaccard similarity.
        """
        values, offsets = from_lists(tile["sketch"])
        sketches = [values[start:stop] for start, stop in pairwise(offsets.tolist())]
        sizes = tile["n_shingles"].to_numpy()
        is_complete = sizes <= self.sketch_size
        limits = np.where(is_complete, np.iinfo(np.int64).max, values[offsets[1:] - 1])
        prefix_sizes = np.array(
            [sketch.searchsorted(limits, side="right") for sketch in sketches]
        )
        overlaps = _intersection_sizes(sketches)
        sample_sizes = prefix_sizes + prefix_sizes.T - overlaps
        is_candidate = np.where(
            is_complete & is_complete[:, None],
            100 * overlaps >= self.percent * sample_sizes,
            overlaps >= self._least_shared[sample_sizes],
        )
        passes_size_filter = 100 * sizes >= self.percent * sizes[:, None]
        return is_candidate & passes_size_filter & passes_size_filter.T

    def verify(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return a boolean matrix of the pairs whose exact Jaccard similarity meets the threshold."""
        sets = self.shingle_sets(tile["text"])
        sizes = np.array([len(hashes) for hashes in sets])
        overlaps = _intersection_sizes(sets)
        return (
            100 * overlaps >= self.percent * (sizes + sizes[:, None] - overlaps)
        ) & (overlaps > 0)

    @cached_property
    def _least_shared(self) -> np.ndarray:
        """Binomial lower bounds on the overlap of similar sets, indexed by the size of the sample of their union."""
        sample_sizes = range(2 * self.sketch_size + 1)
        alpha = self.miss_chance / len(sample_sizes)
        min_overlaps = [
            binomial.binomial_cdf(size, size, self.percent / 100).searchsorted(alpha)
            for size in sample_sizes
        ]
        return np.maximum(min_overlaps, 1)


def mark_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Shingles are word n-grams with ASCII letters lowercased. ``component_id`` is the smallest id in a connected
    component of similar documents, and that document is kept. Texts without words never match. Rows with a null
    id never match either, and are kept. Rows that share an id count as one document, with their matches combined.
    """
    texts = select_texts(docs)
    sketches = materialize_table(
        map_texts(texts, similarity.sketch, _SKETCH_SCHEMA), "sketches"
    )
    valid_sketches = sketches.where(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    duplicates = _find_identical_sets(valid_sketches)
    distinct_sketches = split_by_keys(
        valid_sketches, duplicates.select("doc_id", "digest"), both_parts=True
    ).outside

    prune = partial(_prune_candidates, texts=texts, similarity=similarity)
    min_load = F.lit(1 / block_documents)
    postings = _build_inverted_index(distinct_sketches).withColumn("load", min_load)
    indexed_sketches = _materialize_contents(
        postings, valid_sketches.select("doc_id", "n_shingles", "sketch")
    )
    clusters = link_groups(
        postings, indexed_sketches, similarity.estimate, prune
    ).withColumnRenamed("component", "group")

    load = F.greatest(
        min_load, F.least(F.octet_length("text") / BLOCK_BYTES, F.lit(1.0))
    )
    candidates = _materialize_contents(clusters, texts.withColumn("load", load))
    members = materialize_table(
        join_lookup(candidates.drop("text"), clusters, ["doc_id"], "inner"),
        "candidates",
    )
    verified = link_groups(
        members.withColumn("early", F.lit(True)),
        candidates.drop("load"),
        similarity.verify,
        prune,
    )

    edges = verified.toDF("src", "dst").union(duplicates.select("doc_id", "first"))
    marked = join_sparse(
        sketches.select("doc_id", "n_shingles"),
        _assign_component_ids(edges),
        ["doc_id"],
    )
    component_id = F.coalesce("component_id", "doc_id")
    return marked.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(F.col("doc_id"))}
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows kept by ``mark_near_duplicates``, unchanged."""
    duplicate_ids = materialize_table(
        mark_near_duplicates(docs, similarity).where(~F.col("kept")).select("doc_id"),
        "near-copies",
    )
    keyed_docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    return split_by_keys(keyed_docs, duplicate_ids).outside.select("row.*")


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return each ``doc_id`` and ``digest`` whose shingle set duplicates that of an earlier document, ``first``."""
    digests = sketches.select("doc_id", "digest")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_groups = materialize_table(
        groups.where(F.col("first") < F.col("last")).drop("last"), "repeated-sets"
    )
    return materialize_table(
        join_lookup(digests, duplicate_groups, ["digest"], "inner").where(
            F.col("first") < F.col("doc_id")
        ),
        "equal-sets",
    )


def _build_inverted_index(sketches: DataFrame) -> DataFrame:
    """Build (``group``, ``doc_id``) postings for each document's rarest shared hashes, marking the smallest ``early``."""
    hashes = sketches.select("doc_id", "must_share", F.explode("sketch").alias("group"))
    shared_hashes = materialize_table(
        hashes.groupBy("group").count().where(F.col("count") > 1), "shared-values"
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("count"), "group")
    )
    ranked = (
        join_sparse(hashes, shared_hashes, ["group"])
        .where(F.col("count").isNotNull())
        .withColumn("rank", frequency_rank)
    )
    is_early = (
        F.row_number().over(Window.partitionBy("doc_id").orderBy("group"))
        <= _EARLY_LISTS
    )
    postings = ranked.where(F.col("rank") >= F.col("must_share")).select(
        "group", "doc_id", is_early.alias("early")
    )
    return materialize_table(postings, "list-entries")


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop members whose Jaccard upper bound rules out a match with another component in their group.

    Sets from different components intersect only in shingles that occur in multiple components. Their union contains
    all of one set plus the other's component-exclusive shingles, whose count is at least the group's minimum.
    """
    doc_components = materialize_table(
        members.select("doc_id", "component").distinct(), "screened"
    )
    member_texts = join_sparse(texts, doc_components, ["doc_id"]).where(
        F.col("component").isNotNull()
    )
    sets = map_texts(
        member_texts,
        similarity.whole_sets,
        "doc_id long, component long, shingles array<long>",
    )
    sets = materialize_table(
        sets.withColumns(
            {"row": F.monotonically_increasing_id(), "size": F.size("shingles")}
        ),
        "whole-sets",
    )
    doc_shingles = sets.select(
        "doc_id", "component", "row", "size", F.explode("shingles").alias("shingle")
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_common")
    )
    shared_shingles = materialize_table(
        shingle_flags.where("is_common").select("shingle"), "common-shingles"
    )
    shared_counts = (
        join_lookup(doc_shingles, shared_shingles, ["shingle"], "inner")
        .groupBy("doc_id", "row", "size")
        .count()
    )
    with_counts = join_lookup(
        members, materialize_table(shared_counts, "common-counts"), ["doc_id"], "inner"
    )
    min_exclusive = with_counts.groupBy("group").agg(
        F.min(F.col("size") - F.col("count")).alias("fewest_private")
    )
    with_bounds = join_lookup(
        with_counts,
        materialize_table(min_exclusive, "fewest-private"),
        ["group"],
        "inner",
    )
    is_candidate = 100 * F.col("count") >= similarity.percent * (
        F.col("size") + F.col("fewest_private")
    )
    return materialize_table(
        with_bounds.where(is_candidate).select(*members.columns).distinct(),
        "within-reach",
    )


def _materialize_contents(members: DataFrame, contents: DataFrame) -> DataFrame:
    return materialize_table(
        prefilter_by_keys(contents, members.select("doc_id").distinct()), "contents"
    )


def _assign_component_ids(edges: DataFrame) -> DataFrame:
    components = connected_components(edges)
    min_ids = materialize_table(
        components.groupBy("component").agg(F.min("node").alias("component_id")),
        "smallest-ids",
    )
    with_ids = join_lookup(components, min_ids, ["component"], "inner")
    return materialize_table(
        with_ids.select(F.col("node").alias("doc_id"), "component_id"),
        "near-copy-groups",
    )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute intersection sizes for all pairs of different sets, using incidence matrix products over shared values."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    counts = np.diff(run_offsets(values[order]))
    set_indices = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])[
        order[np.repeat(counts > 1, counts)]
    ]
    counts = counts[counts > 1]
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(counts), _COLUMNS_PER_PRODUCT):
        chunk_counts = counts[start : start + _COLUMNS_PER_PRODUCT]
        columns = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        incidence = np.zeros((len(sets), len(chunk_counts)), np.float32)
        incidence[set_indices[: len(columns)], columns] = 1
        set_indices = set_indices[len(columns) :]
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
