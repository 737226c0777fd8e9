"""Connected components of a similarity graph within groups of any size, without materializing candidate pairs.

Each task compares the documents within a bounded-size tile and emits only a spanning forest. Most groups fit
in one tile. Larger groups are hash-partitioned into blocks, with a few anchor documents replicated to every
block to connect them. This first round links a large cluster of near-duplicates in linear time. Further edges
within a group's largest component (its core) are redundant, so the second round compares only non-core members
against every block. This is also linear as long as there are few of them. Groups with many non-core members
are deferred to a third round, after pruning the members that provably cannot gain an edge.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.corpus import materialize_table
from caseflow.llm.tasks import Batches, group_batches_by_key, map_partitions
from caseflow.operators.components import connected_components
from caseflow.operators.skew import join_lookup

# Takes the rows of a tile and returns a symmetric adjacency matrix of similar pairs.
Comparison = Callable[[pa.RecordBatch], np.ndarray]
# Prunes members given their current ``component``. Must keep any that are similar to a member of another component.
Screen = Callable[[DataFrame], DataFrame]

_NUM_ANCHORS = 8
_NON_CORE_BLOCK_THRESHOLD = 4
_TILES_PER_BATCH = 1024


def link_groups(
    members: DataFrame, contents: DataFrame, compare: Comparison, prune: Screen
) -> DataFrame:
    """Return the ``component`` of each ``doc_id`` that is similar to another member of any of its groups.

    ``members`` has ``group``, ``doc_id``, ``load`` (the fraction of a block that the document fills) and ``early``
    (whether it is included in the first round). ``early`` does not affect the result, but lets a document in many
    overlapping groups be shuffled to only a few. ``contents`` has ``doc_id`` and the columns that ``compare`` reads.
    Both DataFrames are read several times.
    """
    anchors = F.array(
        *(
            F.min_by("doc_id", F.xxhash64(F.lit(seed), "doc_id"))
            for seed in range(_NUM_ANCHORS)
        )
    )
    groups = members.groupBy("group").agg(
        F.ceil(F.sum("load")).alias("n_blocks"),
        F.when(F.bool_or("early"), anchors).alias("anchors"),
        F.bool_and("early").alias("all_early"),
    )
    is_large = F.col("n_blocks") > 1
    pending_groups = groups.where(is_large | ~F.col("all_early")).withColumn(
        "anchors", F.when(is_large, F.col("anchors"))
    )
    pending_groups = materialize_table(pending_groups, "unsettled-groups")
    block_members = join_lookup(
        members, pending_groups.select("group", "n_blocks"), ["group"]
    )
    block_members = materialize_table(
        block_members.withColumn("block", _assigned_block("n_blocks")), "block-members"
    )
    replicated_anchors = pending_groups.withColumn(
        "doc_id", F.explode(F.array_distinct("anchors"))
    ).withColumn("block", _explode_blocks("n_blocks"))
    assignments = _assign_to_tiles(
        block_members.where("early"),
        replicated_anchors,
        tile=["group", "block"],
        node="doc_id",
    )
    edges = _spanning_edges(assignments, contents, compare)
    components = _find_components(edges)

    unresolved = _filter_multi_component_groups(
        _with_components(block_members.where(F.col("n_blocks").isNotNull()), components)
    )
    if unresolved is None:
        return components
    is_fragmented = F.col("n_stray_blocks") > _NON_CORE_BLOCK_THRESHOLD
    edges = edges.union(
        _find_non_core_edges(unresolved.where(~is_fragmented), contents, compare)
    )
    components = _find_components(edges)

    fragmented = unresolved.where(is_fragmented)
    unresolved = (
        None
        if fragmented.isEmpty()
        else _filter_multi_component_groups(
            prune(_with_components(fragmented, components))
        )
    )
    return (
        components
        if unresolved is None
        else _find_components(
            edges.union(_find_non_core_edges(unresolved, contents, compare))
        )
    )


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add each member's ``component``, defaulting to its own id if it has no edges yet."""
    joined = join_lookup(
        members.select("group", "doc_id", "load"), components, ["doc_id"]
    )
    return materialize_table(
        joined.withColumn("component", F.coalesce("component", "doc_id")),
        "waiting-members",
    )


def _filter_multi_component_groups(members: DataFrame) -> DataFrame | None:
    """Return members of multi-component groups, with the largest component as ``core``, or None if there are none."""
    component_loads = members.groupBy("group", "component").agg(
        F.sum("load").alias("load")
    )
    groups = component_loads.groupBy("group").agg(
        F.max_by("component", F.struct("load", "component")).alias("core"),
        F.ceil(F.sum("load")).alias("n_blocks"),
        F.ceil(F.sum("load") - F.max("load")).alias("n_stray_blocks"),
    )
    groups = materialize_table(
        groups.where(F.col("n_stray_blocks") > 0), "split-groups"
    )
    if groups.isEmpty():
        return None
    members = join_lookup(members, groups, ["group"], "inner")
    return materialize_table(
        members.withColumn("block", _assigned_block("n_blocks")), "split-members"
    )


def _find_non_core_edges(
    members: DataFrame, contents: DataFrame, compare: Comparison
) -> DataFrame:
    """Find edges by comparing non-core members against every block of their group."""
    non_core = members.where(F.col("component") != F.col("core")).withColumn(
        "stray_block", _assigned_block("n_stray_blocks")
    )
    replicated = non_core.withColumn("visited", _explode_blocks("n_blocks")).where(
        F.col("visited") != F.col("block")
    )
    assignments = _assign_to_tiles(
        replicated.withColumn("block", F.col("visited")),
        members.withColumn("stray_block", _explode_blocks("n_stray_blocks")),
        tile=["group", "block", "stray_block"],
        node="component",
    )
    return _spanning_edges(assignments, contents, compare)


def _assigned_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("group", "doc_id"), F.col(n_blocks_col))


def _explode_blocks(n_blocks_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n_blocks_col) - 1))


def _assign_to_tiles(
    left: DataFrame, right: DataFrame, tile: list[str], node: str
) -> DataFrame:
    columns = (F.xxhash64(*tile).alias("tile"), "doc_id", F.col(node).alias("node"))
    return left.select(*columns).union(right.select(*columns))


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).withColumnRenamed("node", "doc_id")


def _spanning_edges(
    seats: DataFrame, contents: DataFrame, compare: Comparison
) -> DataFrame:
    tiles = (
        join_lookup(seats, contents, ["doc_id"], "inner")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
    return materialize_table(
        map_partitions(
            tiles, partial(_link_tiles, compare=compare), "src long, dst long"
        ).distinct(),
        "links",
    )


def _link_tiles(batches: Batches, compare: Comparison) -> Batches:
    def iter_spanning_forests() -> Iterator[np.ndarray]:
        for tile in map(pa.concat_batches, group_batches_by_key(batches, "tile")):
            nodes = tile["node"].to_numpy()
            yield np.stack([nodes[_min_reachable_nodes(compare(tile))], nodes])

    forests = iter_spanning_forests()
    while chunk := list(islice(forests, _TILES_PER_BATCH)):
        roots, nodes = np.concatenate(chunk, axis=1)
        yield pa.record_batch(
            {"src": roots[roots != nodes], "dst": nodes[roots != nodes]}
        )


def _min_reachable_nodes(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
