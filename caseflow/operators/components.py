"""Connected components of a graph given as edges ``(src, dst)``.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each node is merged into the node with the smallest hash in its neighborhood. This shrinks
any graph by a constant factor, so even a single long chain takes only O(log n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.kernels import merge_edges
from caseflow.operators.skew import can_broadcast, join_lookup
from caseflow.operators.sparse_joins import join_sparse
from caseflow.schema import build_schema
from caseflow.scratch import materialize, new_scratch_path
from caseflow.sources.tables import save

# At or below this edge count, finishing in a single task is faster than contracting further.
SINGLE_TASK_MAX_EDGES_KEY = "spark.caseflow.edgesForOneTask"
DEFAULT_SINGLE_TASK_MAX_EDGES = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` that has an edge to the representative node of its ``component``.

    ``edges`` is read more than once.
    """
    single_task_max_edges = int(
        edges.sparkSession.conf.get(
            SINGLE_TASK_MAX_EDGES_KEY, str(DEFAULT_SINGLE_TASK_MAX_EDGES)
        )
    )
    leader_maps = []
    while edges.count() > single_task_max_edges:
        leader_maps.append(materialize(_select_leaders(edges, seed=len(leader_maps))))
        edges = _materialize(_contract_edges(edges, leader_maps[-1]))
    node_type = edges.schema["src"].dataType
    labels = materialize(
        edges.repartition(1).mapInArrow(
            merge_edges, build_schema(node=node_type, component=node_type)
        )
    )
    for leaders in reversed(leader_maps):
        joined = join_lookup(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"]
        )
        labels = _materialize(
            joined.select("node", F.coalesce("component", "leader").alias("component"))
        )
    return labels


def assign_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add component aggregates to the materialized ``nodes`` (``node``, ``weight`` and any other columns).

    Adds ``group_first`` (lowest node), ``group_nodes`` (node count) and ``group_weight`` (total weight).
    An isolated node forms its own component and bypasses the aggregation.
    """
    node, weight = F.col("node"), F.col("weight")
    labeled = join_sparse(nodes, connected_components(edges), ["node"])
    members = materialize(labeled.where(F.col("component").isNotNull()))
    groups = members.groupBy("component").agg(
        F.min(node).alias("group_first"),
        F.count("*").alias("group_nodes"),
        F.sum(weight).alias("group_weight"),
    )
    isolated = labeled.where(F.col("component").isNull()).withColumns(
        {"group_first": node, "group_nodes": F.lit(1), "group_weight": weight}
    )
    return (
        join_lookup(members, materialize(groups), ["component"], "inner")
        .unionByName(isolated)
        .drop("component")
    )


def _materialize(df: DataFrame) -> DataFrame:
    """Write to scratch storage to reset Spark's size estimate.

    A checkpoint would preserve the join's size estimate, whose digit count then triples with every iteration.
    """
    return save(df, new_scratch_path(df.sparkSession, "components"))


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def priority(name: str):
        return F.struct(
            F.xxhash64(F.lit(seed), name).alias("hash"), F.col(name).alias("leader")
        )

    candidates = edges.select(
        F.explode(F.array("src", "dst")).alias("node"),
        F.least(priority("src"), priority("dst")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    use_broadcast = can_broadcast(leaders)
    for endpoint in ("src", "dst"):
        joined = join_lookup(
            edges,
            leaders.withColumnRenamed("node", endpoint),
            [endpoint],
            "inner",
            small=use_broadcast,
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    ordered = edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return ordered.where(F.col("src") != F.col("dst")).distinct()
