"""Connected components by iterative graph contraction.

Each iteration merges every node into the node with the lowest hash within two hops. This shrinks
paths by a constant factor and collapses stars entirely, so the iteration count is logarithmic in the
graph's size (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local
Contractions", 2018).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize


def cluster_members(
    members: DataFrame, traits: DataFrame, *aggregates: Column
) -> DataFrame:
    """Cluster members that are transitively connected by shared traits.

    `members` has one row per `member`; `traits` has the non-null pairs of `member` and `trait`.
    Returns each `member` with the `aggregates` computed over the member rows of its cluster.
    """
    # Link members sharing a trait to one anchor rather than pairwise, so n members produce n - 1 edges.
    anchors = traits.groupBy("trait").agg(F.min("member").alias("anchor"))
    roots = find_connected_components(
        lookup_join(traits, anchors, "trait"), "member", "anchor"
    )
    members_with_root = with_root(members, roots, "member")
    clusters = members_with_root.groupBy("root").agg(*aggregates)
    return lookup_join(
        members_with_root.select("member", "root"), clusters, "root"
    ).drop("root")


def find_connected_components(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return (node, root) for every node with an edge to another node. Connected nodes share a root."""
    return materialize(_find_roots(_build_edges(edges, src_column, dst_column)))


def with_root(df: DataFrame, roots: DataFrame, node_column: str) -> DataFrame:
    """Add the `root` of each row's node. An isolated node is its own root."""
    return lookup_join(df, roots.toDF(node_column, "root"), node_column).withColumn(
        "root", F.coalesce("root", node_column)
    )


def _build_edges(pairs: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    endpoints = F.least(src_column, dst_column).alias("low"), F.greatest(
        src_column, dst_column
    ).alias("high")
    return materialize(
        pairs.filter(F.col(src_column) != F.col(dst_column))
        .select(*endpoints)
        .distinct()
    )


def _find_roots(edges: DataFrame, depth: int = 0) -> DataFrame:
    if edges.isEmpty():
        return edges.toDF("node", "root").limit(0)
    leaders = materialize(_elect_leaders(edges, seed=depth))
    relabelled_edges = edges
    for endpoint in ("low", "high"):
        relabelled_edges = lookup_join(
            relabelled_edges, leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint
        )
    roots = _find_roots(
        _build_edges(relabelled_edges, "low_leader", "high_leader"), depth + 1
    )
    return with_root(leaders, roots, "leader").select("node", "root")


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    directed_edges = edges.toDF("node", "neighbour").unionByName(
        edges.toDF("neighbour", "node")
    )

    def build_priority(node_column: str) -> Column:
        return F.struct(
            F.xxhash64(node_column, F.lit(seed)).alias("hash"),
            F.col(node_column).alias("leader"),
        )

    one_hop_min = directed_edges.groupBy("neighbour").agg(
        F.min(F.least(build_priority("node"), build_priority("neighbour"))).alias(
            "ticket"
        )
    )
    two_hop_min = (
        lookup_join(directed_edges, one_hop_min, "neighbour")
        .groupBy("node")
        .agg(F.min("ticket").alias("best"))
    )
    return two_hop_min.select("node", "best.leader")
