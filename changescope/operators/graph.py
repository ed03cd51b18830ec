"""Graph algorithms whose iteration count grows only logarithmically with path length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.operators.skew import salted_join
from changescope.sources.scratch import checkpoint

# Number of salt buckets used to distribute the neighbours of a high-degree node across tasks.
_HUB_SALT_BUCKETS = 1024
# Up to this many edges, shuffle file and task overhead far exceeds the cost of the iteration itself.
MAX_UNSHUFFLED_EDGES = 100_000


def _with_smallest_neighbour(
    edges: DataFrame, is_small_graph: bool = False
) -> DataFrame:
    """Add the node's ``smallest`` neighbour to each ``(node, neighbour)`` edge. Large graphs are salted to avoid skew."""
    if is_small_graph:
        return edges.selectExpr(
            "node", "neighbour", "min(neighbour) OVER (PARTITION BY node) AS smallest"
        )
    salted_edges = edges.selectExpr(
        "node", "neighbour", f"pmod(hash(neighbour), {_HUB_SALT_BUCKETS}) AS shard"
    )
    min_neighbours = (
        salted_edges.groupBy("node", "shard")
        .agg(F.expr("min(neighbour) AS smallest"))
        .selectExpr(
            "node", "shard", "min(smallest) OVER (PARTITION BY node) AS smallest"
        )
    )
    return salted_edges.join(min_neighbours, ["node", "shard"])


def _large_star(edges: DataFrame, is_small_graph: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    return (
        _with_smallest_neighbour(bidirectional_edges, is_small_graph)
        .filter("neighbour > node")
        .selectExpr("neighbour AS node", "least(node, smallest) AS neighbour")
    )


def _small_star(edges: DataFrame, is_small_graph: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        _with_smallest_neighbour(edges, is_small_graph)
        .selectExpr(
            "if(neighbour = smallest, node, neighbour) AS node", "smallest AS neighbour"
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either points to exactly one star centre or is a centre itself."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, points)"
    )
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS is_tangled")
    )
    return node_flags.filter("is_tangled").isEmpty()


def connected_components(
    edges: DataFrame, max_unshuffled: int = MAX_UNSHUFFLED_EDGES
) -> DataFrame:
    """Label each ``node`` in a two-column undirected edge list with its ``component``, the smallest reachable node.

    The smallest node of each component is omitted from the output. Uses the alternating star contraction of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), which never increases the edge count. Graphs with
    at most ``max_unshuffled`` edges therefore run every iteration in one partition and write no shuffle files.
    """
    edges = edges.toDF("a", "b").filter("a != b")
    edges = checkpoint(
        edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS neighbour"
        ).distinct()
    )
    is_small_graph = edges.count() <= max_unshuffled
    while not _is_star_forest(edges := edges.coalesce(1) if is_small_graph else edges):
        edges = checkpoint(
            _small_star(_large_star(edges, is_small_graph), is_small_graph)
        )
    return edges.toDF("node", "component")


def group_linked_members(memberships: DataFrame, member: str, link: str) -> DataFrame:
    """Group members that share a link, directly or transitively.

    Returns one row per ``member`` with its ``group`` (the smallest member) and the group's distinct ``members``
    and ``links`` counts. Members of a link are connected only to its smallest member rather than pairwise.
    """
    pairs = checkpoint(
        memberships.select(link, member).toDF("node", "neighbour").dropna().distinct()
    )
    member_edges = checkpoint(
        _with_smallest_neighbour(pairs).selectExpr("neighbour AS node", "smallest")
    )
    # Attribute each link to its smallest member so that it is counted once.
    members = checkpoint(
        member_edges.groupBy("node")
        .agg(F.expr("count_if(node = smallest) AS own_links"))
        .join(connected_components(member_edges), "node", "left")
        .selectExpr("node", "own_links", "coalesce(component, node) AS `group`")
    )
    group_sizes = members.groupBy("group").agg(
        F.expr("count(*) AS members"), F.expr("sum(own_links) AS links")
    )
    return salted_join(members, group_sizes, ["group"], spread_by="node").select(
        F.col("node").alias(member), "group", "members", "links"
    )


def find_roots(parents: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Traverse parent links and return each node with its ``root`` and ``depth``.

    A path ends at a node without a parent or at a parent that is not itself a node. Both columns are null for a
    path that reaches a cycle. Uses pointer jumping: each iteration replaces a node's pointer with its target's
    pointer, doubling the distance covered. If an iteration resolves no paths, only cycles remain.
    """
    paths = checkpoint(
        parents.select(node_col, parent_col)
        .toDF("node", "parent")
        .selectExpr(
            "node",
            "coalesce(parent, node) AS target",
            "CAST(parent IS NOT NULL AS BIGINT) AS steps",
            "parent IS NULL AS is_finished",
        )
    )
    unfinished_count = paths.filter("NOT is_finished").count()
    previous_count = None
    while unfinished_count not in (0, previous_count):
        next_hops = paths.selectExpr(
            "node AS target", "struct(target, steps, is_finished) AS onward"
        )
        extended_paths = salted_join(
            paths.filter("NOT is_finished"), next_hops, ["target"], spread_by="node"
        ).selectExpr(
            "node",
            "coalesce(onward.target, target) AS target",
            "steps + coalesce(onward.steps, 0) AS steps",
            "coalesce(onward.is_finished, true) AS is_finished",
        )
        paths = checkpoint(paths.filter("is_finished").unionByName(extended_paths))
        unfinished_count, previous_count = (
            paths.filter("NOT is_finished").count(),
            unfinished_count,
        )
    return paths.selectExpr(
        f"node AS `{node_col}`",
        "if(is_finished, target, NULL) AS root",
        "if(is_finished, steps, NULL) AS depth",
    )
