"""Articulation points: users whose removal disconnects their component (Tarjan and Vishkin, 1985).

A spanning tree is built by BFS. Two tree edges are in the same *block* (biconnected component) if they share
a cycle, so blocks are the components of an auxiliary graph on the tree edges, each keyed by its child node.
Removing a user leaves one connected component for each block that contains them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by

from kithgraph.operators.components import connected_components
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.links import PAIR_COLUMNS, both_directions
from kithgraph.operators.paths import distances_from
from kithgraph.operators.skew import lookup
from kithgraph.workspace import materialize, measure, release


def articulation_points(graph: FriendGraph) -> DataFrame:
    """Return ``user_id, friend_count, component_size, pieces, cut_off`` for each articulation point.

    Removing the user splits their component into ``pieces``; ``cut_off`` counts the users outside the largest.
    """
    edges = graph.edges.select(*PAIR_COLUMNS)
    members = materialize(connected_components(graph.degrees, edges))
    tree = _with_ancestors(
        distances_from(graph, members.where("user_id = component_id"))
    )

    # In a BFS tree, non-tree edges never connect a node to an ancestor, so each closes a cycle through the
    # parent edges of both endpoints. ``turn`` is the depth of their lowest common ancestor (LCA).
    cross_edges = materialize(
        graph.hubs.at_both_ends(edges, tree)
        .where("NOT (via_id_a <=> user_b OR via_id_b <=> user_a)")
        .selectExpr(
            *PAIR_COLUMNS, "size(array_intersect(ancestors_a, ancestors_b)) - 1 AS turn"
        )
    )
    min_lca_depths = (
        both_directions(cross_edges, "turn")
        .groupBy("user_id")
        .agg(F.min("turn").alias("turn"))
    )
    subtrees = materialize(
        tree.join(min_lca_depths, "user_id", "left")
        .selectExpr("explode(array_append(ancestors, user_id)) AS user_id", "turn")
        .groupBy("user_id")
        .agg(count("*").alias("below"), F.min("turn").alias("turn"))
        .join(tree.where("hops > 0").select("user_id", "via_id", "hops"), "user_id")
    )
    edges_in_parent_block = subtrees.where("turn < hops - 1").select(
        "user_id", "via_id"
    )
    blocks = connected_components(
        subtrees, cross_edges.select(*PAIR_COLUMNS).union(edges_in_parent_block)
    )

    # Each block is rooted at the parent node of its shallowest edges. Sum the subtree sizes under those edges.
    child_block_stats = (
        blocks.groupBy("component_id", "hops", "via_id")
        .agg(F.sum("below").alias("below"))
        .groupBy("component_id")
        .agg(
            min_by("via_id", "hops").alias("user_id"),
            min_by("below", "hops").alias("below"),
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("blocks"),
            F.sum("below").alias("below"),
            F.max("below").alias("largest"),
        )
    )
    remaining_size_expr = "component_size - 1 - below"
    return (
        child_block_stats.join(members, "user_id")
        .selectExpr(
            "user_id",
            "friend_count",
            "component_size",
            f"blocks + int({remaining_size_expr} > 0) AS pieces",
            f"component_size - 1 - greatest(largest, {remaining_size_expr}) AS cut_off",
        )
        .where("pieces > 1")
    )


def _with_ancestors(tree: DataFrame) -> DataFrame:
    """Materialize the tree with each user's ``ancestors``, root first, using pointer doubling."""
    is_incomplete = "size(ancestors) < hops"
    initial_tree = tree.selectExpr(
        "user_id", "via_id", "hops", "array_compact(array(via_id)) AS ancestors"
    )
    tree, metrics = measure(initial_tree, open=f"count_if({is_incomplete})")
    while metrics["open"]:
        keyed_tree = tree.withColumn(
            "highest", expr(f"if({is_incomplete}, ancestors[0], user_id)")
        )
        joined = lookup(
            keyed_tree,
            tree.selectExpr("user_id AS highest", "ancestors AS earlier"),
            "highest",
        )
        updated = joined.withColumn(
            "ancestors",
            expr(f"if({is_incomplete}, concat(earlier, ancestors), ancestors)"),
        )
        updated, metrics = measure(
            updated.select(*tree.columns), open=f"count_if({is_incomplete})"
        )
        release(tree)
        tree = updated
    return tree
