"""Cohesion metrics that compare user-declared groups with the friendship graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.intersect import ListIndex, shared_rows
from kithgraph.operators.links import LINK_COLUMNS, PAIR_COLUMNS
from kithgraph.operators.ordering import union_all
from kithgraph.operators.skew import lookup
from kithgraph.operators.triangles import triangles
from kithgraph.workspace import materialize

_COUNTS = ["member_count", "friend_count", "inside_friendships", "in_triangle"]


def compute_group_cohesion(
    graph: FriendGraph, groups: DataFrame, group_members: DataFrame
) -> DataFrame:
    """Count each group's members, internal and boundary edges, and members in an internal triangle.

    Edges and triangles are matched to groups by intersecting their users' memberships, so the cost scales
    with the friendships even if a group covers most of the network. Ratios with a zero denominator are null.
    """
    memberships = materialize(
        group_members.select("user_id", "group_id").dropna().distinct()
    )
    groups_by_user = ListIndex(memberships.toDF(*LINK_COLUMNS))

    internal_edges = shared_rows(
        graph.edges.select(*PAIR_COLUMNS), groups_by_user, graph.hubs
    )
    candidates = materialize(
        shared_rows(triangles(graph).toDF(*PAIR_COLUMNS, "third"), groups_by_user)
    )
    internal_triangles = lookup(
        candidates,
        memberships.toDF("third", "shared_id"),
        ["third", "shared_id"],
        "left_semi",
    )
    vertices = internal_triangles.selectExpr(
        "shared_id AS group_id", "stack(3, user_a, user_b, third)"
    ).distinct()
    partial_counts = [
        lookup(memberships, graph.degrees, "user_id", "left").withColumn(
            "member_count", lit(1)
        ),
        internal_edges.selectExpr("shared_id AS group_id", "1 AS inside_friendships"),
        vertices.selectExpr("group_id", "1 AS in_triangle"),
    ]
    totals = (
        union_all(partial_counts)
        .groupBy("group_id")
        .agg(*(F.sum(name).alias(name) for name in _COUNTS))
    )
    return (
        groups.join(totals, "group_id", "left")
        .fillna(0, _COUNTS)
        .withColumn(
            "leaving_friendships", expr("friend_count - 2 * inside_friendships")
        )
        .selectExpr(
            "group_id",
            "kind",
            "member_count",
            "inside_friendships",
            "leaving_friendships",
            "in_triangle",
            "try_divide(inside_friendships, member_count * (member_count - 1D) / 2) AS density",
            "try_divide(leaving_friendships, friend_count) AS leaving_share",
        )
    )
