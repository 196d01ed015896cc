"""Exact shortest-path distances (degrees of separation), with no limit on path length."""

from pyspark.sql import DataFrame

from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.links import PAIR_COLUMNS, with_pair
from kithgraph.operators.paths import top_by_degree, distances_from, pair_distances
from kithgraph.operators.skew import lookup


def compute_hops_from_top_hub(graph: FriendGraph) -> DataFrame:
    """Return ``user_id, hops, via_id`` from the highest-degree user, with nulls for unreachable users."""
    distances = distances_from(graph, top_by_degree(graph))
    return graph.degrees.join(distances, "user_id", "left").select(
        "user_id", "hops", "via_id"
    )


def compute_request_distances(requests: DataFrame, graph: FriendGraph) -> DataFrame:
    """Return ``request_id, hops``: 0 for equal ids, null if an id is missing or no path exists."""
    request_pairs = with_pair(requests, "user_id", "other_id").select(
        "request_id", *PAIR_COLUMNS
    )
    distances = pair_distances(
        graph, request_pairs.where("user_a <> user_b").select(*PAIR_COLUMNS).distinct()
    )
    return lookup(request_pairs, distances, PAIR_COLUMNS, "left").selectExpr(
        "request_id", "if(user_a = user_b, 0, hops) AS hops"
    )
