"""Tie strength metrics based on common friends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, year

from kithgraph.functions.dates import utc_date
from kithgraph.operators.changes import valid_events
from kithgraph.operators.graph import FriendGraph, ListGraph
from kithgraph.operators.intersect import shared_counts, shared_rows
from kithgraph.operators.links import (
    PAIR_COLUMNS,
    both_directions,
    timed_friendships,
    with_pair,
)
from kithgraph.operators.ordering import OrderedGroups, top_per_group
from kithgraph.operators.skew import HotKeys, lookup
from kithgraph.operators.triangles import sort_vertices, triangles
from kithgraph.workspace import materialize


def compute_tie_strength(graph: FriendGraph) -> DataFrame:
    """Compute the neighborhood ``overlap`` of each friendship, or null if neither user has other friends.

    ``local_bridge`` flags friendships whose users have no common friends.
    """
    return graph.ties.selectExpr(
        "*",
        "try_divide(common_friends, friends_a + friends_b - 2 - common_friends) AS overlap",
        "common_friends = 0 AS local_bridge",
    )


def rank_friends(graph: FriendGraph, profiles: DataFrame, k: int = 3) -> DataFrame:
    """Return each user's top ``k`` friends by common friend count, with name and state if known."""
    directed_edges = both_directions(graph.ties, "common_friends")
    top_friends = top_per_group(
        directed_edges, "user_id", [desc("common_friends"), "friend_id"], k
    )
    friend_profiles = profiles.selectExpr("user_id AS friend_id", "first_name", "state")
    return graph.hubs.lookup(top_friends, friend_profiles, "friend_id", "left").select(
        "user_id", "place", "friend_id", "common_friends", "first_name", "state"
    )


def clustering(graph: FriendGraph) -> DataFrame:
    """Compute the triangle count and local clustering coefficient for each user."""
    return (
        both_directions(graph.ties, "common_friends")
        .groupBy("user_id")
        .agg(
            expr("count(1) AS friend_count"),
            expr("sum(common_friends) DIV 2 AS triangles"),
        )
        .withColumn(
            "clustering",
            expr(
                "coalesce(try_divide(2 * triangles, friend_count * (friend_count - 1D)), 0)"
            ),
        )
    )


def score_requests(requests: DataFrame, graph: FriendGraph) -> DataFrame:
    """Score requests by common friends, Jaccard, Adamic-Adar and degree product, excluding self-requests."""
    request_pairs = with_pair(
        requests.where("user_id <> other_id"), "user_id", "other_id"
    )
    pairs = materialize(request_pairs.select(*PAIR_COLUMNS).distinct())
    hot_keys = HotKeys.find(pairs, *PAIR_COLUMNS)
    common_friends = materialize(shared_rows(pairs, graph.lists, hot_keys))
    pair_scores = (
        lookup(common_friends, graph.degrees.toDF("shared_id", "degree"), "shared_id")
        .groupBy(*PAIR_COLUMNS)
        .agg(
            expr("count(1) AS common_friends"),
            expr("sum(1 / ln(degree)) AS adamic_adar"),
        )
    )
    pair_degrees = hot_keys.at_both_ends(
        pairs, graph.degrees.toDF("user_id", "degree"), "left"
    )
    return lookup(
        request_pairs,
        pair_degrees.join(pair_scores, PAIR_COLUMNS, "left").fillna(0),
        PAIR_COLUMNS,
    ).selectExpr(
        "request_id",
        "common_friends",
        "coalesce(try_divide(common_friends, degree_a + degree_b - common_friends), 0) AS jaccard",
        "adamic_adar",
        "degree_a * degree_b AS degree_product",
    )


def rank_unreciprocated_links(graph: ListGraph) -> DataFrame:
    """Rank each user's unreciprocated incoming links as ``user_id, place, asker_id, common_friends``.

    Links with more common friends rank first, since the user is more likely to know those people.
    """
    one_way = graph.pairs.where("NOT reciprocal AND user_a <> user_b").select(
        *PAIR_COLUMNS, "a_lists"
    )
    incoming = shared_counts(one_way, graph.friends.lists).selectExpr(
        "if(a_lists, user_b, user_a) AS user_id",
        "if(a_lists, user_a, user_b) AS asker_id",
        "shared AS common_friends",
        "-shared AS most_first",
    )
    ranked = OrderedGroups.of(incoming, "user_id", ["most_first", "asker_id"]).numbered(
        "place"
    )
    return ranked.rows.select("user_id", "place", "asker_id", "common_friends")


def select_introducers(requests: DataFrame, graph: FriendGraph) -> DataFrame:
    """Return ``request_id, introducer_id, strength`` for requests between non-friends with a common friend.

    A candidate's strength is the minimum common friend count of their friendships with the two users.
    Selects the candidate with the highest strength, breaking ties by lowest id.
    """
    request_pairs = with_pair(
        requests.where("user_id <> other_id"), "user_id", "other_id"
    )
    non_friend_pairs = (
        request_pairs.select(*PAIR_COLUMNS)
        .distinct()
        .join(graph.edges, PAIR_COLUMNS, "left_anti")
    )
    candidate_edges = shared_rows(non_friend_pairs, graph.lists).selectExpr(
        "user_a AS asked_a",
        "user_b AS asked_b",
        "shared_id",
        "stack(2, user_a, user_b) AS end_id",
    )
    introducers = (
        lookup(
            materialize(with_pair(candidate_edges, "shared_id", "end_id")),
            graph.ties,
            PAIR_COLUMNS,
        )
        .groupBy("asked_a", "asked_b", "shared_id")
        .agg(expr("min(common_friends) AS weaker"))
        .groupBy("asked_a", "asked_b")
        .agg(expr("min_by(shared_id, struct(-weaker, shared_id))"), F.max("weaker"))
        .toDF(*PAIR_COLUMNS, "introducer_id", "strength")
    )
    return lookup(request_pairs, introducers, PAIR_COLUMNS).select(
        "request_id", "introducer_id", "strength"
    )


def with_ended_flag(ties: DataFrame, events: DataFrame) -> DataFrame:
    """Add an ``ended`` flag that is true if either user ever removed the other, even temporarily."""
    removals = with_pair(valid_events(events).where("kind = 'remove'")).selectExpr(
        *PAIR_COLUMNS, "true AS ended"
    )
    return ties.join(removals.distinct(), PAIR_COLUMNS, "left").fillna({"ended": False})


def compute_unfriend_rates(graph: FriendGraph, events: DataFrame) -> DataFrame:
    """Compute the friendship count, ``ended`` count and unfriend rate, grouped by ``common_friends``."""
    return (
        with_ended_flag(graph.ties, events)
        .groupBy("common_friends")
        .agg(count("*").alias("friendships"), count_if("ended").alias("ended"))
        .withColumn("ended_share", expr("ended / friendships"))
    )


def compute_triangle_closure_times(links: DataFrame) -> DataFrame:
    """Return each triangle with ``closed_at``, the latest of its six link timestamps, or null if any is missing."""
    timed_triangles = triangles(
        FriendGraph(timed_friendships(links).drop("offered_at")), "started_at"
    )
    return sort_vertices(
        timed_triangles,
        """if(low_mid IS NULL OR low_high IS NULL OR mid_high IS NULL,
              NULL, greatest(low_mid, low_high, mid_high)) AS closed_at""",
    )


def count_prior_common_friends(links: DataFrame) -> DataFrame:
    """Count friendships by ``start_year`` and number of pre-existing common friends.

    A triangle counts only toward the edge that started strictly after the other two, if there is one.
    """
    timed_edges = (
        timed_friendships(links).where("started_at IS NOT NULL").drop("offered_at")
    )
    graph = FriendGraph(timed_edges)
    triangle_edges = triangles(graph, "started_at").selectExpr(
        """stack(3, low, mid, low_mid, greatest(low_high, mid_high),
                    low, high, low_high, greatest(low_mid, mid_high),
                    mid, high, mid_high, greatest(low_mid, low_high))
           AS (one, other, started_at, others_at)"""
    )
    closing_edges = with_pair(
        triangle_edges.where("started_at > others_at"), "one", "other"
    )
    counts = (
        closing_edges.select(*graph.edges.columns)
        .unionByName(graph.edges)
        .groupBy(*PAIR_COLUMNS, year(utc_date("started_at")).alias("start_year"))
        .agg(expr("count(1) - 1 AS prior_common"))
        .groupBy("start_year", "prior_common")
        .agg(count("*").alias("friendships"))
    )
    year_total = F.sum("friendships").over(Window.partitionBy("start_year"))
    return counts.withColumn("year_share", col("friendships") / year_total)
