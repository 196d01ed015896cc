"""The four core reports, covering mutual friends of linked pairs and each user's youngest friend.

All accept links ``(user_id, friend_id)`` or lists ``(user_id, friends)``, which may contain nulls and
duplicates. A pair exists if either user lists the other. Its mutual friends are the ids on both lists,
which may include the pair's own ids. Only reciprocal pairs of two different users have mutual friends.
The pair reports also accept a ``ListGraph``, so one graph can be reused across reports.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from kithgraph.operators.graph import ListGraph
from kithgraph.operators.intersect import shared_counts, shared_ids
from kithgraph.operators.links import (
    PAIR_COLUMNS,
    as_links,
    complete_links,
    friendships,
    select_pair,
    with_pair,
)
from kithgraph.operators.list_blocks import ListBlocks
from kithgraph.operators.ordering import top
from kithgraph.operators.profiles import (
    ADDRESS_COLUMNS,
    attach_friend_ages,
    attach_friend_profiles,
    attach_user_profiles,
    collect_friend_profiles,
    min_friend_age,
    profile_ages,
)
from kithgraph.workspace import materialize


def _as_graph(links: DataFrame | ListGraph) -> ListGraph:
    return links if isinstance(links, ListGraph) else ListGraph(as_links(links))


def mutual_friends(links: DataFrame | ListGraph) -> DataFrame:
    """Return ``user_a, user_b, mutual_friends`` for every pair; the array is sorted ascending and may be empty."""
    graph = _as_graph(links)
    reciprocal_pairs = graph.pairs.where("reciprocal").select(*PAIR_COLUMNS)
    intersections = shared_ids(reciprocal_pairs, graph.lists, graph.lists.hubs)
    non_reciprocal_pairs = graph.pairs.where("NOT reciprocal").selectExpr(
        *PAIR_COLUMNS, "array() AS mutual_friends"
    )
    return intersections.selectExpr(
        *PAIR_COLUMNS, "shared AS mutual_friends"
    ).unionByName(non_reciprocal_pairs)


def mutual_counts(links: DataFrame | ListGraph | ListBlocks) -> DataFrame:
    """Return ``user_a, user_b, reciprocal, mutual_count`` for every pair, without collecting mutual friend lists."""
    if isinstance(links, ListBlocks):
        return links.mutual_counts(with_pair(links.links))
    return graph_mutual_counts(_as_graph(links))


def graph_mutual_counts(
    graph: ListGraph, pair_filter: DataFrame | None = None
) -> DataFrame:
    """Compute :func:`mutual_counts` for a materialized graph, optionally limited to the pairs in ``pair_filter``."""
    pairs = (
        graph.pairs
        if pair_filter is None
        else materialize(graph.pairs.join(pair_filter, PAIR_COLUMNS, "left_semi"))
    )
    reciprocal_pairs = pairs.where("reciprocal").select(*PAIR_COLUMNS, "reciprocal")
    reciprocal_counts = shared_counts(reciprocal_pairs, graph.lists, graph.lists.hubs)
    non_reciprocal_counts = pairs.where("NOT reciprocal").selectExpr(
        *reciprocal_pairs.columns, "0L AS shared"
    )
    counts = reciprocal_counts.select(*non_reciprocal_counts.columns).unionByName(
        non_reciprocal_counts
    )
    return counts.withColumnRenamed("shared", "mutual_count")


def mutual_friend_counts(mutual_lists: DataFrame) -> DataFrame:
    """Return ``user_a, user_b, mutual_count`` from precomputed or saved mutual friend lists."""
    return mutual_lists.selectExpr(
        *PAIR_COLUMNS, "bigint(array_size(mutual_friends)) AS mutual_count"
    )


def top_pairs(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` pairs with the highest ``mutual_count``, breaking ties by ascending ids."""
    return top(
        counts.select(*PAIR_COLUMNS, "mutual_count"),
        [desc("mutual_count"), *PAIR_COLUMNS],
        k,
    )


def top_mutual_pairs(links: DataFrame | ListGraph, k: int = 10) -> DataFrame:
    """Return ``place, user_a, user_b, mutual_count`` for the ``k`` pairs with the most mutual friends."""
    return top_pairs(mutual_counts(links), k)


def mutual_friend_profiles(
    links: DataFrame, profiles: DataFrame, user_id: int, other_user_id: int
) -> DataFrame:
    """Return ``user_a, user_b, friends`` with the id, name and state of one pair's mutual friends.

    The result is empty unless the users list each other and have a mutual friend with a profile.
    Only their two lists are processed after the scan.
    """
    user_a, user_b = sorted((user_id, other_user_id))
    user_links = materialize(
        complete_links(as_links(links)).where(col("user_id").isin(user_a, user_b))
    )
    mutual_ids = (
        user_links.groupBy("friend_id")
        .agg(F.min("user_id").alias("user_a"), F.max("user_id").alias("user_b"))
        .where("user_a <> user_b")
        .selectExpr(*PAIR_COLUMNS, "friend_id AS shared_id")
    )
    direct_links = user_links.where(col("friend_id").isin(user_a, user_b))
    friendship = select_pair(friendships(direct_links), user_a, user_b)
    mutual_profiles = collect_friend_profiles(
        attach_friend_profiles(mutual_ids, profiles)
    )
    return (
        mutual_profiles.where("size(friends) > 0")
        .select(*PAIR_COLUMNS, "friends")
        .join(friendship, PAIR_COLUMNS, "left_semi")
    )


def youngest_friend_rows(
    links: DataFrame, profiles: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return name, address and ``min_friend_age`` for users who have a profile and list a friend of known age."""
    ages = profile_ages(profiles, as_of or date.today())
    min_ages = min_friend_age(attach_friend_ages(as_links(links), ages))
    return attach_user_profiles(min_ages, profiles).select(
        "user_id", *ADDRESS_COLUMNS, "min_friend_age"
    )


def top_users(df: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` rows with the highest ``min_friend_age``, breaking ties by ascending id."""
    return top(
        df.where("min_friend_age IS NOT NULL"), [desc("min_friend_age"), "user_id"], k
    )


def top_users_by_min_friend_age(
    links: DataFrame, profiles: DataFrame, as_of: date | None = None, k: int = 10
) -> DataFrame:
    """Return the ``k`` users with the highest minimum friend age on ``as_of`` (default today), with addresses."""
    return top_users(youngest_friend_rows(links, profiles, as_of), k)
