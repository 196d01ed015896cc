"""Reports on mutual friends: the intersection of the friend lists of two users who list each other."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, size, when

from kithgraph.functions.labels import format_friend_labels
from kithgraph.operators.graph import ListGraph
from kithgraph.operators.intersect import shared_counts, shared_rows
from kithgraph.operators.links import PAIR_COLUMNS, with_pair
from kithgraph.operators.ordering import top_per_group
from kithgraph.operators.profiles import (
    attach_friend_profiles,
    collect_friend_profiles,
    profile_states,
)
from kithgraph.operators.skew import lookup
from kithgraph.workspace import materialize


def _label_mutual_friends(
    pairs: DataFrame, network: ListGraph, profiles: DataFrame
) -> DataFrame:
    """Return ``mutual_count``, ``named_count`` and ``friends`` for the ``pairs`` that have a mutual friend."""
    mutuals = shared_rows(
        pairs.where("reciprocal").select(*PAIR_COLUMNS),
        network.lists,
        network.lists.hubs,
    )
    return collect_friend_profiles(attach_friend_profiles(mutuals, profiles)).select(
        *PAIR_COLUMNS,
        "mutual_count",
        size("friends").cast("bigint").alias("named_count"),
        when(size("friends") > 0, format_friend_labels(col("friends"))).alias(
            "friends"
        ),
    )


def get_named_mutual_friends(network: ListGraph, profiles: DataFrame) -> DataFrame:
    """Return mutual friends as ``[name:state,...]`` for each friendship where at least one has a profile.

    ``mutual_count`` counts all mutual friends; ``named_count`` counts only those in ``friends``.
    """
    return _label_mutual_friends(network.pairs, network, profiles).where(
        "named_count > 0"
    )


def lookup_mutual_friends(
    requests: DataFrame, network: ListGraph, profiles: DataFrame
) -> DataFrame:
    """Return ``request_id, relation, mutual_count, friends`` for a batch of pair lookups.

    ``relation`` is ``invalid`` (an id is null), ``same_user``, ``friends``, ``one_way`` or
    ``unlinked``. Each distinct pair is computed once, however often it is requested.
    """
    request_pairs = with_pair(requests, "user_id", "other_id").select(
        "request_id", *PAIR_COLUMNS
    )
    linked = materialize(
        network.pairs.join(
            request_pairs.select(*PAIR_COLUMNS).distinct(), PAIR_COLUMNS, "left_semi"
        )
    )
    pair_results = linked.join(
        _label_mutual_friends(linked, network, profiles), PAIR_COLUMNS, "left"
    )
    relation_expr = """
        CASE WHEN user_a IS NULL THEN 'invalid'
             WHEN user_a = user_b THEN 'same_user'
             WHEN reciprocal THEN 'friends'
             WHEN NOT reciprocal THEN 'one_way'
             ELSE 'unlinked' END AS relation
    """
    return lookup(request_pairs, pair_results, PAIR_COLUMNS, "left").selectExpr(
        "request_id",
        relation_expr,
        "coalesce(mutual_count, 0) AS mutual_count",
        "friends",
    )


def get_top_pairs_by_state(
    network: ListGraph, profiles: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` friendships within each state, ranked by mutual friends in any location."""
    index = network.lists
    same_state_pairs = (
        index.hubs.at_both_ends(
            network.pairs.where("reciprocal"), profile_states(profiles)
        )
        .where("state_a = state_b")
        .selectExpr(*PAIR_COLUMNS, "state_a AS state")
    )
    mutual_counts = shared_counts(same_state_pairs, index, index.hubs)
    return top_per_group(
        mutual_counts, "state", [desc("shared"), *PAIR_COLUMNS], k
    ).selectExpr("state", "place", *PAIR_COLUMNS, "shared AS mutual_count")


def count_brokered_pairs(mutual_friends: DataFrame) -> DataFrame:
    """Count the pairs for which each user is a mutual friend, and those for which they are the only one."""
    return (
        mutual_friends.selectExpr(
            "explode(mutual_friends) AS user_id", "size(mutual_friends) = 1 AS sole"
        )
        .groupBy("user_id")
        .agg(count("*").alias("pair_count"), count_if("sole").alias("sole_count"))
    )
