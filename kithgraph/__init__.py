"""Friendship-graph analytics on Spark.

The top-level exports cover the core reports. See ``kithgraph.plans`` for all named queries.
"""

from kithgraph.operators.graph import FriendGraph, ListGraph
from kithgraph.operators.links import friend_arcs, friend_lists, friend_pairs
from kithgraph.operators.mutual import (
    mutual_counts,
    mutual_friend_profiles,
    mutual_friends,
    top_mutual_pairs,
    top_users_by_min_friend_age,
)
from kithgraph.session import get_session
from kithgraph.sources.exports import (
    BadIdError,
    read_adjacency,
    read_links,
    read_profiles,
)
from kithgraph.sources.results import read_result, write_result

__all__ = [
    "BadIdError",
    "FriendGraph",
    "ListGraph",
    "friend_arcs",
    "friend_lists",
    "friend_pairs",
    "get_session",
    "mutual_counts",
    "mutual_friend_profiles",
    "mutual_friends",
    "read_adjacency",
    "read_links",
    "read_profiles",
    "read_result",
    "top_mutual_pairs",
    "top_users_by_min_friend_age",
    "write_result",
]
