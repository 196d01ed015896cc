"""Materialized graph representations of the network, and message passing along their links."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithgraph import settings
from kithgraph.operators.intersect import ListIndex, shared_counts
from kithgraph.operators.links import (
    PAIR_COLUMNS,
    both_directions,
    friend_pairs,
    friendships,
)
from kithgraph.operators.skew import SALT, HotKeys
from kithgraph.workspace import materialize, row_count

Send = Callable[[DataFrame], DataFrame]

_MIN_ARCS_PER_TASK = 40_000


class FriendGraph:
    """Undirected friendship graph with materialized edges and lazily computed derived tables."""

    def __init__(self, edges: DataFrame):
        """``edges`` must contain distinct pairs with ``user_a < user_b``, and may have extra columns."""
        self.edges = materialize(edges)

    @classmethod
    def from_links(cls, links: DataFrame) -> FriendGraph:
        """Build the graph from reciprocal links, ignoring nulls, duplicates and self-loops."""
        return cls(friendships(links))

    @property
    def arc_count(self) -> int:
        return 2 * row_count(self.edges)

    @property
    def user_count(self) -> int:
        """The number of users with at least one friend."""
        return row_count(self.lists.sizes)

    def tasks(self, arcs_per_task: int) -> int:
        """Return the task count for jobs with many short iterations: one per core, or more to respect ``arcs_per_task``."""
        return max(
            self.edges.sparkSession.sparkContext.defaultParallelism,
            self.arc_count // arcs_per_task + 1,
        )

    @property
    def arcs(self) -> DataFrame:
        """Every friendship in both directions, as ``user_id, friend_id``."""
        return both_directions(self.edges)

    @property
    def closed_arcs(self) -> DataFrame:
        """The arcs plus a self-loop for every user."""
        return self.arcs.unionByName(
            self.degrees.selectExpr("user_id", "user_id AS friend_id")
        )

    @cached_property
    def lists(self) -> ListIndex:
        return ListIndex(self.arcs)

    @property
    def degrees(self) -> DataFrame:
        """``user_id, friend_count`` for every user with at least one friend."""
        return self.lists.sizes.toDF("user_id", "friend_count")

    @property
    def hubs(self) -> HotKeys:
        """High-degree users whose join keys are salted to mitigate skew."""
        return self.lists.hubs

    @cached_property
    def ties(self) -> DataFrame:
        """Every friendship with its ``friends_a``, ``friends_b`` and ``common_friends`` counts."""
        return shared_counts(
            self.edges.select(*PAIR_COLUMNS), self.lists, self.hubs
        ).selectExpr(
            *PAIR_COLUMNS,
            "size_a AS friends_a",
            "size_b AS friends_b",
            "shared AS common_friends",
        )


class ListGraph:
    """Directed graph of friend lists, including one-way links and self-loops, materialized as pairs."""

    def __init__(self, links: DataFrame):
        """``links`` may contain nulls and duplicates."""
        self.pairs = materialize(friend_pairs(links))

    @property
    def links(self) -> DataFrame:
        """The deduplicated links, as ``user_id, friend_id, reciprocal``."""
        unpivoted = self.pairs.selectExpr(
            "stack(2, user_a, user_b, a_lists, user_b, user_a, b_lists)"
            " AS (user_id, friend_id, listed)",
            "reciprocal",
        )
        return unpivoted.where("listed").drop("listed")

    @cached_property
    def lists(self) -> ListIndex:
        return ListIndex(self.links)

    @cached_property
    def friends(self) -> FriendGraph:
        return FriendGraph(self.pairs.where("reciprocal").select(*PAIR_COLUMNS))

    @property
    def link_counts(self) -> DataFrame:
        """Out-degree (``lists``), in-degree (``listed_by``) and ``friend_count`` per ``user_id``, excluding self-loops."""
        endpoints = self.pairs.where("user_a <> user_b").selectExpr(
            "stack(2, user_a, a_lists, b_lists, user_b, b_lists, a_lists)"
            " AS (user_id, outgoing, incoming)"
        )
        return endpoints.groupBy("user_id").agg(
            expr("count_if(outgoing) AS lists"),
            expr("count_if(incoming) AS listed_by"),
            expr("count_if(outgoing AND incoming) AS friend_count"),
        )


@contextmanager
def relay(
    arcs: DataFrame, hubs: HotKeys, arc_count: int, max_tasks: int | None = None
) -> Iterator[Send]:
    """Yield a ``send`` function that joins per-``user_id`` state to each user's outgoing arcs.

    The arcs are partitioned, sorted and cached once, so an iteration shuffles only its state and
    messages. A hub's arcs are salted across several partitions. The cache is only an optimization:
    partitions on a lost executor are recomputed from the materialized table behind ``arcs``.
    Each iteration runs one task per partition, with at most ``max_tasks`` partitions.
    """
    num_partitions = settings.partitions_for(
        arcs.sparkSession, arc_count, _MIN_ARCS_PER_TASK
    )
    num_partitions = min(num_partitions, max_tasks or num_partitions)
    join_keys = ["user_id", SALT] if hubs else ["user_id"]
    salted_arcs = hubs.salted(arcs, "user_id") if hubs else arcs
    cached_arcs = (
        salted_arcs.repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def send(state: DataFrame) -> DataFrame:
        senders = hubs.replicated(state, "user_id") if hubs else state
        return cached_arcs.join(senders.hint("merge"), join_keys).drop(SALT)

    try:
        # Populate the cache first, as the planner only sees its partitioning once it is materialized.
        cached_arcs.count()
        yield send
    finally:
        cached_arcs.unpersist()
