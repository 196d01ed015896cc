"""PageRank and TrustRank, computed by propagating scores along links for a fixed number of iterations."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from kithgraph.operators.blocks import (
    BlockMessages,
    Columns,
    plan_blocks,
    find_positions,
)
from kithgraph.operators.graph import FriendGraph, ListGraph, relay
from kithgraph.operators.links import LINK_COLUMNS
from kithgraph.operators.neighbours import route_to_neighbours, partition_neighbourhoods
from kithgraph.operators.skew import HotKeys
from kithgraph.workspace import materialize, measure, release, row_count

_ITERATIONS_PER_TABLE = 5


def pagerank(
    graph: ListGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank, ignoring self-loops, and return ``user_id, score``. The scores sum to 1.

    A score is the sum of incoming contributions plus a uniform share of the teleport and dangling-node mass.
    Links are partitioned once and never reshuffled. Each iteration shuffles a single scalar per user and
    destination block, and several iterations run in one query plan.
    """
    users, metrics = measure(
        graph.link_counts.drop("friend_count"), most_listed="max(listed_by)"
    )
    user_count = max(row_count(users), 1)
    hubs = HotKeys.from_sizes(users, "user_id", "listed_by", metrics["most_listed"])
    blocks = plan_blocks(users.sparkSession, 2 * row_count(graph.pairs))

    def scatter(cols: Columns, score: np.ndarray) -> BlockMessages:
        contributions = score / np.maximum(cols["lists"], 1)
        yield route_to_neighbours(cols, share=contributions)
        hub_ids, hub_indices = np.unique(cols["hub"], return_inverse=True)
        yield blocks.home(hub_ids), {
            "paid_to": hub_ids,
            "paid": np.bincount(hub_indices, contributions[cols["fan"]]),
        }
        yield np.arange(blocks.count), {
            "unspent": np.full(blocks.count, score[cols["lists"] == 0].sum(), float)
        }

    def gather(cols: Columns) -> np.ndarray:
        receivers = np.append(
            cols["listener"], find_positions(cols["user_id"], cols["paid_to"])
        )
        received = np.bincount(
            receivers,
            np.append(cols["share"][cols["heard"]], cols["paid"]),
            len(cols["user_id"]),
        )
        return (1 - damping) / user_count + damping * (
            received + cols["unspent"].sum() / user_count
        )

    links = graph.links.where("user_id <> friend_id").select(*LINK_COLUMNS)
    scores = users.select("user_id", lit(1 / user_count).alias("score"))
    schema = "user_id BIGINT, score DOUBLE"
    with partition_neighbourhoods(
        blocks, users.select("user_id", "lists"), links, hubs
    ) as adjacency:
        for remaining in range(iterations, 0, -_ITERATIONS_PER_TABLE):
            messages = blocks.dealt(scores.toDF("scored", "score"), "scored")
            messages = blocks.step(
                lambda _, cols: scatter(
                    cols, cols["score"][np.argsort(cols["scored"])]
                ),
                messages,
                adjacency,
            )
            for _ in range(min(remaining, _ITERATIONS_PER_TABLE) - 1):
                messages = blocks.step(
                    lambda _, cols: scatter(cols, gather(cols)), messages, adjacency
                )
            updated = materialize(
                blocks.rows(
                    lambda cols: {"score": gather(cols)}, schema, messages, adjacency
                )
            )
            release(scores)
            scores = updated
    return scores


def trustrank(
    graph: FriendGraph, seeds: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return ``user_id, trust, trust_per_friend`` from personalized PageRank over the distinct ``seeds``.

    Trust sums to 1, or is 0 everywhere if no seed has a friend. Low trust per friend indicates an
    account that is poorly connected to the trusted part of the network.
    """
    flagged_users = graph.degrees.join(
        seeds.selectExpr("user_id", "1D AS anchor"), "user_id", "left"
    )
    users, metrics = measure(flagged_users, anchors="count(anchor)")
    seed_weight = f"coalesce(anchor, 0) / {max(metrics['anchors'], 1)}"
    weighted_arcs = graph.hubs.lookup(graph.arcs, graph.degrees, "user_id").selectExpr(
        "user_id",
        "friend_id",
        f"{damping!r}D / friend_count AS weight",
        "0D AS restart",
    )
    restart_arcs = users.selectExpr(
        "user_id",
        "user_id AS friend_id",
        "0D AS weight",
        f"{1 - damping!r}D * {seed_weight} AS restart",
    )

    checkpoint = trust = users.selectExpr("user_id", f"{seed_weight} AS trust")
    with relay(
        weighted_arcs.unionByName(restart_arcs), graph.hubs, graph.arc_count
    ) as send:
        for remaining in reversed(range(iterations)):
            propagated = (
                send(trust)
                .groupBy("friend_id")
                .agg(expr("sum(trust * weight + restart)"))
            )
            trust = propagated.toDF("user_id", "trust")
            if remaining % _ITERATIONS_PER_TABLE == 0:
                trust = materialize(trust)
                release(checkpoint)
                checkpoint = trust
    return trust.join(graph.degrees, "user_id").selectExpr(
        "user_id", "trust", "trust / friend_count AS trust_per_friend"
    )
