"""Write a sharded copy of the friendship graph so that most lookups stay within one shard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithgraph import folders
from kithgraph.analytics.groups import assign_shards
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.links import PAIR_COLUMNS
from kithgraph.operators.neighbours import attach_endpoint_labels
from kithgraph.sources.results import write_table
from kithgraph.workspace import materialize


def write_shards(graph: FriendGraph, output: str, shard_count: int = 16) -> DataFrame:
    """Write ``user_id, friend_id, friend_shard``, partitioned by the shard of ``user_id``.

    Returns ``user_id, shard, friend_count, local_friends``, aggregated from the written partitions.
    """
    folders.require_absent(graph.edges.sparkSession, output)
    shards = materialize(assign_shards(graph, shard_count))
    labelled_edges = attach_endpoint_labels(
        graph.edges.select(*PAIR_COLUMNS),
        shards.withColumnRenamed("shard", "label"),
        graph.hubs,
    )
    directed_edges = labelled_edges.selectExpr(
        "stack(2, user_a, user_b, int(label_b), int(label_a), user_b, user_a, int(label_a), int(label_b))"
        " AS (user_id, friend_id, friend_shard, shard)"
    )
    return (
        write_table(directed_edges.hint("rebalance", "shard"), output, "shard")
        .groupBy("user_id", "shard")
        .agg(
            expr("count(1) AS friend_count"),
            expr("count_if(friend_shard = shard) AS local_friends"),
        )
    )
