"""Estimate the size of each user's k-hop neighbourhood with mergeable sketches.

Each user has a HyperLogLog sketch of the users they reach, which is merged with their friends' sketches
once per hop (HyperANF; Boldi, Rosa and Vigna, 2011). A hop costs at most one fixed-size message per link,
regardless of the sketches' cardinality.

Most messages are pruned. A user d hops from the centre (the highest-degree user) reaches, in h hops,
everyone the centre reaches in h - d. That sketch is the user's *baseline*, and messages that would not
change it are skipped. A friend's baseline contains the user's own from the previous hop, so baselines need
not be propagated either. Few ids would change the centre's one-hop sketch. A second sketch, ``rare``, holds
only those ids and replaces the full sketch for recipients whose baseline already includes the centre's
friends. Pruning does not change the estimates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    when,
)

from kithgraph.operators.blocks import Columns, ascending, plan_blocks, find_positions
from kithgraph.operators.graph import FriendGraph, relay
from kithgraph.operators.ordering import union_all
from kithgraph.operators.paths import top_by_degree
from kithgraph.workspace import materialize, release, row_count

# Use smaller blocks because a sketch row is many times wider than a link row.
_BLOCKS_PER_TASK = 8


def sketch_size(sketch: Column | str) -> Column:
    """Estimate the number of distinct ids in a sketch, independent of insertion and merge order.

    A self-union discards the sketch's running estimate, which is order-dependent.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_reach(graph: FriendGraph, max_hops: int, precision: int = 10) -> DataFrame:
    """Return ``user_id, within``: the number of other users within 1, 2, ... ``max_hops`` hops.

    The array is non-decreasing and its first element is exact. The others have a relative standard
    error of about ``1.04 / sqrt(2 ** precision)``.
    """
    distances = _distances_from_centre(graph, max_hops - 1)
    baselines = _centre_sketches(distances, max_hops, precision)
    one_hop_baseline = get(baselines, 1)
    friend_attributes = (
        union_all([graph.degrees.select("user_id"), distances])
        .groupBy(col("user_id").alias("friend_id"))
        .agg(
            # Users the BFS did not reach are treated as too far from the centre to have a baseline.
            expr(f"coalesce(min(away), {max_hops + 1}) AS friend_away"),
            (
                hll_union(one_hop_baseline, hll_sketch_agg("user_id", precision))
                != one_hop_baseline
            ).alias("friend_rare"),
        )
    )
    arcs = graph.hubs.lookup(graph.closed_arcs, friend_attributes, "friend_id")

    def prune_and_materialize(sketches: DataFrame, hops: int) -> DataFrame:
        """Null out unneeded sketches. Only friends at least ``needed_from`` hops from the centre need one."""
        if hops >= max_hops:
            return materialize(sketches.select("user_id", "within"))

        def is_covered(hops_closer: int) -> Column:
            baseline = get(baselines, hops + 1 - (col("farthest") - hops_closer))
            return hll_union(baseline, "ball") == baseline

        farthest = col("farthest")
        needed_from = (
            when(is_covered(0), None)
            .when(is_covered(1), farthest)
            .when(is_covered(2), farthest - 1)
            .otherwise(0)
        )
        annotated = sketches.withColumn(
            "needed_from", when(isnotnull("ball"), needed_from)
        )
        pruned_sketch = expr(
            f"if(needed_from IS NOT NULL AND farthest > {hops}, ball, NULL)"
        )
        return materialize(
            annotated.withColumns(
                {"ball": pruned_sketch, "rare": expr("nvl2(needed_from, rare, NULL)")}
            )
        )

    rare_id = expr("if(friend_rare, friend_id, NULL)")
    reach_estimate = least(sketch_size("whole") - 1, lit(graph.user_count - 1))
    with relay(arcs, graph.hubs, graph.arc_count) as send:
        initial_sketches = (
            send(graph.degrees.select("user_id"))
            .groupBy("user_id")
            .agg(
                expr("array(count(1) - 1) AS within"),
                expr("max(friend_away) FILTER (WHERE friend_id = user_id) AS away"),
                expr("max(friend_away) AS farthest"),
                hll_sketch_agg("friend_id", precision).alias("ball"),
                when(bool_or("friend_rare"), hll_sketch_agg(rare_id, precision)).alias(
                    "rare"
                ),
            )
        )
        sketches, state_columns = prune_and_materialize(initial_sketches, 1), [
            "within",
            "away",
            "farthest",
        ]
        for hops in range(2, max_hops + 1):
            messages = send(
                sketches.where("needed_from IS NOT NULL").drop(*state_columns)
            )
            received = messages.where("friend_away >= needed_from").selectExpr(
                "friend_id",
                f"if(friend_away < {hops}, rare, ball) AS ball",
                f"if(friend_away < {hops} OR {hops == max_hops}, NULL, rare) AS rare",
            )
            baseline = get(baselines, hops - col("away"))
            updated = (
                _merge_sketches(
                    graph,
                    sketches.select("user_id", *state_columns),
                    received.where("ball IS NOT NULL"),
                )
                .withColumn("rare", expr(f"if(away < {hops}, ball, rare)"))
                .withColumn(
                    "whole", coalesce(hll_union(baseline, "ball"), baseline, "ball")
                )
                .withColumn(
                    "within",
                    array_append(
                        "within", greatest(reach_estimate, array_max("within"))
                    ),
                )
                # Users who just reached the centre keep the full sketch, as their friends may have no baseline.
                .withColumn("ball", expr(f"if(away = {hops}, whole, ball)"))
                .drop("whole")
            )
            updated = prune_and_materialize(updated, hops)
            release(sketches)
            sketches = updated
    return sketches.select("user_id", "within")


def _merge_sketches(
    graph: FriendGraph, users: DataFrame, heard: DataFrame
) -> DataFrame:
    """Add the unions of each user's incoming ``ball`` and ``rare`` sketches, or null where there are none.

    ``heard`` holds the incoming messages, keyed by the recipient's ``friend_id``. Sketches are sparse and
    similar to one another, so they are compressed in batches for the shuffle. Only those sent to hubs are
    pre-aggregated.
    """
    sketch_columns = ["ball", "rare"]
    if graph.hubs:
        to_hub = graph.hubs.holds("friend_id")
        unions = (when(count(name) > 0, hll_union_agg(name)) for name in sketch_columns)
        heard = heard.where(~to_hub).union(
            heard.where(to_hub).groupBy("friend_id").agg(*unions)
        )

    def collect_sketches(cols: Columns) -> dict:
        receivers = find_positions(cols["user_id"], cols["friend_id"])
        offsets = pa.array(
            np.cumsum(np.bincount(receivers + 1, minlength=len(cols["user_id"]) + 1)),
            pa.int32(),
        )
        order = ascending(receivers)
        empty = pa.array([], pa.binary())
        return {
            name: pa.ListArray.from_arrays(offsets, cols.get(name, empty).take(order))
            for name in sketch_columns
        }

    blocks = plan_blocks(users.sparkSession, graph.arc_count, _BLOCKS_PER_TASK)
    messages = blocks.dealt(users, "user_id").union(blocks.dealt(heard, "friend_id"))
    schema = (
        f"{users.schema.toNullable().toDDL()}, ball ARRAY<BINARY>, rare ARRAY<BINARY>"
    )
    union_sql = "aggregate({}, binary(NULL), (merged, one) -> coalesce(hll_union(merged, one), merged, one))"
    return blocks.rows(collect_sketches, schema, messages).withColumns(
        {name: expr(union_sql.format(name)) for name in sketch_columns}
    )


def _distances_from_centre(graph: FriendGraph, max_hops: int) -> DataFrame:
    """Return ``user_id, away`` (the hop distance) for users within ``max_hops`` of the highest-degree user."""
    levels = [materialize(top_by_degree(graph).selectExpr("user_id", "0 AS away"))]
    with relay(graph.arcs, graph.hubs, graph.arc_count) as send:
        while len(levels) <= max_hops and row_count(levels[-1]):
            candidates = send(levels[-1]).selectExpr(
                "friend_id AS user_id", "away + 1 AS away"
            )
            min_distances = (
                union_all([candidates, *levels[-2:]])
                .groupBy("user_id")
                .agg(F.min("away").alias("away"))
            )
            levels.append(materialize(min_distances.where(col("away") == len(levels))))
    return union_all(levels)


def _centre_sketches(distances: DataFrame, max_hops: int, precision: int) -> Column:
    """Return an array of sketches of the users within 0, 1, ... ``max_hops`` hops of the centre."""
    level_sketches = distances.groupBy("away").agg(
        hll_sketch_agg("user_id", precision).alias("ring")
    )
    cumulative = (
        level_sketches.withColumn(
            "radius", expr(f"explode(sequence(away, {max_hops}))")
        )
        .groupBy("radius")
        .agg(hll_union_agg("ring").alias("ball"))
        .select("radius", hll_union("ball", "ball"))
    )
    return array(
        *(lit(bytes(sketch)) for _, sketch in sorted(cumulative.collect()))
    ).cast("array<binary>")
