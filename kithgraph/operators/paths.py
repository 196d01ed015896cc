"""Shortest paths in the friend graph: multi-source distances, pairwise distances and betweenness."""

import math
from statistics import mean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, least, lit, pmod, xxhash64

from kithgraph.operators.brokers import ARCS_PER_TASK, accumulate_dependencies
from kithgraph.operators.graph import FriendGraph, Send, relay
from kithgraph.operators.links import PAIR_COLUMNS
from kithgraph.operators.ordering import numbered, union_all
from kithgraph.operators.skew import HotKeys, lookup
from kithgraph.workspace import materialize, measure, release, row_count

_MAX_HUBS = 16
# Bidirectional search expands both frontiers unless one costs this many times more and exceeds _TRIVIAL_COST.
_COST_RATIO = 3
_TRIVIAL_COST = 32
_INITIAL_SOURCES = 128
# Each arc stores two bits per source, so larger source sets are split into batches of this size.
_SOURCES_PER_SEARCH = 768
# Small samples underestimate their error, so the next sample size is scaled up by this factor.
_SOURCE_MARGIN = 1.4


def top_by_degree(graph: FriendGraph, k: int = 1) -> DataFrame:
    """Return ``user_id, friend_count`` for the ``k`` highest-degree users, breaking ties by lowest id."""
    return graph.degrees.orderBy(desc("friend_count"), "user_id").limit(k)


def _bfs_levels(send: Send, sources: DataFrame) -> list[DataFrame]:
    """Run a breadth-first search and return one materialized DataFrame per level; the last is empty.

    In an undirected graph, an already visited neighbour must be in the current or previous level,
    so earlier levels are never rescanned.
    """
    initial_level = sources.selectExpr(
        "user_id AS source_id",
        "user_id",
        "0 AS hops",
        "bigint(NULL) AS via_id",
        "1D AS paths",
    )
    levels = [materialize(initial_level)]
    while row_count(levels[-1]):
        candidates = send(levels[-1]).selectExpr(
            "source_id",
            "friend_id AS user_id",
            "hops + 1 AS hops",
            "user_id AS via_id",
            "paths",
        )
        visited = (
            level.selectExpr("source_id", "user_id", "-1 AS hops")
            for level in levels[-2:]
        )
        reached = (
            union_all([candidates, *visited])
            .groupBy("source_id", "user_id")
            .agg(
                expr("min(hops) AS hops"),
                expr("min(via_id) AS via_id"),
                expr("sum(paths) AS paths"),
            )
        )
        levels.append(materialize(reached.where("hops > 0")))
    return levels


def distances_from(graph: FriendGraph, sources: DataFrame) -> DataFrame:
    """Return ``source_id, user_id, hops, via_id, paths`` for every user reachable from each source.

    ``via_id`` is the lowest-id predecessor on a shortest path, and ``paths`` counts the shortest paths.
    """
    with relay(graph.arcs, graph.hubs, graph.arc_count) as send:
        return union_all(_bfs_levels(send, sources))


def pair_distances(graph: FriendGraph, pairs: DataFrame) -> DataFrame:
    """Return ``user_a, user_b, hops`` for distinct pairs of different users.

    Disconnected pairs have null ``hops`` or are omitted.

    One BFS per hub, shared by all pairs, gives an upper bound: the shortest path through a hub.
    Any shorter path must avoid the hubs, so the bidirectional search excludes them and stops as
    soon as it cannot improve on that bound.
    """
    # A hub's degree is so high that expanding through it would cost more than one BFS from it.
    hubs = top_by_degree(graph, _MAX_HUBS).where(
        f"pow(friend_count, 2) > {graph.arc_count}"
    )
    hubs = materialize(hubs.unionByName(top_by_degree(graph)).distinct())
    bounds = materialize(_hub_distance_bounds(hubs, graph, materialize(pairs)))
    non_hubs = graph.degrees.join(hubs, "user_id", "left_anti")
    search_results = _bidirectional_search(
        graph.hubs.at_both_ends(graph.edges.select(*PAIR_COLUMNS), non_hubs),
        bounds.where("open"),
    )
    return union_all(
        [bounds.where("NOT open").select(*PAIR_COLUMNS, "hops"), *search_results]
    )


def _hub_distance_bounds(
    hubs: DataFrame, graph: FriendGraph, pairs: DataFrame
) -> DataFrame:
    """Bound the distance of each pair whose users both have friends, using the hubs as landmarks.

    ``hops`` is the shortest distance through a hub, and ``open`` is true if a shorter path may exist.
    By the triangle inequality, the difference between two users' distances to a hub is a lower bound.
    A pair is disconnected if a hub reaches only one of its users.
    """
    hub_distances = (
        distances_from(graph, hubs)
        .groupBy("user_id")
        .agg(expr("map_from_entries(collect_list(struct(source_id, hops))) AS away"))
    )
    users = materialize(graph.degrees.join(hub_distances, "user_id", "left"))

    def bound_sql(agg_func: str, term: str) -> str:
        return f"{agg_func}(map_values(map_zip_with(away_a, away_b, (id, a, b) -> {term})))"

    upper_bound = bound_sql("array_min", "a + b")
    lower_bound = bound_sql("array_max", "abs(a - b)")
    return (
        HotKeys.find(pairs, *PAIR_COLUMNS)
        .at_both_ends(pairs, users)
        .selectExpr(
            *PAIR_COLUMNS,
            "friend_count_a",
            "friend_count_b",
            f"{upper_bound} AS hops",
            f"coalesce({lower_bound} < {upper_bound}, away_a IS NULL AND away_b IS NULL) AS open",
        )
    )


def _bidirectional_search(edges: DataFrame, pairs: DataFrame) -> list[DataFrame]:
    """Update each pair's ``hops`` to its distance along ``edges``, if that is shorter.

    ``visited`` has one row per pair and user in the last two levels of either search, with the distances
    ``from_a`` and ``from_b``. The frontier with the lower total degree is always expanded.
    """
    arcs = materialize(
        edges.selectExpr(
            "stack(2, user_a, user_b, friend_count_b, user_b, user_a, friend_count_a)"
            " AS (user_id, friend_id, onward)"
        )
    )
    visited = materialize(
        pairs.selectExpr(
            *PAIR_COLUMNS,
            "hops",
            "0 AS depth_a",
            "0 AS depth_b",
            "stack(2, user_a, 0, NULL, friend_count_a, user_b, NULL, 0, friend_count_b)"
            " AS (user_id, from_a, from_b, cost)",
        )
    )
    finished = []
    while True:
        status, metrics = measure(
            _search_status(visited), open="count_if(step_a OR step_b)"
        )
        finished.append(
            status.where("NOT (step_a OR step_b)").select(*PAIR_COLUMNS, "hops")
        )
        if not metrics["open"]:
            release(visited, arcs)
            return finished
        expanded = materialize(
            _expand_frontiers(visited, status.where("step_a OR step_b"), arcs)
        )
        release(visited)
        visited = expanded


def _search_status(visited: DataFrame) -> DataFrame:
    """Return each pair's best ``hops`` so far and which frontiers to expand (neither once it is final)."""

    def also_expand_sql(side: str, other: str) -> str:
        return f"(spare > 1 AND cost_{side} <= greatest({_COST_RATIO} * cost_{other}, {_TRIVIAL_COST}))"

    return (
        visited.groupBy(*PAIR_COLUMNS, "hops", "depth_a", "depth_b")
        .agg(
            expr("min(from_a + from_b) AS met"),
            expr("sum(if(from_a = depth_a, cost, 0)) AS cost_a"),
            expr("sum(if(from_b = depth_b, cost, 0)) AS cost_b"),
        )
        .withColumn("hops", least("hops", "met"))
        .withColumn("spare", expr("coalesce(hops - 1 - depth_a - depth_b, 2)"))
        .withColumn("open", expr("spare > 0 AND cost_a > 0 AND cost_b > 0"))
        .selectExpr(
            *PAIR_COLUMNS,
            "hops",
            f"open AND (cost_a <= cost_b OR {also_expand_sql('a', 'b')}) AS step_a",
            f"open AND (cost_b < cost_a OR {also_expand_sql('b', 'a')}) AS step_b",
        )
    )


def _expand_frontiers(
    visited: DataFrame, active_pairs: DataFrame, arcs: DataFrame
) -> DataFrame:
    state_columns = [*PAIR_COLUMNS, "hops", "depth_a", "depth_b"]
    active = lookup(visited, active_pairs.drop("hops"), PAIR_COLUMNS).withColumns(
        {f"depth_{side}": expr(f"depth_{side} + int(step_{side})") for side in "ab"}
    )
    frontier = active.selectExpr(
        *state_columns,
        "user_id",
        *(
            f"if(step_{side} AND from_{side} = depth_{side} - 1, depth_{side}, NULL) AS from_{side}"
            for side in "ab"
        ),
    ).where("from_a IS NOT NULL OR from_b IS NOT NULL")
    candidates = (
        HotKeys.find(visited, "user_id")
        .lookup(frontier, arcs, "user_id")
        .selectExpr(
            *state_columns, "friend_id AS user_id", "from_a", "from_b", "onward AS cost"
        )
    )
    return (
        candidates.unionByName(active.select(*candidates.columns))
        .groupBy(*state_columns, "user_id")
        .agg(*(F.min(name).alias(name) for name in ("from_a", "from_b", "cost")))
        .where("from_a >= depth_a - 1 OR from_b >= depth_b - 1")
    )


def estimate_betweenness(
    graph: FriendGraph, relative_error: float = 0.1, top_n: int = 50
) -> DataFrame:
    """Estimate betweenness centrality, returning ``user_id, friend_count, betweenness, standard_error``.

    Each pair contributes the fraction of its shortest paths that pass through a user. Sources are sampled
    by hash and their totals are scaled to the full graph. The sample grows until the mean relative standard
    error of the ``top_n`` highest estimates is at most ``relative_error``. With ``relative_error=0``, every
    user is a source and the result is exact.
    """
    user_count = graph.user_count
    if not user_count:
        return graph.degrees.selectExpr(
            "*", "0D AS betweenness", "0D AS standard_error"
        )
    bucket = pmod(xxhash64("user_id"), lit(user_count))
    totals = graph.degrees.selectExpr("*", "0D AS credit", "0D AS square")
    sample_size = 0
    bucket_start = 0
    bucket_end = _INITIAL_SOURCES if relative_error else user_count
    with relay(
        graph.arcs, graph.hubs, graph.arc_count, graph.tasks(ARCS_PER_TASK)
    ) as send:
        depths = union_all(_bfs_levels(send, top_by_degree(graph))).select(
            "user_id", "hops"
        )
        edge_depths = graph.hubs.at_both_ends(graph.edges, depths, "left")
        depth_deltas = materialize(
            edge_depths.selectExpr(*PAIR_COLUMNS, "zeroifnull(hops_b - hops_a) AS rise")
        )
        while True:
            sources = materialize(
                graph.degrees.where((bucket >= bucket_start) & (bucket < bucket_end))
            )
            sample_size, bucket_start = sample_size + row_count(sources), bucket_end
            indexed_sources = numbered(sources, "user_id", "place")
            for batch_start in range(1, row_count(sources) + 1, _SOURCES_PER_SEARCH):
                batch = indexed_sources.selectExpr(
                    "user_id", f"place - {batch_start} AS number"
                )
                batch = materialize(
                    batch.where(col("number").between(0, _SOURCES_PER_SEARCH - 1))
                )
                totals = accumulate_dependencies(
                    graph, send, depth_deltas, batch, totals
                )
            unscaled_error = f"sqrt(greatest(square - credit * credit / {max(sample_size, 1)}, 0) * {1 - sample_size / user_count!r}D)"
            scale = f"{user_count / max(sample_size, 1)!r}D"
            estimates = totals.selectExpr(
                "user_id",
                "friend_count",
                f"credit * {scale} AS betweenness",
                f"{unscaled_error} * {scale} AS standard_error",
            )
            top_rows = (
                estimates.where("betweenness > 0")
                .orderBy(desc("betweenness"), "user_id")
                .take(top_n)
            )
            error = mean(
                [row.standard_error / row.betweenness for row in top_rows] or [0]
            )
            if error <= relative_error:
                return estimates
            # The error scales with 1 / sqrt(sample_size), with a finite population correction.
            required_size = 1 / (
                (relative_error / error) ** 2 * (1 / sample_size - 1 / user_count)
                + 1 / user_count
            )
            bucket_end = math.ceil(_SOURCE_MARGIN * max(required_size, bucket_start))
