"""Triangle enumeration, approximate triangle counting and 4-truss computation.

Each edge is oriented from its lower-degree to its higher-degree vertex (Suri and Vassilvitskii, 2011).
With m edges, out-degree is then at most sqrt(2m), and zero for the largest hub, so each oriented
adjacency list fits in one array and each triangle is found once, from its lowest-ranked vertex.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, bit_xor, explode, expr, xxhash64

from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.links import PAIR_COLUMNS, with_pair
from kithgraph.operators.ordering import union_all
from kithgraph.workspace import materialize, measure, release, row_count

VERTEX_COLUMNS = ["low", "mid", "high"]

_MAX_SUPPORT_TABLES = 12


def _oriented_adjacency(graph: FriendGraph, carry: str | None = None) -> DataFrame:
    """Build degree-oriented adjacency lists as ``user_id, higher``.

    If ``carry`` is set, add ``carried``, a map from friend id to that edge column's value.
    """
    oriented_edges = graph.hubs.at_both_ends(graph.edges, graph.degrees).selectExpr(
        "if(friend_count_a <= friend_count_b, user_a, user_b) AS user_id",
        "if(friend_count_a <= friend_count_b, user_b, user_a) AS friend_id",
        *([carry] if carry else []),
    )
    agg_exprs = ["sort_array(collect_list(friend_id)) AS higher"]
    if carry:
        agg_exprs.append(
            f"map_from_entries(collect_list(struct(friend_id, {carry}))) AS carried"
        )
    return oriented_edges.groupBy("user_id").agg(*map(expr, agg_exprs))


def triangles(graph: FriendGraph, carry: str | None = None) -> DataFrame:
    """Return each triangle once as ``low, mid, high``, with vertices ordered by degree, then id.

    ``carry`` names an edge column to return for each of the three edges, as ``low_mid``,
    ``low_high`` and ``mid_high``.
    """
    adjacency = materialize(_oriented_adjacency(graph, carry))
    low_mid_edges = adjacency.where("size(higher) > 1").withColumn(
        "mid", explode("higher")
    )
    mid_adjacency = adjacency.withColumnsRenamed(
        {"user_id": "mid", "higher": "mid_higher", "carried": "mid_carried"}
    )
    triangles_df = graph.hubs.lookup(
        low_mid_edges, mid_adjacency, "mid", spread_by=xxhash64("user_id")
    ).withColumn("high", explode(array_intersect("higher", "mid_higher")))
    edge_exprs = [
        "carried[mid] AS low_mid",
        "carried[high] AS low_high",
        "mid_carried[high] AS mid_high",
    ]
    return triangles_df.selectExpr(
        "user_id AS low", "mid", "high", *(edge_exprs if carry else [])
    )


def sort_vertices(triangles_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Sort each triangle's vertices by id so that ``user_a < user_b < user_c``."""
    return triangles_df.selectExpr(
        "least(low, mid, high) AS user_a",
        "greatest(least(low, mid), least(greatest(low, mid), high)) AS user_b",
        "greatest(low, mid, high) AS user_c",
        *extra_columns,
    )


def _triangle_edges(sorted_triangles: DataFrame, support: int) -> DataFrame:
    """Expand sorted triangles into edges with the given ``support`` and the opposite vertex as ``thirds``."""
    return sorted_triangles.selectExpr(
        "stack(3, user_a, user_b, user_c, user_a, user_c, user_b, user_b, user_c, user_a)"
        " AS (user_a, user_b, thirds)",
        f"{support}L AS support",
    )


def _aggregate_support(edges: DataFrame) -> DataFrame:
    return edges.groupBy(*PAIR_COLUMNS).agg(
        F.sum("support").alias("support"), bit_xor("thirds").alias("thirds")
    )


def four_truss(graph: FriendGraph) -> DataFrame:
    """Return the 4-truss as ``user_a, user_b, support``: the largest subgraph in which every edge
    belongs to at least two triangles.

    Triangles are not stored. Each edge tracks its triangle count (support) and the XOR of the opposite
    vertices, so an edge with support 1 identifies its remaining triangle. Each iteration removes those
    triangles and writes only the support deltas for their three edges.
    """
    support_tables = [
        materialize(
            _aggregate_support(_triangle_edges(sort_vertices(triangles(graph)), 1))
        )
    ]
    changed = support_tables[0]
    while True:
        removed = sort_vertices(
            changed.where("support = 1")
            .select(*PAIR_COLUMNS, "thirds")
            .toDF(*VERTEX_COLUMNS)
        )
        deltas = materialize(
            _aggregate_support(_triangle_edges(removed.distinct(), -1))
        )
        if not row_count(deltas):
            return (
                _aggregate_support(union_all(support_tables))
                .where("support > 0")
                .drop("thirds")
            )
        if len(support_tables) > _MAX_SUPPORT_TABLES:
            compacted = materialize(_aggregate_support(union_all(support_tables[1:])))
            release(*support_tables[1:])
            support_tables[1:] = [compacted]
        support_tables.append(deltas)
        changed = _aggregate_support(
            union_all(support_tables).join(deltas, PAIR_COLUMNS, "left_semi")
        )


def estimate_triangles(graph: FriendGraph, relative_error: float = 0.01) -> int:
    """Estimate the triangle count with a relative standard error of about ``relative_error``.

    Each triangle is exactly one closed wedge in the oriented adjacency lists. Wedges are sampled by
    index, without enumerating the rest, and the sample rate increases until enough closed wedges are
    found. The number of lookups therefore depends on the target error, not the size of the graph.
    """
    adjacency, metrics = measure(
        _oriented_adjacency(graph).where("size(higher) > 1"),
        wedges="sum(bigint(size(higher)) * (size(higher) - 1) DIV 2)",
    )
    if not metrics["wedges"]:
        return 0
    min_closed = relative_error**-2
    rate = min(1.0, 5 * min_closed / metrics["wedges"])
    while True:
        num_closed = (
            graph.edges.join(_sample_wedges(adjacency, rate), PAIR_COLUMNS)
            .agg(F.sum("count"))
            .first()[0]
            or 0
        )
        if num_closed >= min_closed or rate == 1.0:
            return round(num_closed / rate)
        rate = min(1.0, 2 * rate * min_closed / max(num_closed, 1))


def _sample_wedges(adjacency: DataFrame, rate: float) -> DataFrame:
    """Sample wedges and return the number of samples for each pair of endpoints.

    Systematic sampling takes every ``1 / rate``-th wedge of each adjacency list, from a hashed offset.
    In a list of ``k`` friends, wedge ``n`` pairs the friend at index ``n % k`` with the one
    ``n div k + 1`` positions later, wrapping around.
    """
    sampled_wedges = (
        adjacency.selectExpr(
            "higher",
            "bigint(size(higher)) AS k",
            "pmod(xxhash64(user_id), 1073741824) / 1073741824D AS start",
        )
        .withColumn("draws", expr(f"ceil((k * (k - 1) DIV 2) * {rate!r}D - start)"))
        .where("draws > 0")
        .withColumn("draw", expr("explode(sequence(0, draws - 1))"))
        .withColumn("n", expr(f"floor((draw + start) / {rate!r}D)"))
        .selectExpr(
            "higher[int(n % k)] AS one", "higher[int((n + n DIV k + 1) % k)] AS other"
        )
    )
    return materialize(
        with_pair(sampled_wedges, "one", "other").groupBy(*PAIR_COLUMNS).count()
    )
