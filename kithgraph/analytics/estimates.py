"""Estimates from samples and mergeable sketches, for metrics too expensive to compute exactly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_union,
    hll_union_agg,
    percentile_approx,
)

from kithgraph.functions.dates import utc_month
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.links import LINK_COLUMNS, complete_links, timed_friendships
from kithgraph.operators.ordering import numbered, union_all
from kithgraph.operators.profiles import profile_states
from kithgraph.operators.reach import estimate_reach, sketch_size
from kithgraph.operators.skew import HotKeys, input_split_salt
from kithgraph.operators.triangles import estimate_triangles


def estimate_triangle_count(graph: FriendGraph) -> DataFrame:
    """Return one row with ``friendships``, estimated ``triangles``, and mean common friends per friendship."""
    return graph.edges.selectExpr(
        "count(1) AS friendships", f"{estimate_triangles(graph)}L AS triangles"
    ).withColumn("mean_common", expr("try_divide(3 * triangles, friendships)"))


def estimate_neighbourhood_sizes(graph: FriendGraph) -> DataFrame:
    """Return each user's friend count and number of other users within two and three hops (about 3% error)."""
    return estimate_reach(graph, 3).selectExpr(
        "user_id",
        "within[0] AS friend_count",
        "within[1] AS within_two",
        "within[2] AS within_three",
    )


def estimate_distance_distribution(graph: FriendGraph, max_hops: int = 8) -> DataFrame:
    """Estimate the cumulative count and share of user pairs within each number of ``hops``."""
    user_count = graph.user_count
    reach_by_hop = estimate_reach(graph, max_hops).selectExpr(
        "posexplode(within) AS (id, reached)"
    )
    return (
        union_all([reach_by_hop, graph.edges.sparkSession.range(max_hops)])
        .groupBy(expr("int(id + 1) AS hops"))
        .agg(expr("coalesce(sum(reached / 2), 0) AS pairs"))
        .selectExpr(
            "hops",
            f"{user_count}L AS user_count",
            "pairs",
            f"try_divide(pairs, {user_count * (user_count - 1) / 2!r}D) AS pair_share",
        )
    )


def estimate_reciprocation_delays(
    links: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate percentiles of the seconds until a link is reciprocated, by month of the initial link."""
    delays = (
        timed_friendships(links)
        .where("offered_at IS NOT NULL")
        .select(
            utc_month("offered_at").alias("month_start"),
            expr("(unix_micros(started_at) - unix_micros(offered_at)) / 1e6 AS delay"),
        )
    )
    percentiles = percentile_approx("delay", [0.5, 0.9, 0.99], round(1 / rank_error))
    return (
        delays.groupBy("month_start")
        .agg(count("*").alias("friendships"), percentiles.alias("at"))
        .selectExpr(
            "month_start", "friendships", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def audience_sketches(
    links: DataFrame, profiles: DataFrame, precision: int = 14
) -> DataFrame:
    """Return ``state, sketch``: an HLL sketch of the ids residents list, in at most ``2 ** precision`` bytes."""
    links_with_state = HotKeys.find(links, "user_id").lookup(
        complete_links(links).select(*LINK_COLUMNS),
        profile_states(profiles),
        "user_id",
        spread_by=input_split_salt(),
    )
    return links_with_state.groupBy("state").agg(
        hll_sketch_agg("friend_id", precision).alias("sketch")
    )


def estimate_combined_audience(sketches: DataFrame, states: list[str]) -> DataFrame:
    """Return one row with the approximate distinct count of ids listed by residents of any of ``states``."""
    merged = sketches.where(col("state").isin(states)).agg(
        hll_union_agg("sketch").alias("all")
    )
    return merged.select(sketch_size("all").alias("audience"))


def estimate_pairwise_audiences(sketches: DataFrame) -> DataFrame:
    """Estimate the audience of each state and of each pair of states combined, using only their sketches.

    Pairs are generated from row numbers and then joined to the sketches, so the cost scales with the output.
    """
    numbered_sketches = numbered(sketches.select("state"), "state", "number").join(
        sketches, "state"
    )
    return (
        numbered_sketches.selectExpr(
            "state AS state_b",
            "sketch AS sketch_b",
            "explode(sequence(1, number)) AS number",
        )
        .join(
            numbered_sketches.selectExpr(
                "state AS state_a", "sketch AS sketch_a", "number"
            ),
            "number",
        )
        .select(
            "state_a",
            "state_b",
            sketch_size(hll_union("sketch_a", "sketch_b")).alias("audience"),
        )
    )
