"""Summary statistics for the network's size, structure and growth.

Ranks and running totals are computed over histograms or months, never over users. Counts that sum to m
have at most sqrt(2m) distinct values, so a histogram fits in a single task at any scale.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from kithgraph.functions.dates import age_on, utc_month
from kithgraph.operators.graph import FriendGraph, ListGraph
from kithgraph.operators.links import both_directions, timed_friendships
from kithgraph.operators.mutual import graph_mutual_counts
from kithgraph.operators.ordering import union_all
from kithgraph.operators.skew import HotKeys, lookup
from kithgraph.operators.triangles import triangles
from kithgraph.workspace import materialize, measure


def summarize_network(network: ListGraph) -> DataFrame:
    """Return a one-row summary of users, links, friendships, reciprocity, triangles, wedges and transitivity."""
    triangle_count = triangles(network.friends).selectExpr("count(1) AS triangles")
    totals = union_all([network.link_counts, triangle_count]).selectExpr(
        "count(user_id) AS user_count",
        "coalesce(sum(lists), 0) AS link_count",
        "coalesce(sum(friend_count), 0) DIV 2 AS friendships",
        "coalesce(max(friend_count), 0) AS max_friends",
        "sum(triangles) AS triangles",
        "coalesce(sum(friend_count * (friend_count - 1) DIV 2), 0) AS wedges",
    )
    return totals.selectExpr(
        "user_count",
        "link_count",
        "friendships",
        "try_divide(2 * friendships, link_count) AS reciprocity",
        "max_friends",
        "triangles",
        "wedges",
        "try_divide(3 * triangles, wedges) AS transitivity",
    )


def degrees(network: ListGraph, profiles: DataFrame) -> DataFrame:
    """Return the out-degree, in-degree, friend count, popularity rank and friends' mean friend count
    for every user with a link or a profile."""
    counts = network.link_counts.join(
        profiles.select("user_id"), "user_id", "full"
    ).fillna(0)
    users, metrics = measure(counts, most_friends="max(friend_count)")
    hubs = HotKeys.from_sizes(users, "user_id", "friend_count", metrics["most_friends"])
    mean_neighbour_degrees = (
        hubs.lookup(
            both_directions(network.pairs.where("reciprocal")), users, "user_id"
        )
        .groupBy("friend_id")
        .avg("friend_count")
        .toDF("user_id", "mean_friend_count")
    )
    cumulative_count = F.sum("count").over(Window.orderBy(desc("listed_by")))
    ranks = (
        users.groupBy("listed_by")
        .count()
        .select(
            "listed_by", (cumulative_count - col("count") + 1).alias("popularity_rank")
        )
    )
    return (
        lookup(users, ranks, "listed_by")
        .join(mean_neighbour_degrees, "user_id", "left")
        .select(*users.columns, "popularity_rank", "mean_friend_count")
    )


def compute_distributions(network: ListGraph) -> DataFrame:
    """Compute histograms of ``list_length``, ``listed_by`` and ``mutual_count``, with upper-tail shares."""
    values_by_metric = {
        "list_length": network.lists.heads.select("size"),
        "listed_by": network.links.groupBy("friend_id").count().select("count"),
        "mutual_count": graph_mutual_counts(network).select("mutual_count"),
    }
    histogram = (
        union_all(
            df.select(lit(name), "*").toDF("measure", "amount")
            for name, df in values_by_metric.items()
        )
        .groupBy("measure", "amount")
        .agg(count("*").alias("frequency"))
    )
    metric_window = Window.partitionBy("measure")
    tail_count = F.sum("frequency").over(metric_window.orderBy(desc("amount")))
    return histogram.withColumn(
        "share_at_least", tail_count / F.sum("frequency").over(metric_window)
    )


def compute_monthly_growth(links: DataFrame) -> DataFrame:
    """Count new friendships and users making their first friend per UTC month, with running totals."""
    dated_edges = timed_friendships(links).where("started_at IS NOT NULL")
    edge_months = materialize(
        dated_edges.select("user_a", "user_b", utc_month("started_at").alias("month"))
    )
    first_months = (
        both_directions(edge_months, "month")
        .groupBy("user_id")
        .agg(F.min("month").alias("month"))
    )
    cumulative_window = Window.orderBy("month_start")
    return (
        union_all([edge_months, first_months])
        .groupBy(col("month").alias("month_start"))
        .agg(
            count("user_a").alias("new_friendships"),
            count("user_id").alias("new_users"),
        )
        .withColumn(
            "total_friendships", F.sum("new_friendships").over(cumulative_window)
        )
        .withColumn("total_users", F.sum("new_users").over(cumulative_window))
        .withColumn("mean_friends", expr("2 * total_friendships / total_users"))
    )


def compute_assortativity(
    graph: FriendGraph, profiles: DataFrame, as_of: date
) -> DataFrame:
    """Compute assortativity by ``friend_count``, ``age`` and ``state``, from -1 to 1 (Newman, 2003).

    Only friendships with the trait at both endpoints count. ``coefficient`` is null if the trait is constant.
    """
    demographics = profiles.select(
        "user_id", age_on("birth_date", as_of).alias("age"), "state"
    )
    traits = materialize(graph.degrees.join(demographics, "user_id", "left"))
    edge_traits = materialize(graph.hubs.at_both_ends(graph.edges, traits))

    def get_directed_pairs(trait: str) -> DataFrame:
        stack_expr = (
            f"stack(2, {trait}_a, {trait}_b, {trait}_b, {trait}_a) AS (own, other)"
        )
        return edge_traits.selectExpr(stack_expr).dropna()

    numeric_coefficients = (
        get_directed_pairs(trait).selectExpr(
            f"'{trait}' AS trait",
            "count(1) DIV 2 AS friendships",
            "try_divide(covar_pop(own, other), var_pop(own)) AS coefficient",
        )
        for trait in ("friend_count", "age")
    )
    state_coefficient = (
        get_directed_pairs("state")
        .groupBy("own")
        .agg(expr("count(1) AS ends"), expr("count_if(own = other) AS alike"))
        .selectExpr(
            "coalesce(sum(ends), 0) DIV 2 AS friendships",
            "sum(alike) / sum(ends) AS observed",
            "sum(pow(ends, 2)) / pow(sum(ends), 2) AS expected",
        )
        .selectExpr(
            "'state' AS trait",
            "friendships",
            "try_divide(observed - expected, 1 - expected) AS coefficient",
        )
    )
    return union_all([*numeric_coefficients, state_coefficient])
