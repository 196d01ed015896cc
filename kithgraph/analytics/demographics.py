"""Friendship statistics by age and location. States and cities are compared without normalization.

Medians are exact: Spark keeps one count per distinct age, so the aggregation buffer is small for any group.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    median,
)

from kithgraph.functions.dates import age_on, next_birthday
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.links import distinct_links
from kithgraph.operators.mutual import youngest_friend_rows
from kithgraph.operators.ordering import top_per_group, union_all
from kithgraph.operators.profiles import profile_ages, profile_states
from kithgraph.operators.skew import HotKeys
from kithgraph.workspace import materialize


def compute_friend_age_stats(
    links: DataFrame, profiles: DataFrame, as_of: date
) -> DataFrame:
    """Return each friend list's length, number of friends with a known age, min, max, mean and
    median age, and youngest friend."""
    friend_ages = profiles.where("birth_date IS NOT NULL").select(
        col("user_id").alias("friend_id"),
        "birth_date",
        age_on("birth_date", as_of).alias("age"),
    )
    youngest_expr = "min_by(friend_id, struct(-unix_date(birth_date), friend_id))"
    return (
        HotKeys.find(links, "friend_id")
        .lookup(distinct_links(links), friend_ages, "friend_id", "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("listed"),
            count("age").alias("aged"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
            avg("age").alias("mean_age"),
            median("age").alias("median_age"),
            expr(f"{youngest_expr} FILTER (WHERE age IS NOT NULL) AS youngest_id"),
        )
    )


def rank_by_youngest_friend_age_per_state(
    links: DataFrame, profiles: DataFrame, as_of: date, k: int = 10
) -> DataFrame:
    """Return the top ``k`` users by minimum friend age in each state, including the null state."""
    min_friend_ages = youngest_friend_rows(links, profiles, as_of)
    return top_per_group(
        min_friend_ages, "state", [desc("min_friend_age"), "user_id"], k
    ).select(
        "user_id", "state", "place", "first_name", "street", "city", "min_friend_age"
    )


def compute_state_pair_density(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Compute friendships per pair of states, as a fraction of the possible pairs of their residents."""
    states = profile_states(profiles)
    resident_counts = materialize(states.groupBy("state").count())
    return (
        graph.hubs.at_both_ends(graph.edges, states)
        .groupBy(least("state_a", "state_b"), greatest("state_a", "state_b"))
        .count()
        .toDF("state_a", "state_b", "friendships")
        .join(resident_counts.toDF("state_a", "users_a"), "state_a")
        .join(resident_counts.toDF("state_b", "users_b"), "state_b")
        .selectExpr(
            "state_a",
            "state_b",
            "friendships",
            "users_a",
            "users_b",
            "friendships / (users_a * if(state_a = state_b, (users_a - 1) / 2, users_b))"
            " AS connectedness",
        )
    )


def build_age_band_matrix(
    graph: FriendGraph, profiles: DataFrame, as_of: date, band_years: int = 10
) -> DataFrame:
    """Count friendships in both directions, grouped by the age bands of the two users."""
    band_stats = (
        graph.hubs.at_both_ends(graph.edges, profile_ages(profiles, as_of))
        .selectExpr("stack(2, age_a, age_b, age_b, age_a) AS (own, other)")
        .groupBy(
            expr(f"own - pmod(own, {band_years}) AS user_band"),
            expr(f"other - pmod(other, {band_years}) AS friend_band"),
        )
        .agg(expr("count(1) AS links"), expr("avg(abs(own - other)) AS mean_gap"))
    )
    band_share = col("links") / F.sum("links").over(Window.partitionBy("user_band"))
    return band_stats.select(
        "user_band", "friend_band", "links", band_share.alias("band_share"), "mean_gap"
    )


def summarize_friend_states(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Return each user's count of friends with a known state, their most common state, and the in-state share."""
    states = profile_states(profiles)
    friend_states = graph.hubs.lookup(graph.arcs, states, "user_id").selectExpr(
        "friend_id AS user_id", "state", "false AS own"
    )
    return (
        union_all([friend_states, states.withColumn("own", lit(True))])
        .groupBy("user_id", "state")
        .agg(expr("count_if(NOT own) AS friends"), expr("bool_or(own) AS home"))
        .groupBy("user_id")
        .agg(
            expr("sum(friends) AS located"),
            expr("count_if(friends > 0) AS state_count"),
            expr("min_by(state, struct(-friends, state)) AS main_state"),
            expr("try_divide(max(friends), sum(friends)) AS main_share"),
            expr(
                "try_divide(sum(friends) FILTER (WHERE home), sum(friends)) AS own_share"
            ),
        )
        .where("located > 0")
    )


def rollup_by_location(
    graph: FriendGraph, profiles: DataFrame, as_of: date
) -> DataFrame:
    """Roll up user, friend and age statistics at each ``grain``: ``city``, ``state`` and ``all``."""
    residents = profiles.select(
        "user_id", "state", "city", age_on("birth_date", as_of).alias("age")
    ).join(graph.degrees, "user_id", "left")
    # A rollup of empty input has no grand total, so add a placeholder row that affects no aggregate.
    placeholder = profiles.sparkSession.range(1).selectExpr("bigint(NULL) AS user_id")
    totals = (
        union_all([residents, placeholder])
        .rollup("state", "city")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS grain"
            ),
            expr("count(user_id) AS user_count"),
            expr("count(user_id) - count(friend_count) AS friendless"),
            expr(
                "try_divide(zeroifnull(sum(friend_count)), count(user_id)) AS mean_friends"
            ),
            expr("avg(age) AS mean_age"),
            expr("median(age) AS median_age"),
        )
    )
    totals = totals.where("user_count > 0 OR grain = 'all'")
    return totals.select("grain", *(name for name in totals.columns if name != "grain"))


def find_upcoming_birthdays(
    graph: FriendGraph, profiles: DataFrame, start_date: date, days: int = 7
) -> DataFrame:
    """Return each user's friends with a birthday in the ``days`` from ``start_date``, and their new age."""
    upcoming_birthdays = (
        profiles.withColumn("birthday", next_birthday("birth_date", start_date))
        .where(col("birthday") < lit(start_date + timedelta(days=days)))
        .selectExpr(
            "user_id AS friend_id",
            "first_name",
            "birthday",
            "year(birthday) - year(birth_date) AS turning",
        )
        .where("turning > 0")
    )
    reminders = graph.hubs.lookup(graph.arcs, upcoming_birthdays, "friend_id")
    return reminders.select("user_id", *upcoming_birthdays.columns)
