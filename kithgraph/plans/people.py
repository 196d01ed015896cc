"""Queries that combine friendships with age, location and other profile fields."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgraph.analytics import demographics
from kithgraph.analytics.duplicates import find_duplicate_profiles
from kithgraph.plans import REPORT_DATE
from kithgraph.plans.inputs import friend_graph, links, profiles
from kithgraph.workspace import frees_scratch


@frees_scratch
def friend_age_stats(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the minimum, maximum, mean and median age in each user's friend list."""
    return demographics.compute_friend_age_stats(
        links(spark, data_dir), profiles(spark, data_dir), as_of
    )


@frees_scratch
def top_youngest_friend_age_by_state(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the ten users with the highest minimum friend age in each state, with their addresses."""
    return demographics.rank_by_youngest_friend_age_per_state(
        links(spark, data_dir), profiles(spark, data_dir), as_of
    )


@frees_scratch
def state_connectedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the friendship count between each pair of states, normalized by their populations."""
    return demographics.compute_state_pair_density(
        friend_graph(spark, data_dir), profiles(spark, data_dir)
    )


@frees_scratch
def age_mixing(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the age mixing matrix of friendships, using ten-year age bands."""
    graph = friend_graph(spark, data_dir)
    return demographics.build_age_band_matrix(graph, profiles(spark, data_dir), as_of)


@frees_scratch
def friends_main_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common state among each user's friends and the share living in the user's own state."""
    return demographics.summarize_friend_states(
        friend_graph(spark, data_dir), profiles(spark, data_dir)
    )


@frees_scratch
def place_rollup(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Roll up user, age and friend metrics by city, by state and overall."""
    return demographics.rollup_by_location(
        friend_graph(spark, data_dir), profiles(spark, data_dir), as_of
    )


@frees_scratch
def upcoming_friend_birthdays(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build a reminder feed of each user's friends with a birthday in the week starting on ``as_of``."""
    graph = friend_graph(spark, data_dir)
    return demographics.find_upcoming_birthdays(graph, profiles(spark, data_dir), as_of)


@frees_scratch
def duplicate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with the same name, address and birth date, and report their friend-list overlap."""
    return find_duplicate_profiles(profiles(spark, data_dir), links(spark, data_dir))
