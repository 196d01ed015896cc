"""The four core reports and their intermediate steps, as typed tables built from the Parquet stores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgraph.jobs.reports import pair_labels
from kithgraph.operators import mutual
from kithgraph.operators.links import distinct_links
from kithgraph.operators.profiles import (
    attach_friend_ages,
    min_friend_age,
    profile_ages,
)
from kithgraph.plans import REPORT_DATE
from kithgraph.plans.inputs import links, profiles
from kithgraph.sources.exports import parse_links
from kithgraph.sources.tables import read_table
from kithgraph.workspace import frees_scratch


@frees_scratch
def mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mutual friends of each linked pair as an array of ids."""
    return mutual.mutual_friends(links(spark, data_dir))


@frees_scratch
def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mutual friends of each linked pair, including pairs with none."""
    return mutual.mutual_counts(links(spark, data_dir))


@frees_scratch
def top_mutual_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pairs with the most mutual friends."""
    return mutual.top_mutual_pairs(links(spark, data_dir))


@frees_scratch
def mutual_friend_profiles(
    spark: SparkSession, data_dir: str, one: int = 0, other: int = 1
) -> DataFrame:
    """Return the names and states of the given pair's mutual friends."""
    return pair_labels(links(spark, data_dir), profiles(spark, data_dir), one, other)


@frees_scratch
def min_friend_ages(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the minimum age in each user's friend list."""
    ages = profile_ages(profiles(spark, data_dir), as_of)
    return min_friend_age(attach_friend_ages(links(spark, data_dir), ages))


@frees_scratch
def top_users_by_min_friend_age(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the ten users with the highest minimum friend age, with their addresses."""
    tables = links(spark, data_dir), profiles(spark, data_dir)
    return mutual.top_users_by_min_friend_age(*tables, as_of)


@frees_scratch
def exported_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the adjacency export into the link store's schema and deduplicate the links."""
    return distinct_links(
        parse_links(read_table(spark, data_dir, "adjacency_lines"), "drop")
    )
