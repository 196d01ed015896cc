"""Enrich users, links and pairs with ages, addresses and names from profiles."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, sort_array

from kithgraph.functions.dates import age_on
from kithgraph.operators.links import LINK_COLUMNS, PAIR_COLUMNS, complete_links
from kithgraph.operators.ordering import latest_per_key
from kithgraph.operators.skew import (
    HotKeys,
    Key,
    input_split_salt,
    lookup,
    prefilter_by_keys,
)
from kithgraph.workspace import materialize, row_count

ADDRESS_COLUMNS = ["first_name", "street", "city", "state"]


def deduplicate_users(df: DataFrame, order_by: Key) -> DataFrame:
    """Deduplicate by ``user_id``, keeping the row with the greatest ``order_by`` value."""
    return latest_per_key(df, "user_id", order_by)


def profile_addresses(profiles: DataFrame) -> DataFrame:
    return profiles.select("user_id", *ADDRESS_COLUMNS)


def profile_ages(profiles: DataFrame, as_of: date) -> DataFrame:
    """Return ``user_id, age`` for profiles with a non-null birth date."""
    return profiles.where("birth_date IS NOT NULL").select(
        "user_id", age_on("birth_date", as_of).alias("age")
    )


def profile_states(profiles: DataFrame) -> DataFrame:
    """Return ``user_id, state`` for profiles with a non-null state."""
    return profiles.where("state IS NOT NULL").select("user_id", "state")


def attach_user_profiles(
    users: DataFrame, profiles: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each user's name and address onto a DataFrame with one row per user."""
    return users.join(profile_addresses(profiles), "user_id", how)


def attach_friend_ages(links: DataFrame, ages: DataFrame) -> DataFrame:
    """Add ``friend_age`` to each link, dropping links whose friend has no known age."""
    return HotKeys.find(links, "friend_id").lookup(
        complete_links(links).select(*LINK_COLUMNS),
        ages.selectExpr("user_id AS friend_id", "age AS friend_age"),
        "friend_id",
        spread_by=input_split_salt(),
    )


def min_friend_age(links_with_ages: DataFrame) -> DataFrame:
    """Return ``user_id, min_friend_age``, the age of each user's youngest listed friend."""
    return links_with_ages.groupBy("user_id").agg(
        F.min("friend_age").alias("min_friend_age")
    )


def attach_friend_profiles(mutual_friends: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add a ``friend`` struct with the id, name and state of each ``shared_id``, or null if it has no profile."""
    friends = profiles.selectExpr(
        "user_id AS shared_id", "struct(user_id, first_name, state) AS friend"
    )
    mutual_friends = materialize(mutual_friends)
    filtered_friends = prefilter_by_keys(
        friends, mutual_friends.select("shared_id"), row_count(mutual_friends)
    )
    return lookup(mutual_friends, filtered_friends, "shared_id", "left")


def collect_friend_profiles(friend_profiles: DataFrame) -> DataFrame:
    """Aggregate each pair into ``mutual_count`` (all rows) and ``friends`` (non-null profiles sorted by id)."""
    return friend_profiles.groupBy(*PAIR_COLUMNS).agg(
        count("*").alias("mutual_count"),
        sort_array(collect_list("friend")).alias("friends"),
    )
