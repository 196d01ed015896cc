"""Jobs that read the export files and write the four text reports.

Each job rejects an existing output directory, raises on failure, and otherwise returns the number
of lines written. With ``on_bad_id="fail"``, an invalid id raises ``BadIdError`` before any write.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kithgraph import folders
from kithgraph.functions.labels import format_friend_labels
from kithgraph.operators import mutual
from kithgraph.sources.exports import OnBadId, read_links, read_profiles
from kithgraph.sources.results import read_result, write_result
from kithgraph.workspace import materialize, scratch_scope


def write_mutual_friends(
    spark: SparkSession, adjacency: str, output: str, on_bad_id: OnBadId = "fail"
) -> int:
    """Write the mutual friends of every linked pair as ``a,b<TAB>id,id``."""
    folders.require_absent(spark, output)
    with scratch_scope():
        links = read_links(spark, adjacency, on_bad_id)
        return write_result(mutual.mutual_friends(links), output, "pair_list")


def write_top_pairs(
    spark: SparkSession,
    adjacency: str,
    intermediate: str,
    output: str,
    k: int = 10,
    on_bad_id: OnBadId = "fail",
) -> int:
    """Stage mutual friend counts (``a,b<TAB>n``) in ``intermediate``, then write the top ``k`` by rank."""
    folders.require_absent(spark, intermediate, output)
    with scratch_scope():
        links = read_links(spark, adjacency, on_bad_id)
        write_result(mutual.mutual_counts(links), intermediate, "pair_count")
    return write_result(rank_saved_pairs(spark, intermediate, k), output, "pair_count")


def rank_saved_pairs(spark: SparkSession, counts_path: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` pairs from saved pair counts. Requires a success marker."""
    folders.require_success_marker(spark, counts_path)
    return mutual.top_pairs(read_result(spark, counts_path, "pair_count"), k)


def write_pair_profiles(
    spark: SparkSession,
    one: int,
    other: int,
    adjacency: str,
    profiles: str,
    output: str,
    on_bad_id: OnBadId = "fail",
) -> int:
    """Write ``a,b<TAB>[name:state,...]`` for one pair's mutual friends, or no line if it has none."""
    folders.require_absent(spark, output)
    with scratch_scope():
        links = read_links(spark, adjacency, on_bad_id)
        labels_df = pair_labels(
            links, read_profiles(spark, profiles, on_bad_id), one, other
        )
        return write_result(labels_df, output, "pair_labels")


def pair_labels(
    links: DataFrame, profiles: DataFrame, one: int, other: int
) -> DataFrame:
    """Return one pair's mutual friends, with ``friends`` formatted as report text."""
    friend_profiles = mutual.mutual_friend_profiles(links, profiles, one, other)
    return friend_profiles.withColumn("friends", format_friend_labels(col("friends")))


def write_youngest_friends(
    spark: SparkSession,
    adjacency: str,
    profiles: str,
    output: str,
    as_of: date | None = None,
    on_bad_id: OnBadId = "fail",
) -> int:
    """Write ``id<TAB>name,street,city,state,age`` with the age of each user's youngest friend.

    Every user with a record in either export gets a line. The value after the tab is empty unless
    the user has both a profile and a friend of known age. ``as_of`` defaults to today.
    """
    folders.require_absent(spark, output)
    with scratch_scope():
        links = materialize(read_links(spark, adjacency, on_bad_id))
        profiles_df = materialize(read_profiles(spark, profiles, on_bad_id))
        all_users = (
            links.select("user_id")
            .unionByName(profiles_df.select("user_id"))
            .distinct()
        )
        min_friend_ages = mutual.youngest_friend_rows(links, profiles_df, as_of)
        return write_result(
            all_users.join(min_friend_ages, "user_id", "left"), output, "user_min_age"
        )


def write_top_users(
    spark: SparkSession,
    adjacency: str,
    profiles: str,
    intermediate: str,
    output: str,
    as_of: date | None = None,
    k: int = 10,
    on_bad_id: OnBadId = "fail",
) -> int:
    """Stage each user's minimum friend age in ``intermediate``, then write the ``k`` users with the
    highest minimum, in rank order and without their ids."""
    folders.require_absent(spark, intermediate, output)
    write_youngest_friends(spark, adjacency, profiles, intermediate, as_of, on_bad_id)
    return write_result(rank_saved_users(spark, intermediate, k), output, "ranked_user")


def rank_saved_users(spark: SparkSession, ages_path: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` users from saved minimum friend ages. Requires a success marker."""
    folders.require_success_marker(spark, ages_path)
    return mutual.top_users(read_result(spark, ages_path, "user_min_age"), k)
