"""Queries that apply change logs to stored tables, track their history and audit them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgraph.analytics import history
from kithgraph.jobs.erasure import erase_users
from kithgraph.jobs.month_end import publish_month_end
from kithgraph.jobs.quality import audit_links
from kithgraph.jobs.refresh import PairCounts, YoungestFriendAges
from kithgraph.jobs.release import read_release, write_release
from kithgraph.jobs.report_run import read_reports
from kithgraph.jobs.stores import LinkStore, ProfileStore
from kithgraph.plans import REPORT_DATE
from kithgraph.sources.results import write_table
from kithgraph.sources.tables import read_tables, table_path
from kithgraph.workspace import frees_scratch, new_path


@frees_scratch
def link_integrity_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Run eight data quality checks on the stored links and profiles, writing violations to ``output``."""
    links, profiles = read_tables(spark, data_dir, "friend_links", "user_profiles")
    return audit_links(links, profiles, as_of, output or new_path(spark, "offenders"))


@frees_scratch
def merge_friend_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge add and remove events into the link store in daily batches and return the result."""
    links, events = read_tables(spark, data_dir, "friend_links", "friend_events")
    store = LinkStore(spark, output or new_path(spark, "link-store"))
    store.open(links)
    store.merge_days(events)
    return store.read()


@frees_scratch
def upsert_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the profile store in daily batches and return the result."""
    profiles, changes = read_tables(spark, data_dir, "user_profiles", "profile_changes")
    store = ProfileStore(spark, output or new_path(spark, "profile-store"))
    store.open(profiles)
    store.merge_days(changes)
    return store.read()


@frees_scratch
def refresh_mutual_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the friend events and return the pairs whose stored mutual-friend count changed."""
    links, events = read_tables(spark, data_dir, "friend_links", "friend_events")
    output = output or new_path(spark, "pair-counts")
    store = LinkStore(spark, output)
    counts = PairCounts(spark, output)
    store.open(links)
    counts.open(links)
    return counts.apply_events(store, events)


@frees_scratch
def refresh_youngest_friend_age(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Apply the profile changes and return the users whose stored minimum friend age changed."""
    links, profiles, changes = read_tables(
        spark, data_dir, "friend_links", "user_profiles", "profile_changes"
    )
    ages = YoungestFriendAges(spark, output or new_path(spark, "youngest-ages"), as_of)
    ages.open(links, profiles)
    return ages.apply_changes(links, changes)


@frees_scratch
def erase_deleted_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write profiles and links with deleted accounts removed, and return an erasure receipt per account."""
    tables = read_tables(
        spark, data_dir, "profile_changes", "user_profiles", "friend_links"
    )
    return erase_users(*tables, output or new_path(spark, "erased"))


@frees_scratch
def address_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each user's address history with validity intervals."""
    tables = read_tables(spark, data_dir, "user_profiles", "profile_changes")
    return write_table(
        history.build_address_history(*tables), output or new_path(spark, "addresses")
    )


@frees_scratch
def link_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each user's link history with validity intervals."""
    tables = read_tables(spark, data_dir, "friend_links", "friend_events")
    return write_table(
        history.build_link_history(*tables), output or new_path(spark, "link-history")
    )


@frees_scratch
def edits_by_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count friend-list edits by both users' states of residence as of the event time."""
    tables = read_tables(
        spark, data_dir, "friend_events", "user_profiles", "profile_changes"
    )
    return history.count_edits_by_state_pair(*tables)


@frees_scratch
def month_end_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    one: int = 0,
    other: int = 1,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Apply both change logs to the links and profiles, publish all four reports and return their lines."""
    output = output or new_path(spark, "month-end")
    table_names = ("friend_links", "friend_events", "user_profiles", "profile_changes")
    publish_month_end(
        spark,
        *(table_path(data_dir, name) for name in table_names),
        one,
        other,
        output,
        as_of,
    )
    return read_reports(spark, output)


@frees_scratch
def pseudonymous_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    secret: str = "release-1:",
) -> DataFrame:
    """Write and return a pseudonymized release of the network.

    User ids are replaced with contiguous aliases, profiles are generalized, and rare profiles are suppressed.
    """
    output = output or new_path(spark, "pseudonymous")
    input_paths = table_path(data_dir, "friend_links"), table_path(
        data_dir, "user_profiles"
    )
    write_release(spark, *input_paths, secret, f"{output}/release", f"{output}/aliases")
    return read_release(spark, f"{output}/release")
