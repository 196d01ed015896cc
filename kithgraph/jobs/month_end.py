"""Month-end job that applies both change logs to the base tables and builds four reports from the snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgraph import folders
from kithgraph.jobs import report_run
from kithgraph.jobs.erasure import get_erased_users, without_users
from kithgraph.jobs.reports import pair_labels
from kithgraph.operators import mutual
from kithgraph.operators.changes import EVENT_ORDER, latest_changes, valid_events
from kithgraph.operators.graph import ListGraph
from kithgraph.operators.links import (
    LINK_COLUMNS,
    distinct_links,
    friend_arcs,
    friend_lists,
)
from kithgraph.operators.ordering import latest_per_key
from kithgraph.operators.skew import HotKeys
from kithgraph.sources.results import write_result, write_table
from kithgraph.sources.tables import read_with_schema
from kithgraph.workspace import materialize, scratch_scope

PROFILES, LISTS = "profiles", "lists"


def publish_month_end(
    spark: SparkSession,
    friend_links: str,
    friend_events: str,
    user_profiles: str,
    profile_changes: str,
    one: int,
    other: int,
    output: str,
    as_of: date | None = None,
) -> dict[str, int]:
    """Apply the change logs to the base tables, and write the current tables and four reports to a new folder.

    The inputs are Parquet tables. ``profiles`` and ``lists`` (one sorted array per owner) exclude users
    whose latest change is a delete, and the reports are built from these written tables.
    Returns the line count of each report. ``output`` gets a success marker only if the whole run completes.
    """
    folders.require_absent(spark, output)
    changes = read_with_schema(spark, profile_changes, "profile_changes")
    with scratch_scope():
        updated_profiles = _apply_profile_changes(
            read_with_schema(spark, user_profiles, "user_profiles"), changes
        )
        profiles = write_table(updated_profiles, f"{output}/{PROFILES}")
        links = read_with_schema(spark, friend_links, "friend_links")
        events = read_with_schema(spark, friend_events, "friend_events")
        updated_links = materialize(_apply_link_events(links, events))
        active_links = without_users(
            updated_links,
            get_erased_users(changes),
            HotKeys.find(updated_links, *LINK_COLUMNS),
        )
        lists = write_table(friend_lists(active_links), f"{output}/{LISTS}")

    with scratch_scope():
        graph = ListGraph(friend_arcs(lists))
        reports = {
            report_run.MUTUAL_FRIENDS: (
                "pair_list",
                lambda: mutual.mutual_friends(graph),
            ),
            report_run.TOP_PAIRS: (
                "pair_count",
                lambda: mutual.top_mutual_pairs(graph),
            ),
            report_run.PAIR_PROFILES: (
                "pair_labels",
                lambda: pair_labels(lists, profiles, one, other),
            ),
            report_run.TOP_USERS: (
                "ranked_user",
                lambda: mutual.top_users_by_min_friend_age(lists, profiles, as_of),
            ),
        }
        line_counts = {
            name: write_result(build(), f"{output}/{name}", layout)
            for name, (layout, build) in reports.items()
        }
    folders.write_success_marker(spark, output)
    return line_counts


def _apply_profile_changes(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    latest = materialize(latest_changes(changes, *profiles.columns[1:]))
    upserts = latest.where("kind = 'upsert'").select(*profiles.columns)
    return profiles.join(latest, "user_id", "left_anti").unionByName(upserts)


def _apply_link_events(links: DataFrame, events: DataFrame) -> DataFrame:
    """Return the distinct links after applying ``events``. Existing links count as adds that precede all events."""
    changes = valid_events(events).selectExpr(
        *LINK_COLUMNS, "kind = 'add' AS listed", *EVENT_ORDER
    )
    merged = distinct_links(links).join(
        latest_per_key(changes, LINK_COLUMNS, EVENT_ORDER), LINK_COLUMNS, "full"
    )
    return merged.where("listed IS NOT FALSE").select(*LINK_COLUMNS)
