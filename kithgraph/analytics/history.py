"""Friend list and profile history: validity intervals, point-in-time joins and snapshot diffs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from kithgraph.operators.changes import EVENT_ORDER, valid_changes, valid_events
from kithgraph.operators.links import LINK_COLUMNS, complete_links, earliest_links
from kithgraph.operators.ordering import (
    as_of_join,
    latest_per_key,
    state_intervals,
    union_all,
)

_ADDRESS = "struct(street, city, state)"


def build_address_history(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each user's SCD Type 2 address history, with ``valid_from`` and ``valid_to``.

    The snapshot address has a null ``valid_from`` and the current one a null ``valid_to``. An upsert with an
    unchanged address opens no interval, a delete closes one, and only the last change per timestamp applies.
    """
    address_changes = valid_changes(changes).selectExpr(
        "user_id",
        "changed_at",
        "change_id",
        f"if(kind = 'upsert', {_ADDRESS}, NULL) AS state",
    )
    address_versions = union_all(
        [
            latest_per_key(
                address_changes, ["user_id", "changed_at"], "change_id"
            ).drop("change_id"),
            profiles.selectExpr("user_id", f"{_ADDRESS} AS state"),
        ]
    )
    return state_intervals(address_versions, "user_id", ["changed_at"]).selectExpr(
        "user_id",
        "period_no",
        "state.*",
        "changed_at AS valid_from",
        "closed_at AS valid_to",
    )


def build_link_history(links: DataFrame, events: DataFrame) -> DataFrame:
    """Return the validity intervals of each link; ``ended_at`` is null for an open interval.

    A snapshot link is open from its earliest ``listed_at``, and all its events are applied after it.
    """
    link_changes = valid_events(events).selectExpr(
        *LINK_COLUMNS, *EVENT_ORDER, "if(kind = 'add', true, NULL) AS state"
    )
    snapshot = earliest_links(links).withColumn("state", lit(True))
    return state_intervals(
        union_all([link_changes.distinct(), snapshot]), LINK_COLUMNS, EVENT_ORDER
    ).selectExpr(
        *LINK_COLUMNS,
        "period_no",
        "coalesce(event_at, listed_at) AS started_at",
        "closed_at AS ended_at",
    )


def count_edits_by_state_pair(
    events: DataFrame, profiles: DataFrame, changes: DataFrame
) -> DataFrame:
    """Count add and remove events by both users' states of residence as of the event time."""
    residence_changes = valid_changes(changes).selectExpr(
        "user_id",
        "changed_at AS at",
        "change_id",
        "if(kind = 'upsert', state, NULL) AS state",
    )
    residence_history = union_all(
        [residence_changes.distinct(), profiles.select("user_id", "state")]
    )
    event_users = (
        valid_events(events)
        .select(*LINK_COLUMNS, *EVENT_ORDER, "kind")
        .distinct()
        .selectExpr(
            "event_id",
            "kind",
            "event_at AS at",
            "stack(2, user_id, true, friend_id, false) AS (user_id, is_owner)",
        )
    )
    return (
        as_of_join(event_users, residence_history, "user_id", "at", "change_id")
        .groupBy("event_id", "kind")
        .agg(
            expr("max(fact.state) FILTER (WHERE is_owner) AS user_state"),
            expr("max(fact.state) FILTER (WHERE NOT is_owner) AS friend_state"),
        )
        .groupBy("user_state", "friend_state")
        .agg(
            expr("count_if(kind = 'add') AS adds"),
            expr("count_if(kind = 'remove') AS removes"),
        )
    )


def diff_friend_lists(old_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """Count the ids ``kept``, ``added`` and ``dropped`` for each friend list that differs between two snapshots.

    ``outcome`` is ``appeared`` for a new list, ``vanished`` for a removed one, and ``edited`` otherwise.
    """
    outcome_expr = """
        CASE WHEN kept + dropped = 0 THEN 'appeared'
             WHEN kept + added = 0 THEN 'vanished'
             ELSE 'edited' END AS outcome
    """
    return (
        complete_links(old_links)
        .selectExpr(*LINK_COLUMNS, "false AS is_new")
        .unionByName(
            complete_links(new_links).selectExpr(*LINK_COLUMNS, "true AS is_new")
        )
        .groupBy(*LINK_COLUMNS)
        .agg(expr("bool_or(NOT is_new) AS in_old"), expr("bool_or(is_new) AS in_new"))
        .groupBy("user_id")
        .agg(
            expr("count_if(in_old AND in_new) AS kept"),
            expr("count_if(NOT in_old) AS added"),
            expr("count_if(NOT in_new) AS dropped"),
        )
        .where("added + dropped > 0")
        .selectExpr("user_id", outcome_expr, "kept", "added", "dropped")
    )
