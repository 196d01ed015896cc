"""Validation and ordering for the friend event and profile change logs.

Both logs contain duplicate and late-arriving rows. Duplicates count once, and changes are ordered by
source timestamp, then by id, so the result never depends on arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from kithgraph.operators.links import LINK_COLUMNS
from kithgraph.operators.ordering import latest_per_key

EVENT_ORDER = ["event_at", "event_id"]
CHANGE_ORDER = ["changed_at", "change_id"]


def _fault(required_columns: list[str], allowed_kinds: list[str]) -> Column:
    has_nulls = expr(
        " OR ".join(f"{name} IS NULL" for name in [*required_columns, "kind"])
    )
    return when(has_nulls, "missing_value").when(
        ~col("kind").isin(allowed_kinds), "unknown_kind"
    )


def event_rejection_reason() -> Column:
    """Return the rejection reason for a friend event, or null if it is valid."""
    return _fault(
        ["event_id", *LINK_COLUMNS, "event_at", "arrived_at"], ["add", "remove"]
    )


def change_rejection_reason() -> Column:
    """Return the rejection reason for a profile change, or null if it is valid."""
    return _fault(["user_id", "changed_at"], ["upsert", "delete"])


def log_digest(id_column: str) -> Column:
    """Return an aggregate that computes an order-independent checksum of the ids in a log segment."""
    return expr(
        f"hex(xxhash64(count(1), sum(CAST(xxhash64({id_column}) AS DECIMAL(28)))))"
    )


def faulty(df: DataFrame, rejection_reason: Column) -> DataFrame:
    """Return the invalid rows, with the rejection reason in ``fault``."""
    return df.withColumn("fault", rejection_reason).where("fault IS NOT NULL")


def valid_events(events: DataFrame) -> DataFrame:
    """Return the ``add`` and ``remove`` events that have all required fields, without deduplicating."""
    return events.where(event_rejection_reason().isNull())


def valid_adds(events: DataFrame) -> DataFrame:
    return valid_events(events).where("kind = 'add'")


def valid_changes(changes: DataFrame) -> DataFrame:
    """Return the ``upsert`` and ``delete`` changes that have a user id and timestamp, without deduplicating."""
    return changes.where(change_rejection_reason().isNull())


def latest_changes(changes: DataFrame, *fields: str) -> DataFrame:
    """Return the latest valid change for each user, with the given profile ``fields``."""
    projected = valid_changes(changes).select("user_id", "kind", *CHANGE_ORDER, *fields)
    return latest_per_key(projected, "user_id", CHANGE_ORDER)
