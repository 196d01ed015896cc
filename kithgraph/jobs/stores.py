"""Link and profile stores, updated incrementally from their change logs.

Every stored row and tombstone records the change that produced it. Merges are therefore idempotent,
and the result does not depend on batch boundaries or late-arriving changes.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from kithgraph.functions.dates import utc_date
from kithgraph.operators.changes import (
    CHANGE_ORDER,
    EVENT_ORDER,
    change_rejection_reason,
    event_rejection_reason,
    faulty,
    log_digest,
)
from kithgraph.operators.links import LINK_COLUMNS, earliest_links
from kithgraph.operators.ordering import latest_per_key
from kithgraph.operators.skew import lookup
from kithgraph.sources.merge_table import BATCH, DELETED, MergeTable
from kithgraph.sources.tables import SCHEMAS
from kithgraph.workspace import materialize, row_count, scratch_scope


class _Store(ABC):
    """Base class for a ``table`` updated from a change log, with invalid records sent to ``rejected``."""

    table: MergeTable
    rejected: MergeTable

    @abstractmethod
    def _starting_rows(self, snapshot: DataFrame) -> DataFrame:
        """Return the table's initial rows, one per key."""

    @abstractmethod
    def _fault(self) -> Column:
        """Return the rejection reason for a change record, or null if it is valid."""

    @abstractmethod
    def _as_rows(self, changes: DataFrame) -> DataFrame:
        """Add the table's columns and the ``DELETED`` flag to valid change records."""

    def open(self, snapshot: DataFrame) -> None:
        """Initialise the table from ``snapshot`` unless it already exists."""
        self.table.open(lambda: self._starting_rows(snapshot))

    def read(self, key_filter: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to the keys in ``key_filter``."""
        return self.table.read(key_filter).drop(*self.table.precedence)

    def merge(self, change_log: DataFrame, batch_id: str) -> None:
        """Apply ``change_log`` as one batch. Replaying an already applied ``batch_id`` is a no-op."""
        self.rejected.merge(self._rejects(change_log), batch_id)
        self.table.merge(self._deciding(change_log), batch_id)

    def merge_days(self, change_log: DataFrame) -> None:
        """Apply ``change_log`` in one batch per UTC arrival date, skipping batches already applied.

        The batch id combines the date with a digest of its rows, so a day is reprocessed if it has
        received new rows since it was applied.
        """
        dated_log = change_log.withColumn("day", utc_date("arrived_at"))
        batch_id_col = concat_ws("-", "day", log_digest(self.rejected.keys[0]))
        with scratch_scope():
            batch_ids = materialize(
                dated_log.groupBy("day").agg(batch_id_col.alias(BATCH))
            )
            batched_log = lookup(
                dated_log, batch_ids, "day", table_rows=row_count(batch_ids)
            ).drop("day")
            self.rejected.merge_backlog(self._rejects(batched_log))
            self.table.merge_backlog(self._deciding(batched_log, BATCH))

    def _rejects(self, change_log: DataFrame) -> DataFrame:
        return faulty(change_log, self._fault()).distinct()

    def _deciding(self, change_log: DataFrame, *group_cols: str) -> DataFrame:
        valid_df = self._as_rows(change_log.where(self._fault().isNull()))
        projected_df = valid_df.select(*group_cols, *self.table.columns, DELETED)
        return latest_per_key(
            projected_df, [*group_cols, *self.table.keys], self.table.precedence
        )


class LinkStore(_Store):
    """Store of ``user_id, friend_id, listed_at``, updated by ``add`` and ``remove`` events."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SCHEMAS['friend_links']}, event_at TIMESTAMP, event_id BIGINT"
        self.table = MergeTable(
            spark, f"{path}/links", schema, LINK_COLUMNS, EVENT_ORDER
        )
        self.rejected = MergeTable(
            spark,
            f"{path}/rejected_events",
            f"{SCHEMAS['friend_events']}, fault STRING",
            "event_id",
        )

    def _starting_rows(self, snapshot: DataFrame) -> DataFrame:
        return earliest_links(snapshot)

    def _fault(self) -> Column:
        return event_rejection_reason()

    def _as_rows(self, changes: DataFrame) -> DataFrame:
        return changes.selectExpr(
            "*", "event_at AS listed_at", f"kind = 'remove' AS {DELETED}"
        )


class ProfileStore(_Store):
    """Store of full profile records, updated by ``upsert`` and ``delete`` changes."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SCHEMAS['user_profiles']}, changed_at TIMESTAMP, change_id BIGINT"
        self.table = MergeTable(
            spark, f"{path}/profiles", schema, "user_id", CHANGE_ORDER
        )
        self.rejected = MergeTable(
            spark,
            f"{path}/rejected_changes",
            f"{SCHEMAS['profile_changes']}, fault STRING",
            "change_id",
        )

    def _starting_rows(self, snapshot: DataFrame) -> DataFrame:
        return snapshot

    def _fault(self) -> Column:
        return change_rejection_reason()

    def _as_rows(self, changes: DataFrame) -> DataFrame:
        return changes.withColumn(DELETED, col("kind") == "delete")
