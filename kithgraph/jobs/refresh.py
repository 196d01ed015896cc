"""Incremental refresh of persisted results, recomputing only the rows affected by a batch of changes.

A batch id is a digest of the batch's rows, so reapplying a batch is a no-op, while an extended log or a
different slice of it is always applied. To recover from a failed batch, retry it with the same rows.
"""

from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from kithgraph.functions.dates import age_on
from kithgraph.jobs.stores import LinkStore
from kithgraph.operators.changes import (
    CHANGE_ORDER,
    latest_changes,
    log_digest,
    valid_events,
)
from kithgraph.operators.incremental import affected_pairs, recompute_mutual_counts
from kithgraph.operators.links import (
    LINK_COLUMNS,
    PAIR_COLUMNS,
    both_directions,
    distinct_links,
    links_for_owners,
)
from kithgraph.operators.list_blocks import ListBlocks, list_blocks
from kithgraph.operators.mutual import mutual_counts
from kithgraph.operators.profiles import (
    attach_friend_ages,
    min_friend_age,
    profile_ages,
)
from kithgraph.sources.merge_table import DELETED, MergeTable
from kithgraph.workspace import materialize


class PairCounts:
    """A persisted table of ``user_a, user_b, reciprocal, mutual_count``, with a reverse index of the links."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "user_a BIGINT, user_b BIGINT, reciprocal BOOLEAN, mutual_count BIGINT"
        self.table = MergeTable(
            spark, f"{path}/pair_counts", schema, PAIR_COLUMNS, bucket_by=PAIR_COLUMNS
        )
        self._listers = MergeTable(
            spark,
            f"{path}/listers",
            "friend_id BIGINT, user_id BIGINT",
            LINK_COLUMNS[::-1],
        )

    def open(self, links: DataFrame) -> None:
        """Initialize the counts and reverse index from ``links``, unless they already exist."""
        if self.table.exists() and self._listers.exists():
            return
        with list_blocks(links) as lists:
            self._listers.open(lambda: lists.links)
            self.table.open(lambda: mutual_counts(lists))

    def refresh(
        self, links: MergeTable, changed_links: DataFrame, batch_id: str
    ) -> DataFrame:
        """Sync the table with ``links`` after the distinct ``changed_links`` have been added or removed.

        All tables are read by key. Returns ``user_a, user_b, old_count, new_count`` for the pairs whose
        count changed; a count is null where the pair does not exist.
        """
        changed_links = materialize(changed_links)
        incoming = self._listers.written_keys(
            changed_links.select("friend_id"), before=batch_id
        )
        with _open_current_lists(links, changed_links) as outgoing:
            self._listers.merge(
                outgoing.listed(changed_links).withColumn(DELETED, ~col("listed")),
                batch_id,
            )
            pairs = affected_pairs(changed_links, outgoing, incoming)
        with _open_current_lists(links, both_directions(pairs)) as lists:
            new_counts = recompute_mutual_counts(lists, pairs)

        old_counts = self.table.read(pairs, before=batch_id).toDF(
            *PAIR_COLUMNS, "was_reciprocal", "old_count"
        )
        differences = materialize(
            new_counts.join(old_counts, PAIR_COLUMNS, "full").where(
                "NOT (mutual_count <=> old_count AND reciprocal <=> was_reciprocal)"
            )
        )
        self.table.merge(
            differences.withColumn(DELETED, isnull("mutual_count")), batch_id
        )
        return differences.where("NOT mutual_count <=> old_count").selectExpr(
            *PAIR_COLUMNS, "old_count", "mutual_count AS new_count"
        )

    def apply_events(self, store: LinkStore, events: DataFrame) -> DataFrame:
        """Merge friend events into this table's upstream link store, then call :meth:`refresh`."""
        batch_id = events.agg(log_digest("event_id")).first()[0]
        if batch_id in self.table.batches():
            return _create_empty_df(
                events,
                "user_a BIGINT, user_b BIGINT, old_count BIGINT, new_count BIGINT",
            )
        store.merge(events, batch_id)
        return self.refresh(store.table, distinct_links(valid_events(events)), batch_id)


def _open_current_lists(
    links: MergeTable, owners: DataFrame
) -> AbstractContextManager[ListBlocks]:
    """Open adjacency lists that are complete and current for at least each ``user_id`` in ``owners``."""
    owners = owners.select("user_id")
    return list_blocks(links.written_keys(owners), without=links.deleted_keys(owners))


class YoungestFriendAges:
    """A persisted table of ``user_id, min_friend_age`` on ``as_of``, with the user ages it is derived from."""

    def __init__(self, spark: SparkSession, path: str, as_of: date):
        schema = "user_id BIGINT, min_friend_age INT"
        self.table = MergeTable(
            spark, f"{path}/youngest_friend_ages", schema, "user_id"
        )
        ages_schema = "user_id BIGINT, age INT, changed_at TIMESTAMP, change_id BIGINT"
        self._ages = MergeTable(
            spark, f"{path}/ages", ages_schema, "user_id", CHANGE_ORDER
        )
        self._as_of = as_of

    def open(self, links: DataFrame, profiles: DataFrame) -> None:
        """Initialize both tables from ``links`` and ``profiles``, unless they already exist."""
        ages = profile_ages(profiles, self._as_of)
        self._ages.open(lambda: ages)
        self.table.open(lambda: min_friend_age(attach_friend_ages(links, ages)))

    def apply_changes(self, links: DataFrame, changes: DataFrame) -> DataFrame:
        """Apply profile ``changes``, which may arrive out of order across batches.

        Only lists containing a user whose age changed are recomputed. Returns ``user_id,
        old_age, new_age`` for the users whose value changed; a value is null if no friend's age is known.
        """
        batch_id = changes.agg(log_digest("change_id")).first()[0]
        if batch_id in self.table.batches():
            return _create_empty_df(changes, "user_id BIGINT, old_age INT, new_age INT")
        owners = materialize(
            attach_friend_ages(links, self._corrected(changes, batch_id))
            .select("user_id")
            .distinct()
        )
        affected_links = materialize(links_for_owners(links, owners))
        ages = self._ages.read(
            affected_links.selectExpr("friend_id AS user_id").distinct()
        )
        new_min_ages = min_friend_age(attach_friend_ages(affected_links, ages))

        differences = materialize(
            owners.join(
                self.table.read(owners).toDF("user_id", "old_age"), "user_id", "left"
            )
            .join(new_min_ages.toDF("user_id", "new_age"), "user_id", "left")
            .where("NOT old_age <=> new_age")
        )
        updates = differences.selectExpr(
            "user_id", "new_age AS min_friend_age", f"new_age IS NULL AS {DELETED}"
        )
        self.table.merge(updates, batch_id)
        return differences

    def _corrected(self, changes: DataFrame, batch_id: str) -> DataFrame:
        """Merge ``changes`` into the ages table and return ``user_id, age`` for users whose age changed."""
        age = when(col("kind") == "upsert", age_on("birth_date", self._as_of))
        latest = materialize(
            latest_changes(changes, "birth_date").withColumn("age", age)
        )
        self._ages.merge(latest, batch_id)
        users = materialize(latest.select("user_id"))
        old_ages = self._ages.read(users, before=batch_id).selectExpr(
            "user_id", "age AS old_age"
        )
        return (
            self._ages.read(users)
            .join(old_ages, "user_id", "left")
            .where("NOT age <=> old_age")
        )


def _create_empty_df(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)
