"""A merge-on-read Parquet table that supports batched upserts and deletes.

Each batch is written to its own directory, so write cost scales with the batch rather than the table.
A batch becomes visible when an empty marker file is created under ``_commits``; a job that fails before
then leaves an uncommitted directory that readers ignore. Reads resolve each key to its latest row, and
compaction bounds the number of directories they scan. Compacted directories are partitioned into hash
buckets and sorted by key, so a key lookup scans only the matching buckets and the last few batches.
Concurrent writers are not supported.
"""

import math
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from kithgraph import folders, settings
from kithgraph.operators.ordering import latest_per_key, union_all
from kithgraph.operators.skew import (
    Key,
    key_columns,
    lookup,
    prefilter_by_keys,
    with_join_hint,
)
from kithgraph.workspace import materialize, row_count, scratch_scope

DELETED = "_deleted"
BATCH = "batch"

_SEQUENCE = "_sequence"
_BUCKET = "key_bucket"
_MAX_BUCKETS = 65_536
# Approximate size of one key in a Parquet file.
_KEY_BYTES = 16
# Commit types: a full snapshot, a single batch, or a compaction of all batches since the last snapshot.
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_FOLDED = "folded"
# Rewrite the full table only once its changes reach this fraction of the snapshot size.
_REWRITE_RATIO = 0.5


class _Commit(NamedTuple):
    sequence: str
    kind: str
    batch: str
    attempt: str
    buckets: str = "1"


class MergeTable:
    """A keyed merge-on-read table stored at ``path``.

    Rows with the same key resolve to the one with the highest ``precedence`` values, with ties broken
    by the latest merge. Deletes follow the same rule and are kept as tombstones, so an older row that
    arrives late cannot restore a deleted key. Without a ``key``, the table is append-only.

    ``bucket_by`` lists the SQL expressions hashed to assign rows to buckets. They may only reference key
    columns that every key lookup provides. It defaults to the first key column.

    Spark broadcasts lookup keys when their file is small, which can be true even for millions of keys.
    With ``shuffle_many_keys``, the join strategy is chosen by row count instead, so large key sets do
    not pass through the driver.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Key = (),
        precedence: Sequence[str] = (),
        compact_after: int = 24,
        bucket_by: Key | None = None,
        shuffle_many_keys: bool = False,
    ):
        self.spark = spark
        self.path = path
        self._stored_schema = StructType.fromDDL(
            f"{schema}, {DELETED} BOOLEAN, {_SEQUENCE} BIGINT"
        )
        self.columns = self._stored_schema.names[:-2]
        self.keys = key_columns(key)
        self.precedence = list(precedence)
        self._compact_after = compact_after
        self._bucket_by = self.keys[:1] if bucket_by is None else key_columns(bucket_by)
        self._shuffle_many_keys = shuffle_many_keys
        self._known_commits: list[_Commit] = []
        self._opened: dict[_Commit, DataFrame] = {}

    def exists(self) -> bool:
        return bool(self._commits())

    def batches(self) -> set[str]:
        """Return the names of all batches merged so far."""
        return {commit.batch for commit in self._commits() if commit.kind == _CHANGES}

    def create(self, df: DataFrame) -> None:
        """Create the table from an initial snapshot, which must have one row per key."""
        if self.exists():
            raise FileExistsError(f"table already exists: {self.path}")
        self._write(self._stamped(df), _SNAPSHOT, "start")

    def open(self, get_initial_rows: Callable[[], DataFrame]) -> "MergeTable":
        """Return the table, creating it from ``get_initial_rows()`` if it does not exist."""
        if not self.exists():
            with scratch_scope():
                self.create(get_initial_rows())
        return self

    def merge(self, changes: DataFrame, batch: str) -> None:
        """Merge a batch idempotently, skipping it if its name has already been committed.

        ``changes`` must have one row per key. A row deletes its key if the optional ``DELETED`` is true.
        """
        if batch not in self.batches():
            self._write(self._stamped(changes), _CHANGES, batch)
            self._compact_if_due()

    def merge_backlog(self, changes: DataFrame) -> None:
        """Write multiple batches, named by the ``BATCH`` column, in one job and commit each separately.

        Only ``precedence`` resolves conflicts between these batches. Already committed batches are skipped.
        """
        pending_changes = changes.where(~col(BATCH).isin(*self.batches()))
        attempt_id = uuid.uuid4().hex
        df = self._stamped(pending_changes, BATCH).hint("rebalance", BATCH)
        df.write.parquet(f"{self.path}/{attempt_id}", partitionBy=BATCH)
        entry_names = folders.names(self.spark, f"{self.path}/{attempt_id}")
        batches = [
            name.partition("=")[2]
            for name in entry_names
            if name.startswith(f"{BATCH}=")
        ]
        for sequence, batch in enumerate(batches, start=len(self._commits())):
            self._commit(_Commit(f"{sequence:012d}", _CHANGES, batch, attempt_id))
        self._compact_if_due()

    def read(
        self, lookup_keys: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by key or as of an earlier batch.

        ``lookup_keys`` holds distinct values of some key columns; only matching rows are resolved.
        ``before`` reads the table as it was just before the named batch, so a replayed batch sees the
        same state as its first attempt.
        """
        snapshot, changes = self._needed(before)
        commits = snapshot + changes
        if (
            lookup_keys is None
            and snapshot
            and changes
            and self.keys
            and self._are_few(changes)
        ):
            df = self._overlaid(self._scan(snapshot), self._scan(changes))
        else:
            df = (
                self._matching(commits, lookup_keys)
                if commits and lookup_keys is not None
                else self._scan(commits)
            )
            df = self._resolved(df) if len(commits) > 1 else df
        return df.where(f"NOT {DELETED}").select(*self.columns)

    def read_merged(self, lookup_keys: DataFrame) -> DataFrame:
        """Like :meth:`read`, for distinct ``lookup_keys`` that were all merged with a non-null precedence.

        Rows with null precedence are always superseded for these keys, so they are filtered out in the
        scan and never shuffled.
        """
        snapshot, changes = self._needed()
        candidates = self._matching(snapshot + changes, lookup_keys).where(
            col(self.precedence[0]).isNotNull()
        )
        return self._resolved(candidates).where(f"NOT {DELETED}").select(*self.columns)

    def written_keys(
        self, lookup_keys: DataFrame, before: str | None = None
    ) -> DataFrame:
        """Return a superset of the keys that :meth:`read` returns, without a shuffle.

        Both ``lookup_keys`` and the result may contain duplicates. The result may also include keys that
        were later deleted; see :meth:`deleted_keys`.
        """
        snapshot, changes = self._needed(before)
        return (
            self._around(snapshot + changes, lookup_keys)
            .where(f"NOT {DELETED}")
            .select(*self.keys)
        )

    def deleted_keys(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the keys to subtract from :meth:`written_keys` to get the live keys for ``lookup_keys``.

        Any change supersedes a snapshot row with null precedence, so those rows are never shuffled.
        """
        snapshot, changes = self._needed()
        is_after_snapshot = (
            f"{_SEQUENCE} > {int(snapshot[0].sequence) if snapshot else -1}"
        )
        precedence_filters = (f"{name} IS NOT NULL" for name in self.precedence)
        df = self._around(snapshot + changes, lookup_keys).where(
            " OR ".join([is_after_snapshot, *precedence_filters])
        )
        tombstones = (
            df.limit(0)
            if df.where(DELETED).isEmpty()
            else self._resolved(df).where(DELETED)
        )
        return tombstones.select(*self.keys)

    def unseen(self, df: DataFrame, batch: str) -> DataFrame:
        """Materialize and return the distinct rows whose keys were not in the table before ``batch``."""
        df = materialize(df.distinct())
        if not any(self._needed(batch)):
            return df
        existing_df = self.read(
            df if df.columns == self.keys else df.select(*self.keys), before=batch
        )
        return materialize(df.join(existing_df, self.keys, "left_anti"))

    def compact(self) -> None:
        """Compact the table into a single snapshot. Old directories are retained for active readers."""
        snapshot, changes = self._needed()
        df = self._resolved(self._scan(snapshot + changes))
        self._write(
            df if self.precedence else df.where(f"NOT {DELETED}"),
            _SNAPSHOT,
            "compacted",
        )

    def superseded_folders(self) -> list[str]:
        """Return the directories replaced by compaction, so a retention policy can expire them."""
        commits, (snapshot, changes) = self._commits(), self._needed()
        return [
            self._folder(commit)
            for commit in commits
            if commit not in snapshot + changes
        ]

    def _compact_if_due(self) -> None:
        snapshot, changes = self._needed()
        if len(changes) < self._compact_after:
            return
        if self._bytes(changes) >= _REWRITE_RATIO * self._bytes(snapshot):
            self.compact()
        else:
            self._write(self._resolved(self._scan(changes)), _FOLDED, "folded")

    def _typed(self, lookup_keys: DataFrame) -> DataFrame:
        # Cast to the stored types, because equal values of different types hash differently.
        types = {
            name: self._stored_schema[name].dataType for name in lookup_keys.columns
        }
        if any(field.dataType != types[field.name] for field in lookup_keys.schema):
            lookup_keys = lookup_keys.select(
                *(col(name).cast(data_type) for name, data_type in types.items())
            )
        return lookup_keys

    def _around(self, commits: list[_Commit], lookup_keys: DataFrame) -> DataFrame:
        """Return the matching rows for a small key set, or the entire matching buckets for a large one."""
        lookup_keys = self._typed(lookup_keys)
        return prefilter_by_keys(
            self._scan(commits, lookup_keys), lookup_keys, row_count(lookup_keys)
        )

    def _matching(self, commits: list[_Commit], lookup_keys: DataFrame) -> DataFrame:
        lookup_keys = materialize(self._typed(lookup_keys))
        df = self._scan(commits, lookup_keys)
        keys_df = (
            with_join_hint(lookup_keys) if self._shuffle_many_keys else lookup_keys
        )
        if set(lookup_keys.columns) == set(self.keys):
            return df.join(keys_df, self.keys, "left_semi")
        return lookup(
            df, keys_df, lookup_keys.columns, "left_semi", row_count(lookup_keys)
        )

    def _are_few(self, changes: list[_Commit]) -> bool:
        return self._bytes(changes) <= _KEY_BYTES * settings.hot_key_rows(self.spark)

    def _resolved(self, df: DataFrame) -> DataFrame:
        return (
            latest_per_key(df, self.keys, [*self.precedence, _SEQUENCE])
            if self.keys
            else df
        )

    def _overlaid(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """Apply a small change set, resolving only the changed keys to avoid shuffling the snapshot."""
        changed_keys = broadcast(
            changes.selectExpr(*(f"{name} AS _changed_{name}" for name in self.keys))
        )
        join_condition = expr(
            " AND ".join(f"{name} <=> _changed_{name}" for name in self.keys)
        )
        candidates = snapshot.join(
            changed_keys, join_condition, "left_semi"
        ).unionByName(changes)
        return snapshot.join(changed_keys, join_condition, "left_anti").unionByName(
            self._resolved(candidates)
        )

    def _stamped(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Cast to the stored schema and add metadata. Missing precedence is null, which ranks lowest."""
        column_exprs = dict.fromkeys(self.precedence, "NULL") | {DELETED: "false"}
        column_exprs |= {name: name for name in df.columns} | {
            _SEQUENCE: len(self._commits())
        }
        casts = (
            f"CAST({column_exprs[field.name]} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self._stored_schema
        )
        return df.selectExpr(*casts, *extra_columns)

    def _scan(
        self, commits: list[_Commit], lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        """Scan the given commits, pruning buckets by ``lookup_keys`` where possible."""
        reader = self.spark.read.schema(self._stored_schema)
        unbucketed_paths = [
            self._folder(commit) for commit in commits if commit.buckets == "1"
        ]
        scans = (
            [reader.parquet(*unbucketed_paths)]
            if unbucketed_paths or not commits
            else []
        )
        # Opening a bucketed directory lists all its files, so reuse its DataFrame across reads.
        self._opened = {
            commit: self._opened.get(commit) or reader.parquet(self._folder(commit))
            for commit in commits
            if commit.buckets != "1"
        }
        for commit, df in self._opened.items():
            # A directory with no rows has no partition column.
            if lookup_keys is not None and _BUCKET in df.columns:
                bucket_rows = (
                    lookup_keys.select(self._bucket(int(commit.buckets)))
                    .distinct()
                    .collect()
                )
                df = df.where(col(_BUCKET).isin([row[0] for row in bucket_rows]))
            scans.append(df.drop(_BUCKET))
        return union_all(scans)

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*map(expr, self._bucket_by)), lit(num_buckets)).cast("int")

    def _bytes(self, commits: list[_Commit]) -> int:
        return sum(folders.size(self.spark, self._folder(commit)) for commit in commits)

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{commit.attempt}/{BATCH}={commit.batch}"

    def _commits(self) -> list[_Commit]:
        log_dir = f"{self.path}/_commits"
        if folders.count_entries(self.spark, log_dir) != len(self._known_commits):
            self._known_commits = [
                _Commit(*name.split("__"))
                for name in folders.names(self.spark, log_dir)
            ]
        return self._known_commits

    def _needed(self, before: str | None = None) -> tuple[list[_Commit], list[_Commit]]:
        """Return the latest snapshot, if any, and the commits that hold the changes made after it."""
        snapshot, changes = [], []
        for commit in self._commits():
            if commit.kind == _SNAPSHOT:
                snapshot, changes = [commit], []
            elif commit.kind == _FOLDED:
                changes = [commit]
            elif commit.batch == before:
                break
            else:
                changes.append(commit)
        return snapshot, changes

    def _write(self, df: DataFrame, kind: str, batch: str) -> None:
        if not batch.replace("-", "").isalnum():
            raise ValueError(
                f"a batch name holds only letters, digits and hyphens: {batch!r}"
            )
        num_buckets = (
            _estimate_bucket_count(df) if self.keys and kind != _CHANGES else 1
        )
        commit = _Commit(
            f"{len(self._commits()):012d}",
            kind,
            batch,
            uuid.uuid4().hex,
            str(num_buckets),
        )
        if num_buckets == 1:
            df.write.parquet(self._folder(commit))
        else:
            # Rebalancing splits a hot key's bucket across several tasks and files.
            bucketed_df = df.withColumn(_BUCKET, self._bucket(num_buckets)).hint(
                "rebalance", _BUCKET
            )
            sorted_df = bucketed_df.sortWithinPartitions(_BUCKET, *self.keys)
            sorted_df.write.parquet(self._folder(commit), partitionBy=_BUCKET)
        self._commit(commit)

    def _commit(self, commit: _Commit) -> None:
        folders.write_note(self.spark, f"{self.path}/_commits/{'__'.join(commit)}")
        self._known_commits = [*self._known_commits, commit]


def _estimate_bucket_count(df: DataFrame) -> int:
    """Estimate the number of buckets from the total size of the source files of ``df``."""
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    input_bytes = sum(
        int(str(leaf.stats().sizeInBytes()))
        for leaf in sources
        if leaf.nodeName() == "LogicalRelation"
    )
    return min(
        max(1, math.ceil(input_bytes / settings.bucket_bytes(spark))), _MAX_BUCKETS
    )
