"""Tests for table maintenance with late-arriving, replayed and interrupted batches."""

import random
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from kithgraph import folders, settings, workspace
from kithgraph.jobs.erasure import get_current_version_path, erase_users
from kithgraph.jobs.refresh import PairCounts, YoungestFriendAges
from kithgraph.jobs.stores import LinkStore, ProfileStore
from kithgraph.operators.incremental import affected_pairs
from kithgraph.operators.mutual import mutual_counts
from kithgraph.operators.profiles import (
    attach_friend_ages,
    min_friend_age,
    profile_ages,
)
from kithgraph.plans import REPORT_DATE, upkeep
from kithgraph.sources.merge_table import DELETED, MergeTable
from kithgraph.sources.tables import SCHEMAS, read_table, read_tables
from tests.networks import FEBRUARY, make_df, edge_case_tables, write_tables
from tests.support import (
    to_multiset,
    index_by_first_column,
    configured,
    run_reference_sql,
    physical_plan,
    stored_rows,
    to_tuples,
)

ROW_SCHEMA = "id BIGINT, version BIGINT, text STRING"


@pytest.fixture
def table(spark, tmp_path):
    table = MergeTable(
        spark, str(tmp_path / "table"), ROW_SCHEMA, "id", ["version"], compact_after=2
    )
    table.create(make_df(spark, ROW_SCHEMA, [(1, None, "first"), (2, None, "second")]))
    return table


def merge(table, batch_id, *rows):
    table.merge(
        make_df(table.spark, f"{ROW_SCHEMA}, {DELETED} BOOLEAN", list(rows)), batch_id
    )


def text_by_id(df):
    return index_by_first_column(df.select("id", "text"))


def test_tombstone_persists_after_compaction_and_late_rows(table):
    merge(table, "a", (1, 5, None, True))
    merge(table, "b", (2, 5, "changed", False), (3, 1, "new", False))
    merge(table, "c", (1, 4, "late", False), (2, 4, "late", False))
    merge(table, "b", (9, 9, "replayed under a used name", False))
    assert text_by_id(table.read()) == {2: "changed", 3: "new"}
    assert text_by_id(table.read(before="b")) == {2: "second"}
    assert [folder.rpartition("=")[2] for folder in table.superseded_folders()] == [
        "start",
        "a",
        "b",
    ]


def test_small_batches_are_compacted_without_rewriting_large_snapshot(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), ROW_SCHEMA, "id", compact_after=2)
    table.create(
        spark.range(50_000).selectExpr("id", "id AS version", "string(id) AS text")
    )
    merge(table, "a", (0, 0, None, True), (1, 0, "first", False))
    merge(table, "b", (1, 0, "second", False))
    merge(table, "c", (2, 0, "third", False))
    assert not any(folder.endswith("=start") for folder in table.superseded_folders())
    assert len(table.superseded_folders()) == 4

    for _ in range(2):
        assert text_by_id(table.read().where("id < 4")) == {
            1: "second",
            2: "third",
            3: "3",
        }
        table.compact()


def test_key_lookup_prunes_buckets_and_full_scan_shuffles_once(spark, tmp_path, capsys):
    links = spark.range(0, 60_000, 1, 6).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS user_id", "id AS friend_id"
    )
    low_threshold_conf = {
        settings.BUCKET_BYTES: "40000",
        settings.HOT_KEY_ROWS: "10",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
    }
    with configured(spark, low_threshold_conf):
        table = MergeTable(
            spark, str(tmp_path), "user_id BIGINT, friend_id BIGINT", links.columns
        )
        table.create(workspace.materialize(links))
        table.merge(spark.sql("SELECT 7 AS user_id, -1 AS friend_id"), "a")
        lookup_df = table.read(spark.sql("SELECT 7 AS user_id"))
        full_scan_df = table.read()
    assert "PartitionFilters: [isnotnull(key_bucket" in physical_plan(lookup_df, capsys)
    assert to_multiset(lookup_df) == to_multiset(links.where("user_id = 7")) | {
        (7, -1): 1
    }
    assert (
        physical_plan(full_scan_df, capsys).count(") Exchange") == 1
        and full_scan_df.count() == 60_001
    )
    snapshot = spark.read.parquet(str(next(tmp_path.glob("*/batch=start"))))
    assert (
        snapshot.where("user_id = 0").select("_metadata.file_path").distinct().count()
        > 1
    )


def test_batch_is_not_visible_until_committed(table, monkeypatch):
    def interrupt_commit(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(folders, "write_note", interrupt_commit)
        merge(table, "a", (1, 1, "lost", False))
    assert text_by_id(table.read()) == {1: "first", 2: "second"}
    merge(table, "a", (1, 1, "retried", False))
    assert text_by_id(table.read()) == {1: "retried", 2: "second"}


@pytest.mark.parametrize(
    ("store_type", "snapshot", "log", "query"),
    [
        (LinkStore, "friend_links", "friend_events", "merge_friend_events"),
        (ProfileStore, "user_profiles", "profile_changes", "upsert_profiles"),
    ],
)
def test_store_state_is_independent_of_batching(
    spark, odd_dir, tmp_path, store_type, snapshot, log, query
):
    rows = stored_rows(odd_dir, log)
    random.Random(0).shuffle(rows)
    for batch_rows in (rows[:100], rows[60:], rows[60:]):
        store = store_type(spark, str(tmp_path))
        store.open(read_table(spark, odd_dir, snapshot))
        batches_before = store.table.batches()
        store.merge_days(make_df(spark, SCHEMAS[log], batch_rows))

    assert store.table.batches() == batches_before
    assert to_multiset(store.read()) == to_multiset(run_reference_sql(query, odd_dir))
    assert set(to_tuples(store.rejected.read().select("fault"))) == {
        ("missing_value",),
        ("unknown_kind",),
    }


@pytest.mark.usefixtures("as_if_large")
def test_small_batch_affects_few_pairs_and_matches_full_recompute(
    spark, odd_dir, tmp_path
):
    links = read_table(spark, odd_dir, "friend_links")
    store = LinkStore(spark, str(tmp_path))
    counts = PairCounts(spark, str(tmp_path))
    store.open(links)
    counts.open(links)
    edits = [
        (300, 304, "remove"),
        (301, 304, "remove"),
        (0, 500, "remove"),
        (612, 613, "remove"),
    ]
    edits += [
        (8, 8, "remove"),
        (1, 1, "add"),
        (100, 102, "add"),
        (500, 529, "add"),
        (990, 0, "add"),
    ]
    event_ts = FEBRUARY + timedelta(days=1)
    events = make_df(
        spark,
        SCHEMAS["friend_events"],
        [(n, *edit, event_ts, event_ts) for n, edit in enumerate(edits)],
    )

    changes = to_tuples(counts.apply_events(store, events))
    assert {
        (300, 301, 3, 2),
        (612, 613, 0, None),
        (0, 990, None, 0),
        (100, 101, 0, 1),
    } <= set(changes)
    expected = to_multiset(mutual_counts(store.read()))
    assert to_multiset(counts.table.read()) == expected
    assert (
        affected_pairs(
            events.select("user_id", "friend_id"), store.read(), store.read()
        ).count()
        < len(expected) / 4
    )
    assert counts.apply_events(store, events).count() == 0


LOG_SPLITS = {
    "half, then all": lambda rows: (rows[::2], rows),
    "later half, then earlier": lambda rows: (
        rows[len(rows) // 2 :],
        rows[: len(rows) // 2],
    ),
}


def refresh_twice(spark, tmp_path, query, log_table, split_name, read_state):
    """Run a refresh on two log batches and assert that the second run returns only its changes to ``read_state()``."""
    tables, states = edge_case_tables(), []
    for batch_index, batch_rows in enumerate(LOG_SPLITS[split_name](tables[log_table])):
        data_dir = write_tables(
            tmp_path / str(batch_index), tables | {log_table: batch_rows}
        )
        changes = to_tuples(query(spark, data_dir, str(tmp_path / "out")))
        states.append({row[:-1]: row[-1] for row in to_tuples(read_state())})
    before, after = states
    comparison_rows = [
        (*key, before.get(key), after.get(key)) for key in before | after
    ]
    assert changes and set(changes) == {
        row for row in comparison_rows if row[-2] != row[-1]
    }


@pytest.mark.parametrize("parts", LOG_SPLITS)
def test_refreshed_counts_match_full_recompute(spark, odd_dir, tmp_path, parts):
    table = PairCounts(spark, str(tmp_path / "out")).table
    query = upkeep.refresh_mutual_counts
    log_table = "friend_events"
    refresh_twice(
        spark,
        tmp_path,
        query,
        log_table,
        parts,
        lambda: table.read().drop("reciprocal"),
    )
    links = spark.createDataFrame(run_reference_sql("merge_friend_events", odd_dir))
    assert to_multiset(table.read()) == to_multiset(mutual_counts(links))


@pytest.mark.parametrize("parts", LOG_SPLITS)
def test_refreshed_ages_match_full_recompute(spark, odd_dir, tmp_path, parts):
    table = YoungestFriendAges(spark, str(tmp_path / "out"), REPORT_DATE).table
    refresh_twice(
        spark,
        tmp_path,
        upkeep.refresh_youngest_friend_age,
        "profile_changes",
        parts,
        table.read,
    )
    ages = profile_ages(
        spark.createDataFrame(run_reference_sql("upsert_profiles", odd_dir)),
        REPORT_DATE,
    )
    expected_df = min_friend_age(
        attach_friend_ages(read_table(spark, odd_dir, "friend_links"), ages)
    )
    assert to_multiset(table.read()) == to_multiset(expected_df)


@pytest.mark.usefixtures("as_if_large")
def test_erasure_preserves_other_rows_and_is_incremental_and_idempotent(
    spark, odd_dir, tmp_path
):
    inputs = read_tables(
        spark, odd_dir, "profile_changes", "user_profiles", "friend_links"
    )
    erase_users(inputs[0].where("user_id = 3"), *inputs[1:], str(tmp_path))
    receipts = index_by_first_column(erase_users(*inputs, str(tmp_path)))
    version_path = get_current_version_path(spark, str(tmp_path))
    for name, num_id_columns in (("user_profiles", 1), ("friend_links", 2)):
        expected = [
            row
            for row in stored_rows(odd_dir, name)
            if not receipts.keys() & row[:num_id_columns]
        ]
        assert sorted(
            to_tuples(read_table(spark, version_path, name)), key=repr
        ) == sorted(expected, key=repr)
    assert index_by_first_column(erase_users(*inputs, str(tmp_path))) == receipts
    assert get_current_version_path(spark, str(tmp_path)) == version_path


def test_erasure_fails_if_erased_ids_remain_in_output(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("kithgraph.jobs.erasure.without_users", lambda links, *_: links)
    with pytest.raises(RuntimeError, match="still named"):
        erase_users(
            *read_tables(
                spark, odd_dir, "profile_changes", "user_profiles", "friend_links"
            ),
            str(tmp_path),
        )
    with pytest.raises(FileNotFoundError):
        get_current_version_path(spark, str(tmp_path))


def test_integrity_audit_writes_violations(spark, odd_dir, tmp_path):
    output = str(tmp_path / "offenders")
    failure_counts = index_by_first_column(
        upkeep.link_integrity_audit(spark, odd_dir, output).drop("checked")
    )
    assert (
        index_by_first_column(
            spark.read.parquet(output).groupBy("check_name").sum("failed")
        )
        == failure_counts
    )
    assert (612, 613, 1) in to_tuples(
        spark.read.parquet(f"{output}/check_name=one_way")
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, odd_dir
):
    source_df = read_table(spark, odd_dir, "friend_links")
    with workspace.scratch_scope():
        materialized_df = workspace.materialize(source_df)
        workspace.release(source_df)
        scratch_file = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert workspace.row_count(materialized_df) == source_df.count()
    assert not scratch_file.exists()


def test_query_deletes_scratch_tables_not_referenced_by_result(spark):
    scratch_files = []

    @workspace.frees_scratch
    def run_query():
        source_df = workspace.materialize(spark.range(5))
        filtered_df = workspace.materialize(source_df.where("id > 1"))
        scratch_files.extend(
            Path(urlparse(df.inputFiles()[0]).path) for df in (source_df, filtered_df)
        )
        return filtered_df.selectExpr("sum(id)")

    assert run_query().first()[0] == 9
    assert [file.exists() for file in scratch_files] == [False, True]
