"""Test streaming jobs with out-of-order files, duplicates across batches, and mid-batch crashes."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kithgraph.plans import REPORT_DATE
from kithgraph.sources.merge_table import MergeTable
from kithgraph.sources.tables import SCHEMAS, read_tables
from kithgraph.streaming import activity, lists
from kithgraph.streaming.population import StatePopulationStream
from tests.networks import FEBRUARY, arrow_table
from tests.support import (
    to_multiset,
    index_by_first_column,
    run_reference_sql,
    stored_rows,
    write_text_file,
    to_tuples,
)

AS_OF_OPTIONS = {"as_of": REPORT_DATE}
STATIC_TABLES = ["friend_links", "user_profiles"]
JOBS = {
    "stream_mutual_counts": (
        lists.MutualCountStream,
        "adjacency_lines",
        [],
        {"on_bad_id": "drop"},
    ),
    "stream_youngest_friend_age": (
        lists.YoungestFriendStream,
        "friend_events",
        STATIC_TABLES,
        AS_OF_OPTIONS,
    ),
    "stream_add_mutuals": (lists.EnrichedAddStream, "friend_events", STATIC_TABLES, {}),
    "stream_friendship_status": (
        lists.FriendshipStatusStream,
        "friend_events",
        STATIC_TABLES[:1],
        {},
    ),
    "stream_hourly_activity": (activity.HourlyActivityStream, "friend_events", [], {}),
    "stream_returned_adds": (activity.ReciprocatedAddStream, "friend_events", [], {}),
    "stream_add_bursts": (activity.AddBurstStream, "friend_events", [], {}),
    "stream_trending_users": (activity.TrendingStream, "friend_events", [], {}),
    "stream_state_population": (
        StatePopulationStream,
        "profile_changes",
        STATIC_TABLES[1:],
        {},
    ),
}


def write_input_batch(input_dir, source_name, rows):
    input_dir.mkdir(exist_ok=True)
    path = input_dir / f"file-{len(list(input_dir.iterdir()))}"
    if source_name == "adjacency_lines":
        write_text_file(path, *(line for _, line in rows))
    else:
        pq.write_table(arrow_table(SCHEMAS[source_name], rows), path)


def crash_after_next_commit(patch):
    original_commit = MergeTable._commit

    def commit_and_crash(*args):
        original_commit(*args)
        raise RuntimeError("made-up crash")

    patch.setattr(MergeTable, "_commit", commit_and_crash)


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_input_and_crashes_do_not_change_result(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    job_class, source_name, static_table_names, options = JOBS[name]
    input_dir = tmp_path / "inbox"
    rows = stored_rows(odd_dir, source_name)
    random.Random(0).shuffle(rows)

    def create_job():
        tables = read_tables(spark, odd_dir, *static_table_names)
        return job_class(
            spark, str(input_dir), str(tmp_path / "job"), *tables, **options
        )

    write_input_batch(input_dir, source_name, rows[: len(rows) * 2 // 3])
    create_job().catch_up()

    # Crash the second batch after each commit and retry until all of its commits are applied.
    write_input_batch(input_dir, source_name, rows[len(rows) // 2 : -3])
    job, crash_count = create_job(), 0
    with monkeypatch.context() as patch:
        crash_after_next_commit(patch)
        while True:
            try:
                job.catch_up()
                break
            except StreamingQueryException as error:
                assert "made-up crash" in str(error)
                crash_count += 1

    write_input_batch(input_dir, source_name, rows[-3:])
    job.catch_up()
    assert crash_count > 0
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()
    assert to_multiset(job.result()) == to_multiset(run_reference_sql(name, odd_dir))
    if job_class is lists.MutualCountStream:
        assert to_multiset(job.top_pairs.read()) == to_multiset(
            run_reference_sql("top_mutual_pairs_job", odd_dir)
        )


@pytest.mark.parametrize(
    "name", ["stream_add_mutuals", "stream_friendship_status", "stream_hourly_activity"]
)
def test_handles_late_files_and_restarts_with_empty_static_tables(
    spark, sample_dir, tmp_path, name
):
    job_class, source_name, static_table_names, _ = JOBS[name]
    rows = sorted(stored_rows(sample_dir, source_name), key=lambda row: row[-1])
    tables = read_tables(spark, sample_dir, *static_table_names)
    for batch in (rows[len(rows) // 3 :], rows[: len(rows) // 3]):
        write_input_batch(tmp_path / "inbox", source_name, batch)
        job = job_class(spark, str(tmp_path / "inbox"), str(tmp_path / "job"), *tables)
        job.catch_up()
        tables = [table.limit(0) for table in tables]
    assert to_multiset(job.result()) == to_multiset(run_reference_sql(name, sample_dir))


def add(event_id, offset_seconds, event_type="add", delay=timedelta(0)):
    event_at = FEBRUARY + timedelta(seconds=offset_seconds)
    return event_id, 1, 100 + event_id, event_type, event_at, event_at + delay


def test_late_add_event_merges_two_alerts(spark, tmp_path):
    job = activity.AddBurstStream(
        spark, str(tmp_path / "inbox"), str(tmp_path / "job"), min_targets=2
    )
    write_input_batch(
        tmp_path / "inbox",
        "friend_events",
        [add(1, 0), add(2, 10), add(3, 610), add(4, 620)],
    )
    job.catch_up()
    assert job.result().count() == 2

    write_input_batch(tmp_path / "inbox", "friend_events", [add(5, 310)])
    job.catch_up()
    assert to_tuples(job.result()) == [
        (1, FEBRUARY, FEBRUARY + timedelta(seconds=620), 5, 5)
    ]


def test_late_event_merges_multi_day_sessions_in_both_directions(spark, tmp_path):
    job = activity.AddBurstStream(
        spark, str(tmp_path / "inbox"), str(tmp_path / "job"), timedelta(hours=13), 2
    )
    add_events = [add(i, i * 12 * 3600) for i in range(21)]
    for batch in (add_events[:10] + add_events[11:], add_events[10:11]):
        write_input_batch(tmp_path / "inbox", "friend_events", batch)
        job.catch_up()
    assert to_tuples(job.result()) == [
        (1, FEBRUARY, FEBRUARY + timedelta(days=10), 21, 21)
    ]


def test_malformed_events_and_out_of_range_timestamps_are_quarantined(spark, tmp_path):
    job = activity.HourlyActivityStream(
        spark, str(tmp_path / "inbox"), str(tmp_path / "job")
    )
    events = [
        add(1, 0, delay=timedelta(hours=24)),
        add(2, 0, delay=timedelta(hours=-25)),
    ]
    write_input_batch(
        tmp_path / "inbox",
        "friend_events",
        [*events, add(3, 0, "block"), add(4, 0, None)] * 2,
    )
    job.catch_up()
    assert to_tuples(job.result()) == [(FEBRUARY, 1, 0, 1)]
    rejection_reasons = index_by_first_column(
        job.set_aside.read().select("event_id", "fault")
    )
    assert rejection_reasons == {
        2: "out_of_time",
        3: "unknown_kind",
        4: "missing_value",
    }
