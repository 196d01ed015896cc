"""Queries that backfill a streaming job from an archived log and return its result table.

The log is replayed in several batches. For each batch, the job starts from its checkpoint and
stops once it has processed all available input, as it does in a scheduled run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from kithgraph.folders import require_absent
from kithgraph.plans import REPORT_DATE
from kithgraph.plans.inputs import links, profiles
from kithgraph.sources.replay import replay
from kithgraph.sources.tables import read_table
from kithgraph.streaming import activity, lists
from kithgraph.streaming.job import StreamJob
from kithgraph.streaming.population import StatePopulationStream
from kithgraph.workspace import frees_scratch, new_path, scratch_path

_REPLAY_BATCHES = 3


def _stream_paths(spark: SparkSession, output: str | None) -> tuple[str, str]:
    """Return a temporary input path and a new output path for the job's tables and checkpoint."""
    root = output or new_path(spark, "stream")
    require_absent(spark, root)
    return scratch_path(spark), root


def _backfill(
    job: StreamJob, data_dir: str, log_table: str = "friend_events"
) -> DataFrame:
    events = read_table(job.spark, data_dir, log_table)
    for _ in replay(events, unix_micros("arrived_at"), job.inbox, _REPLAY_BATCHES):
        job.catch_up()
    return job.result()


@frees_scratch
def stream_mutual_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each pair's mutual-friend count as adjacency text files arrive."""
    job = lists.MutualCountStream(
        spark, *_stream_paths(spark, output), on_bad_id="drop"
    )
    lines = read_table(spark, data_dir, "adjacency_lines")
    for _ in replay(
        lines, col("line_no"), job.inbox, _REPLAY_BATCHES, text_column="line"
    ):
        job.catch_up()
    return job.result()


@frees_scratch
def stream_youngest_friend_age(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Incrementally update each user's minimum friend age as links are added and removed."""
    tables = links(spark, data_dir), profiles(spark, data_dir)
    return _backfill(
        lists.YoungestFriendStream(
            spark, *_stream_paths(spark, output), *tables, as_of
        ),
        data_dir,
    )


@frees_scratch
def stream_add_mutuals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich each add event with the sender's name and state and the pair's mutual friends."""
    tables = links(spark, data_dir), profiles(spark, data_dir)
    return _backfill(
        lists.EnrichedAddStream(spark, *_stream_paths(spark, output), *tables), data_dir
    )


@frees_scratch
def stream_friendship_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the current status of each edited pair: friends, one-sided or unlinked."""
    job = lists.FriendshipStatusStream(
        spark, *_stream_paths(spark, output), links(spark, data_dir)
    )
    return _backfill(job, data_dir)


@frees_scratch
def stream_hourly_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count friend-list edits and active users per event-time hour, separating out very late events."""
    return _backfill(
        activity.HourlyActivityStream(spark, *_stream_paths(spark, output)), data_dir
    )


@frees_scratch
def stream_returned_adds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each add event to its reciprocal add within one day, with nulls where there is no match."""
    return _backfill(
        activity.ReciprocatedAddStream(spark, *_stream_paths(spark, output)), data_dir
    )


@frees_scratch
def stream_add_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag users who add at least twenty people in one session, which is typical of spam accounts."""
    return _backfill(
        activity.AddBurstStream(spark, *_stream_paths(spark, output)), data_dir
    )


@frees_scratch
def stream_trending_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ten users added by the most people in each 24-hour window, sliding by six hours."""
    return _backfill(
        activity.TrendingStream(spark, *_stream_paths(spark, output)), data_dir
    )


@frees_scratch
def stream_state_population(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the user count per state as profiles are inserted, updated and deleted."""
    job = StatePopulationStream(
        spark, *_stream_paths(spark, output), profiles(spark, data_dir)
    )
    return _backfill(job, data_dir, "profile_changes")
