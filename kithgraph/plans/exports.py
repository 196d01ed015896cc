"""Queries that restore the archived text exports to files and run a job on them end to end."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kithgraph.analytics.history import diff_friend_lists
from kithgraph.analytics.mutuals import count_brokered_pairs
from kithgraph.functions.labels import format_id_list
from kithgraph.jobs import reports
from kithgraph.jobs.quality import quarantine_lines
from kithgraph.jobs.report_run import read_reports, run_reports
from kithgraph.jobs.transfer import (
    export_symmetric_lists,
    import_adjacency,
    import_profiles,
)
from kithgraph.plans import REPORT_DATE
from kithgraph.sources.exports import parse_links, restore_text
from kithgraph.sources.results import read_result
from kithgraph.sources.tables import read_table, read_tables
from kithgraph.workspace import frees_scratch, new_path, scratch_path


def _restore_adjacency_text(spark: SparkSession, data_dir: str) -> str:
    return restore_text(
        read_table(spark, data_dir, "adjacency_lines"),
        scratch_path(spark),
        keep_order=False,
    )


def _restore_profile_text(spark: SparkSession, data_dir: str) -> str:
    return restore_text(
        read_table(spark, data_dir, "profile_lines"), scratch_path(spark)
    )


def _restore_text_inputs(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return _restore_adjacency_text(spark, data_dir), _restore_profile_text(
        spark, data_dir
    )


@frees_scratch
def mutual_friends_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the mutual friends of each linked pair as text and read the result back."""
    output = output or new_path(spark, "mutual-friends")
    reports.write_mutual_friends(
        spark, _restore_adjacency_text(spark, data_dir), output, "drop"
    )
    result = read_result(spark, output, "pair_list")
    return result.withColumn("mutual_friends", format_id_list(col("mutual_friends")))


@frees_scratch
def top_mutual_pairs_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the mutual-friend counts of all pairs, then write and return the top ten pairs."""
    output = output or new_path(spark, "top-pairs")
    adjacency_path = _restore_adjacency_text(spark, data_dir)
    reports.write_top_pairs(
        spark, adjacency_path, f"{output}/counts", f"{output}/top", on_bad_id="drop"
    )
    return reports.rank_saved_pairs(spark, f"{output}/top")


@frees_scratch
def pair_friend_profiles_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    one: int = 0,
    other: int = 1,
) -> DataFrame:
    """Write the names and states of the given pair's mutual friends as text and read the result back."""
    output = output or new_path(spark, "pair-profiles")
    reports.write_pair_profiles(
        spark, one, other, *_restore_text_inputs(spark, data_dir), output, "drop"
    )
    return read_result(spark, output, "pair_labels")


@frees_scratch
def top_youngest_friend_age_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Write each user's minimum friend age, then write and return the ten users with the highest values."""
    output = output or new_path(spark, "top-users")
    ages_path = f"{output}/ages"
    top_path = f"{output}/top"
    reports.write_top_users(
        spark,
        *_restore_text_inputs(spark, data_dir),
        ages_path,
        top_path,
        as_of,
        on_bad_id="drop",
    )
    return reports.rank_saved_users(spark, ages_path)


@frees_scratch
def resumable_report_run(
    spark: SparkSession,
    data_dir: str,
    one: int = 0,
    other: int = 1,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Stop a run after the first report, resume it, and return the lines of all four reports."""
    output = new_path(spark, "reports")
    run_args = (
        spark,
        *_restore_text_inputs(spark, data_dir),
        one,
        other,
        output,
        as_of,
        "drop",
    )
    run_reports(*run_args, max_reports=1)
    run_reports(*run_args)
    return read_reports(spark, output)


@frees_scratch
def load_adjacency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the adjacency export into a typed table with one deduplicated friend list per user."""
    output = output or new_path(spark, "adjacency")
    return import_adjacency(
        spark, _restore_adjacency_text(spark, data_dir), output, "drop"
    )


@frees_scratch
def load_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the profile export into a typed table, keeping the last line for each user."""
    output = output or new_path(spark, "profiles")
    return import_profiles(
        spark, _restore_profile_text(spark, data_dir), output, "drop"
    )


@frees_scratch
def input_line_faults(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine skipped or partially valid export lines and return each with its reason."""
    exports = read_tables(spark, data_dir, "adjacency_lines", "profile_lines")
    return quarantine_lines(*exports, output or new_path(spark, "quarantine"))[0]


@frees_scratch
def youngest_friend_all_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Write the address and minimum friend age of each user in either export as text and read the result back."""
    output = output or new_path(spark, "youngest-friends")
    reports.write_youngest_friends(
        spark, *_restore_text_inputs(spark, data_dir), output, as_of, "drop"
    )
    return read_result(spark, output, "user_min_age")


@frees_scratch
def connectors_from_saved_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the pairs each user connects, as sole mutual friend or one of several, from a saved report."""
    output = output or new_path(spark, "mutual-friends")
    reports.write_mutual_friends(
        spark, _restore_adjacency_text(spark, data_dir), output, "drop"
    )
    return count_brokered_pairs(read_result(spark, output, "pair_list"))


@frees_scratch
def export_link_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the export against the link store, reporting unchanged, added and removed links per user."""
    lines, links = read_tables(spark, data_dir, "adjacency_lines", "friend_links")
    return diff_friend_lists(parse_links(lines, "drop"), links)


@frees_scratch
def export_repaired_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Symmetrize the stored friend lists and export them as adjacency text, up to 100 ids per line."""
    links = read_table(spark, data_dir, "friend_links")
    return export_symmetric_lists(links, output or new_path(spark, "repaired-lists"))
