"""Resumable pipeline that generates all four text reports.

The exports are parsed once into typed tables shared by the reports. Each stage writes to its own
directory under the output root and is complete only when that directory has a success marker.
"""

import json
import logging
import uuid
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kithgraph import folders
from kithgraph.jobs.reports import pair_labels
from kithgraph.operators import mutual
from kithgraph.operators.ordering import top, union_all
from kithgraph.sources.exports import OnBadId, read_lines, read_links, read_profiles
from kithgraph.sources.results import read_result, write_result, write_table
from kithgraph.workspace import scratch_scope

log = logging.getLogger(__name__)

LINKS = "parsed_links"
PROFILES = "parsed_profiles"
MUTUAL_FRIENDS = "mutual_friends_job"
TOP_PAIRS = "top_mutual_pairs_job"
PAIR_PROFILES = "pair_friend_profiles_job"
TOP_USERS = "top_youngest_friend_age_job"
REPORTS = [MUTUAL_FRIENDS, TOP_PAIRS, PAIR_PROFILES, TOP_USERS]

_TOP_K = 10


class ReportRunError(RuntimeError):
    """Raised when a stage fails. ``outcomes`` maps every stage to its outcome."""

    def __init__(self, outcomes: dict[str, str]):
        super().__init__(
            ", ".join(f"{stage}: {outcome}" for stage, outcome in outcomes.items())
        )
        self.outcomes = outcomes


class _Stage(NamedTuple):
    needs: list[str]
    compute: Callable[..., DataFrame]
    layout: str | None = None


def run_reports(
    spark: SparkSession,
    adjacency: str,
    profiles: str,
    one: int,
    other: int,
    output: str,
    as_of: date | None = None,
    on_bad_id: OnBadId = "fail",
    max_reports: int | None = None,
) -> dict[str, str]:
    """Write up to ``max_reports`` of the reports that are still missing under ``output``.

    Returns each stage's outcome: ``written``, ``kept`` from a previous attempt, or ``postponed``. If a
    stage has ``failed``, its downstream stages are ``blocked``, independent stages still run, and
    :class:`ReportRunError` is raised at the end. ``as_of`` defaults to the date of the first attempt.
    """
    inputs = {
        "adjacency": adjacency,
        "profiles": profiles,
        "pair": sorted((one, other)),
    }
    run_date = _pin_parameters(spark, output, inputs, as_of)
    stages = {
        LINKS: _Stage([], lambda: read_links(spark, adjacency, on_bad_id)),
        MUTUAL_FRIENDS: _Stage([LINKS], mutual.mutual_friends, "pair_list"),
        TOP_PAIRS: _Stage(
            [MUTUAL_FRIENDS],
            lambda mutual_df: mutual.top_pairs(
                mutual.mutual_friend_counts(mutual_df), _TOP_K
            ),
            "pair_count",
        ),
        PROFILES: _Stage([], lambda: read_profiles(spark, profiles, on_bad_id)),
        PAIR_PROFILES: _Stage(
            [LINKS, PROFILES],
            lambda *tables: pair_labels(*tables, one, other),
            "pair_labels",
        ),
        TOP_USERS: _Stage(
            [LINKS, PROFILES],
            lambda *tables: mutual.top_users_by_min_friend_age(
                *tables, run_date, _TOP_K
            ),
            "ranked_user",
        ),
    }

    outcomes: dict[str, str] = {}
    first_error = None
    for name, stage in stages.items():
        written_count = sum(outcomes.get(report) == "written" for report in REPORTS)
        if folders.has_success_marker(spark, f"{output}/{name}"):
            outcomes[name] = "kept"
        elif any(
            outcomes[dependency] in ("failed", "blocked") for dependency in stage.needs
        ):
            outcomes[name] = "blocked"
        elif max_reports is not None and written_count >= max_reports:
            outcomes[name] = "postponed"
        else:
            try:
                _run_stage(spark, output, stages, name)
                outcomes[name] = "written"
            except Exception as error:
                log.exception("stage %s failed", name)
                outcomes[name], first_error = "failed", first_error or error
        log.info("stage %s: %s", name, outcomes[name])
    if first_error:
        raise ReportRunError(outcomes) from first_error
    return outcomes


def _pin_parameters(
    spark: SparkSession, output: str, inputs: dict, as_of: date | None
) -> date:
    """Persist the run parameters and reject a restart that changes them. Returns the as-of date."""
    path = f"{output}/_parameters.json"
    if not folders.exists(spark, path):
        folders.require_absent(
            spark, *(f"{output}/{name}" for name in (LINKS, PROFILES, *REPORTS))
        )
        temp_path = f"{output}/_draft-{uuid.uuid4().hex}"
        folders.write_note(
            spark,
            temp_path,
            json.dumps({**inputs, "as_of": str(as_of or date.today())}),
        )
        folders.move(spark, temp_path, path)
    saved_params = json.loads(folders.read_text_file(spark, path))
    if saved_params != {**inputs, "as_of": str(as_of or saved_params["as_of"])}:
        raise ValueError(f"{output} holds a run with other parameters: {saved_params}")
    return date.fromisoformat(saved_params["as_of"])


def _run_stage(
    spark: SparkSession, output: str, stages: dict[str, _Stage], name: str
) -> None:
    """Compute and write one stage from the saved output of its dependencies."""

    def read_stage_output(dependency: str) -> DataFrame:
        path = f"{output}/{dependency}"
        layout = stages[dependency].layout
        return read_result(spark, path, layout) if layout else spark.read.parquet(path)

    stage = stages[name]
    stage_path = f"{output}/{name}"
    folders.quarantine_incomplete_output(spark, stage_path)
    with scratch_scope():
        result_df = stage.compute(*map(read_stage_output, stage.needs))
        if stage.layout:
            write_result(result_df, stage_path, stage.layout)
        else:
            write_table(result_df, stage_path)


def read_reports(spark: SparkSession, output: str) -> DataFrame:
    """Read a completed run as ``report, place, line``. ``place`` is the rank, or 0 in unranked reports."""

    def read_report_lines(report: str) -> DataFrame:
        folders.require_success_marker(spark, f"{output}/{report}")
        lines = read_lines(spark, f"{output}/{report}")
        is_ranked = report in (TOP_PAIRS, TOP_USERS)
        lines_with_rank = (
            top(lines, ["line_no"], _TOP_K)
            if is_ranked
            else lines.withColumn("place", lit(0))
        )
        return lines_with_rank.select(lit(report).alias("report"), "place", "line")

    return union_all(map(read_report_lines, REPORTS))
