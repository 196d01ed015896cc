"""Data quality checks that quarantine invalid input records instead of failing the job."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, col, count, count_if, explode, expr, lit

from kithgraph.operators.links import LINK_COLUMNS, complete_links, friend_pairs
from kithgraph.operators.ordering import union_all
from kithgraph.sources.exports import adjacency_fault, profile_fault
from kithgraph.sources.results import write_table
from kithgraph.workspace import materialize

log = logging.getLogger(__name__)


class LineCounts(NamedTuple):
    read: int
    sound: int
    faulty: int


def quarantine_lines(
    adjacency: DataFrame, profiles: DataFrame, output: str
) -> tuple[DataFrame, dict[str, LineCounts]]:
    """Write every export line that is skipped or only partly usable, with its ``fault``.

    Takes two DataFrames of ``line_no, line``. Returns the quarantined rows and the line counts per
    ``origin``, which are collected in the same pass as the write.
    """
    inputs = {
        "adjacency": (adjacency, adjacency_fault),
        "profile": (profiles, profile_fault),
    }
    validated = union_all(
        lines.select(
            lit(origin).alias("origin"),
            "line_no",
            detect_fault(col("line")).alias("fault"),
            "line",
        )
        for origin, (lines, detect_fault) in inputs.items()
    )
    metrics = (
        array(
            *(
                count_if((col("origin") == origin) & expr(condition))
                for condition in ("true", "fault IS NULL", "fault IS NOT NULL")
            )
        ).alias(origin)
        for origin in inputs
    )
    observation = Observation()
    quarantined = write_table(
        validated.observe(observation, *metrics).where("fault IS NOT NULL"), output
    )
    counts = {origin: LineCounts(*values) for origin, values in observation.get.items()}
    log.info("export lines: %s", counts)
    return quarantined, counts


# Each check is a pair of SQL expressions giving a row's contribution to the checked and failed counts.
_IDS_NOT_NULL = "(user_id IS NOT NULL AND friend_id IS NOT NULL)"
_LINK_CHECKS = {
    "null_id": ("copies", f"if({_IDS_NOT_NULL}, 0, copies)"),
    "repeated_link": (
        f"if({_IDS_NOT_NULL}, copies, 0)",
        f"if({_IDS_NOT_NULL}, copies - 1, 0)",
    ),
    "self_link": (_IDS_NOT_NULL, f"{_IDS_NOT_NULL} AND user_id = friend_id"),
}
_PAIR_CHECKS = {"one_way": ("if(reciprocal, 2, 1)", "NOT reciprocal")}
_USER_CHECKS = {
    "owner_without_profile": ("owner", "owner AND NOT profiled"),
    "friend_without_profile": ("listed", "listed AND NOT profiled"),
    "profile_without_list": ("profiled", "profiled AND NOT owner"),
    "unusable_birth_date": ("profiled", "profiled AND NOT born"),
}


def audit_links(
    links: DataFrame, profiles: DataFrame, as_of: date, violations_path: str
) -> DataFrame:
    """Return ``check_name, checked, failed`` for the eight data quality constraints the reports rely on.

    The failing links and users are written to ``violations_path``, partitioned by check.
    """
    link_counts = materialize(
        links.groupBy(*LINK_COLUMNS).agg(count("*").alias("copies"))
    )
    pairs = friend_pairs(link_counts.where("user_id <> friend_id")).selectExpr(
        "if(a_lists, user_a, user_b) AS user_id",
        "if(a_lists, user_b, user_a) AS friend_id",
        "reciprocal",
    )
    users = _get_user_roles(link_counts, profiles, as_of).withColumn(
        "friend_id", expr("bigint(NULL)")
    )
    check_groups = [
        (link_counts, _LINK_CHECKS),
        (pairs, _PAIR_CHECKS),
        (users, _USER_CHECKS),
    ]
    sum_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in ("checked", "failed")
    ]

    # Null out the ids of passing rows so partial aggregation reduces them to one row per check before the shuffle.
    check_results = materialize(
        union_all(_evaluate_checks(df, checks) for df, checks in check_groups)
        .groupBy(
            "check_name",
            *(expr(f"if(failed > 0, {name}, NULL) AS {name}") for name in LINK_COLUMNS),
        )
        .agg(*sum_exprs)
    )
    write_table(
        check_results.where("failed > 0").drop("checked"), violations_path, "check_name"
    )
    check_names = explode(
        lit([name for _, checks in check_groups for name in checks])
    ).alias("check_name")
    all_checks = links.sparkSession.range(1).select(check_names)
    return union_all([check_results, all_checks]).groupBy("check_name").agg(*sum_exprs)


def _get_user_roles(links: DataFrame, profiles: DataFrame, as_of: date) -> DataFrame:
    link_roles = complete_links(links).selectExpr(
        "stack(2, user_id, true, false, friend_id, false, true) AS (user_id, owner, listed)"
    )
    profile_roles = profiles.select(
        "user_id",
        lit(True).alias("profiled"),
        (col("birth_date") <= lit(as_of)).alias("born"),
    )
    role_exprs = (
        expr(f"count_if({role}) > 0 AS {role}")
        for role in ("owner", "listed", "profiled", "born")
    )
    return union_all([link_roles, profile_roles]).groupBy("user_id").agg(*role_exprs)


def _evaluate_checks(df: DataFrame, checks: dict[str, tuple[str, str]]) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', bigint({checked}), bigint({failed})"
        for name, (checked, failed) in checks.items()
    )
    return df.selectExpr(
        *LINK_COLUMNS,
        f"stack({len(checks)}, {stack_args}) AS (check_name, checked, failed)",
    )
