"""Import and export jobs that convert between text exports and typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array

from kithgraph import folders
from kithgraph.functions.labels import join_fields, format_id_list
from kithgraph.operators.links import LINK_COLUMNS, friend_pairs
from kithgraph.operators.ordering import OrderedGroups
from kithgraph.sources.exports import OnBadId, read_adjacency, read_links, read_profiles
from kithgraph.sources.results import write_table, write_text
from kithgraph.workspace import materialize


def import_adjacency(
    spark: SparkSession, adjacency: str, output: str, on_bad_id: OnBadId = "fail"
) -> DataFrame:
    """Load adjacency text into a new Parquet table with one sorted list per user, and return it."""
    folders.require_absent(spark, output)
    return write_table(read_adjacency(spark, adjacency, on_bad_id), output)


def import_profiles(
    spark: SparkSession, profiles: str, output: str, on_bad_id: OnBadId = "fail"
) -> DataFrame:
    """Load profile text into a new Parquet table, keeping the last record per user, and return it."""
    folders.require_absent(spark, output)
    return write_table(read_profiles(spark, profiles, on_bad_id), output)


def export_symmetric_lists(
    links: DataFrame, output: str, ids_per_line: int = 100
) -> DataFrame:
    """Write adjacency text with every link in both directions, and validate it by reading it back.

    Long lists are split across lines, which the readers merge again. Returns ``user_id, piece,
    line, repaired``, where ``repaired`` counts the ids missing from the user's original list.
    """
    folders.require_absent(links.sparkSession, output)
    symmetric_links = materialize(
        friend_pairs(links.where("user_id <> friend_id")).selectExpr(
            "stack(2, user_a, user_b, a_lists, user_b, user_a, b_lists)"
            " AS (user_id, friend_id, was_listed)"
        )
    )
    friend_ids = format_id_list(sort_array(collect_list("friend_id")))
    lines = materialize(
        OrderedGroups.of(symmetric_links, "user_id", "friend_id")
        .numbered("position")
        .rows.groupBy(
            "user_id", expr(f"int((position - 1) DIV {ids_per_line} + 1) AS piece")
        )
        .agg(
            join_fields("\t", col("user_id"), friend_ids).alias("line"),
            expr("int(count_if(NOT was_listed)) AS repaired"),
        )
    )
    write_text(lines.select("line"), output)
    _require_same_links(
        symmetric_links, read_links(links.sparkSession, output, "drop"), output
    )
    return lines


def _require_same_links(expected: DataFrame, actual: DataFrame, path: str) -> None:
    signed_links = expected.selectExpr(*LINK_COLUMNS, "1 AS sign").unionByName(
        actual.selectExpr(*LINK_COLUMNS, "-1 AS sign")
    )
    mismatch_count = (
        signed_links.groupBy(*LINK_COLUMNS)
        .agg(F.sum("sign").alias("excess"))
        .where("excess <> 0")
        .count()
    )
    if mismatch_count:
        raise RuntimeError(
            f"{mismatch_count} links differ between the lists and the text in {path}"
        )
