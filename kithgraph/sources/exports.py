"""Readers and parsers for the two text exports: adjacency lists and profiles.

An adjacency line is ``owner<TAB>id,id,...``. A profile line has ten comma-separated fields, with the
id first and the birth date last. Neither format supports quoting, and lines with the wrong number of
fields are skipped. The parsers take a DataFrame with ``line`` and ``line_no`` columns, where
``line_no`` can be of any type that sorts in file order.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    exists,
    explode_outer,
    get,
    lit,
    rtrim,
    size,
    split,
    when,
)

from kithgraph.functions.parsing import (
    split_list_items,
    parse_date,
    parse_id,
    split_fields,
)
from kithgraph.operators.links import friend_lists
from kithgraph.operators.profiles import deduplicate_users
from kithgraph.sources.tables import PROFILE_TEXT_COLUMNS

OnBadId = Literal["fail", "drop"]

_ADJACENCY_FIELDS = 2
_PROFILE_FIELDS = 10


class BadIdError(ValueError):
    """Raised when a strict read finds an id that is not a 64-bit decimal integer."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a text file or directory; ``line_no`` sorts by file name, then position."""
    return spark.read.text(path).selectExpr(
        "struct(_metadata.file_path AS file, _metadata.file_block_start AS block,"
        " monotonically_increasing_id() AS sequence) AS line_no",
        "value AS line",
    )


def restore_text(lines: DataFrame, path: str, keep_order: bool = True) -> str:
    """Write an archived line table back to text files, preserving order within and across files.

    Pass ``keep_order=False`` to skip the sort when order does not matter.
    """
    (lines.orderBy("line_no") if keep_order else lines).select("line").write.text(path)
    return path


def valid_records(lines: DataFrame, separator: str, field_count: int) -> DataFrame:
    """Split each line into a ``fields`` array and keep lines with exactly ``field_count`` fields."""
    split_df = lines.withColumn("fields", split_fields(col("line"), separator))
    return split_df.where(size("fields") == field_count)


def _is_blank(line: Column) -> Column:
    return rtrim(line, lit(" \t")) == ""


def adjacency_fault(line: Column) -> Column:
    """Return the reason an adjacency line is skipped or only partly parsed, or null if it is valid."""
    fields = split_fields(line, "\t")
    has_owner = parse_id(get(fields, 0)).isNotNull()
    has_bad_entry = exists(
        split_list_items(get(fields, 1)), lambda item: parse_id(item).isNull()
    )
    return (
        when(_is_blank(line), "blank")
        .when((size(fields) == 1) & has_owner, "no_friends")
        .when(size(fields) != _ADJACENCY_FIELDS, "field_count")
        .when(~has_owner, "bad_id")
        .when(has_bad_entry, "bad_entry")
    )


def profile_fault(line: Column) -> Column:
    """Return the reason a profile line is skipped or only partly parsed, or null if it is valid."""
    fields = split_fields(line, ",")
    return (
        when(_is_blank(line), "blank")
        .when(size(fields) != _PROFILE_FIELDS, "field_count")
        .when(parse_id(get(fields, 0)).isNull(), "bad_id")
        .when(parse_date(get(fields, _PROFILE_FIELDS - 1)).isNull(), "bad_date")
    )


def _check_ids(lines: DataFrame, get_rejection_reason, on_bad_id: OnBadId) -> None:
    """Validate ids in a separate pass, before any filter can hide a bad id or any output is written."""
    if on_bad_id not in ("fail", "drop"):
        raise ValueError(f"on_bad_id must be 'fail' or 'drop', not {on_bad_id!r}")
    if on_bad_id == "fail":
        text_df = lines.select("line")
        invalid_row = text_df.where(
            get_rejection_reason(col("line")).isin("bad_id", "bad_entry")
        ).first()
        if invalid_row is not None:
            raise BadIdError(f"bad id in line {invalid_row.line!r:.200}")


def parse_links(lines: DataFrame, on_bad_id: OnBadId = "fail") -> DataFrame:
    """Parse adjacency lines into one ``user_id, friend_id`` row per entry, keeping duplicates.

    With ``on_bad_id="drop"``, lines with an invalid owner id are dropped. An invalid entry or a list of
    only commas produces a null ``friend_id``. Operators ignore the null, but the owner stays in the data.
    """
    _check_ids(lines, adjacency_fault, on_bad_id)
    return (
        valid_records(lines.select("line"), "\t", _ADJACENCY_FIELDS)
        .select(
            parse_id(get("fields", 0)).alias("user_id"), get("fields", 1).alias("items")
        )
        .where("user_id IS NOT NULL")
        .select("user_id", explode_outer(split_list_items(col("items"))).alias("item"))
        .select("user_id", parse_id(col("item")).alias("friend_id"))
    )


def parse_profiles(lines: DataFrame, on_bad_id: OnBadId = "fail") -> DataFrame:
    """Parse the last profile line for each id. Text is kept verbatim and invalid dates become null."""
    _check_ids(lines, profile_fault, on_bad_id)
    keyed_lines = (
        valid_records(lines, ",", _PROFILE_FIELDS)
        .select(parse_id(get("fields", 0)).alias("user_id"), "line_no", "line")
        .where("user_id IS NOT NULL")
    )
    fields = split("line", ",")
    return deduplicate_users(keyed_lines, "line_no").select(
        "user_id",
        *(
            fields[index].alias(name)
            for index, name in enumerate(PROFILE_TEXT_COLUMNS, start=1)
        ),
        parse_date(fields[_PROFILE_FIELDS - 1]).alias("birth_date"),
    )


def read_links(
    spark: SparkSession, path: str, on_bad_id: OnBadId = "fail"
) -> DataFrame:
    """Read an adjacency export as one row per list entry; see :func:`parse_links`."""
    return parse_links(read_lines(spark, path), on_bad_id)


def read_adjacency(
    spark: SparkSession, path: str, on_bad_id: OnBadId = "fail"
) -> DataFrame:
    """Read an adjacency export as ``user_id, friends``, merging each owner's lines into a sorted set."""
    return friend_lists(read_links(spark, path, on_bad_id))


def read_profiles(
    spark: SparkSession, path: str, on_bad_id: OnBadId = "fail"
) -> DataFrame:
    """Read a profile export as a typed DataFrame; see :func:`parse_profiles`."""
    return parse_profiles(read_lines(spark, path), on_bad_id)
