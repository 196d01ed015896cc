"""Readers and writers for results: ``key<TAB>value`` text reports and Parquet tables.

==================  =================================================================
``pair_list``       ``a,b<TAB>id,id``; the tab is kept when the list is empty
``pair_count``      ``a,b<TAB>n``
``pair_labels``     ``a,b<TAB>[name:state,name:state]``
``user_min_age``    ``id<TAB>name,street,city,state,47.0``; no value if age is null
``ranked_user``     ``<TAB>name,street,city,state,47.0``
==================  =================================================================

Fields are not quoted, so text containing a comma does not round-trip; profiles parsed from a text export
never contain one. Line breaks in text are replaced with spaces. Writers never overwrite existing output
and fail if the path already exists.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    lit,
    split,
    try_element_at,
    when,
)

from kithgraph import folders
from kithgraph.functions.labels import join_fields, format_id_list, replace_line_breaks
from kithgraph.functions.parsing import split_list_items
from kithgraph.operators.links import PAIR_COLUMNS
from kithgraph.operators.profiles import ADDRESS_COLUMNS


class _FieldCodec(NamedTuple):
    """Formatter and parser for the key or value of a tab-separated line."""

    format: Callable[[], Column]
    parse: Callable[[Column], list[Column]]


def _parse_pair(text: Column) -> list[Column]:
    ids = split(text, ",")
    return [
        ids[index].cast("bigint").alias(name) for index, name in enumerate(PAIR_COLUMNS)
    ]


def _parse_ids(text: Column) -> list[Column]:
    return [
        coalesce(split_list_items(text).cast("array<bigint>"), array()).alias(
            "mutual_friends"
        )
    ]


def _format_address_and_age() -> Column:
    age = col("min_friend_age")
    fields = [*map(col, ADDRESS_COLUMNS), age.cast("decimal(11, 1)")]
    return when(age.isNotNull(), replace_line_breaks(join_fields(",", *fields)))


def _parse_address_and_age(text: Column) -> list[Column]:
    fields = split_list_items(text)
    age = try_element_at(fields, lit(-1)).cast("double").cast("int")
    address = [
        get(fields, index).alias(name) for index, name in enumerate(ADDRESS_COLUMNS)
    ]
    return [*address, age.alias("min_friend_age")]


def _scalar_codec(name: str, data_type: str) -> _FieldCodec:
    return _FieldCodec(
        lambda: col(name), lambda text: [text.cast(data_type).alias(name)]
    )


_EMPTY_CODEC = _FieldCodec(lambda: lit(""), lambda text: [])
_PAIR_CODEC = _FieldCodec(
    lambda: join_fields(",", *map(col, PAIR_COLUMNS)), _parse_pair
)
_IDS_CODEC = _FieldCodec(lambda: format_id_list(col("mutual_friends")), _parse_ids)
_LABELS_CODEC = _FieldCodec(
    lambda: replace_line_breaks(col("friends")), lambda text: [text.alias("friends")]
)
_ADDRESS_AND_AGE_CODEC = _FieldCodec(_format_address_and_age, _parse_address_and_age)

LAYOUTS = {
    "pair_list": (_PAIR_CODEC, _IDS_CODEC),
    "pair_count": (_PAIR_CODEC, _scalar_codec("mutual_count", "bigint")),
    "pair_labels": (_PAIR_CODEC, _LABELS_CODEC),
    "user_min_age": (_scalar_codec("user_id", "bigint"), _ADDRESS_AND_AGE_CODEC),
    "ranked_user": (_EMPTY_CODEC, _ADDRESS_AND_AGE_CODEC),
}


def _get_codecs(layout: str) -> tuple[_FieldCodec, _FieldCodec]:
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}; choose from {', '.join(LAYOUTS)}")
    return LAYOUTS[layout]


def write_text(lines: DataFrame, path: str) -> int:
    """Write a single-column DataFrame as text to a new directory and return the line count."""
    folders.require_absent(lines.sparkSession, path)
    observation = Observation()
    lines.observe(observation, count("*").alias("lines")).write.text(path)
    folders.write_success_marker(lines.sparkSession, path)
    return observation.get["lines"]


def write_result(df: DataFrame, path: str, layout: str) -> int:
    """Write ``df`` to a new directory in the given text layout and return the line count."""
    key_codec, value_codec = _get_codecs(layout)
    return write_text(
        df.select(join_fields("\t", key_codec.format(), value_codec.format())), path
    )


def read_result(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read a saved text result as a typed DataFrame."""
    key_codec, value_codec = _get_codecs(layout)
    split_df = spark.read.text(path).select(split("value", "\t", 2).alias("halves"))
    return split_df.select(
        *key_codec.parse(get("halves", 0)), *value_codec.parse(get("halves", 1))
    )


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    spark = df.sparkSession
    folders.require_absent(spark, path)
    df.write.parquet(path, partitionBy=partition_by)
    folders.write_success_marker(spark, path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
