"""Helpers for row keys, cumulative offsets and materialization, using only built-in DataFrame functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    first,
    lit,
    sha2,
    struct,
    to_json,
    transform,
    xxhash64,
)

from kithgraph.workspace import materialize

_COPIES_PER_TASK = 10_000
_FULL_PRECISION_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def to_keyed_records(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``key, record``: each row as a struct, with a unique pseudo-random 64-bit key.

    The struct prevents name collisions between input and internal columns. Keys do not depend on row
    order or partitioning, so they are stable across task retries. They are hashes of ``doc_id`` if it
    is unique, and otherwise of the whole row and its index among its duplicates.
    """
    keyed_records = docs.select(
        xxhash64(lit(seed), "doc_id").alias("key"), struct("*").alias("record")
    )
    if keyed_records.groupBy("key").count().where("count > 1").isEmpty():
        return keyed_records
    # Spark 4.1 miscompiles nested column pruning through two explodes, so hide the fields from the optimizer.
    record = bind(col("record"), lambda x: x).alias("record")
    return (
        keyed_records.groupBy(
            sha2(to_json("record", _FULL_PRECISION_TIME_FORMATS), 256).alias("content")
        )
        .agg(first("record").alias("record"), count("*").alias("copies"))
        .withColumn("low", expr(f"explode(sequence(1, copies, {_COPIES_PER_TASK}))"))
        .repartition("content", "low")
        .withColumn(
            "copy",
            expr(
                f"explode(sequence(low, least(copies, low + {_COPIES_PER_TASK - 1})))"
            ),
        )
        .select(xxhash64(lit(seed), "content", "copy").alias("key"), record)
    )


def with_start_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    section: Column,
    size_col: str,
) -> DataFrame:
    """Add ``start``: the exclusive prefix sum of ``size_col`` within each group, ordered by ``order_col``.

    ``section`` must be non-decreasing in ``order_col``. Each window partition sorts one section rather
    than the whole group, and is then offset by the totals of the preceding sections.
    """

    def exclusive_prefix_sum(partition_cols: Sequence[str], sort_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(size_col).over(window) - col(size_col)

    df = df.withColumn("section", section)
    section_keys = [*group_cols, "section"]
    section_totals = df.groupBy(*section_keys).agg(F.sum(size_col).alias(size_col))
    section_offsets = section_totals.select(
        *section_keys, exclusive_prefix_sum(group_cols, "section").alias("carried")
    )
    with_offsets = df.join(section_offsets, section_keys).withColumn(
        "start", col("carried") + exclusive_prefix_sum(section_keys, order_col)
    )
    return with_offsets.drop("section", "carried")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a loop."""
    return transform(array(value), body)[0]


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and let Spark clean up the upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
