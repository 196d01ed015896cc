"""Rankings, running aggregates, as-of joins and state intervals, without sorting a large group in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from kithgraph.operators.skew import HotKeys, Key, key_columns
from kithgraph.workspace import materialize

_SLICE = "_slice"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows, sorted and numbered by ``place``. Each task emits at most ``k`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def top_per_group(
    df: DataFrame, key: Key, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered by ``place``.

    Spark applies the limit in every task, so hot groups are truncated before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns(key)).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).where(f"place <= {k}")


def latest_per_key(df: DataFrame, key: Key, order_by: Key) -> DataFrame:
    """Return the row with the greatest ``order_by`` value per key, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_columns(key)]
    latest_row = max_by(struct(*value_cols), struct(*key_columns(order_by)))
    grouped = df.groupBy(*key_columns(key)).agg(latest_row.alias("_winner"))
    return grouped.select(*key_columns(key), "_winner.*")


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions over groups of any size.

    Ordinary groups use a plain window. Hot groups are range-partitioned into slices; each slice is
    scanned independently, and a one-row aggregate propagates its result to the other slices. Keys
    must not be null, and ``order`` must be unique within a group.
    """

    whole: DataFrame
    sliced: DataFrame | None
    keys: list[str]
    order: list[str]

    @classmethod
    def of(cls, df: DataFrame, key: Key, order_by: Key) -> OrderedGroups:
        keys = key_columns(key)
        order_by = key_columns(order_by)
        df = materialize(df)
        hot_keys = HotKeys.find(df, keys)
        if not hot_keys:
            return cls(df, None, keys, order_by)
        range_partitioned = df.where(hot_keys.holds(keys)).repartitionByRange(
            sum(hot_keys.salts.values()), *keys, *order_by
        )
        sliced = materialize(range_partitioned.withColumn(_SLICE, spark_partition_id()))
        return cls(df.where(~hot_keys.holds(keys)), sliced, keys, order_by)

    @property
    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(_SLICE))

    def where(self, condition: Column | str) -> OrderedGroups:
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def running_sum(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the sum of ``value`` up to and including each row."""
        return self._scan(
            output_col,
            value,
            F.sum,
            F.sum(value),
            lambda local_sum, offset: local_sum + zeroifnull(offset),
            0,
        )

    def numbered(self, output_col: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        return self.running_sum(output_col, lit(1))

    def previous(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the nearest non-null ``value`` before each row."""
        return self._nearest(output_col, value, max_by, asc)

    def following(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the nearest non-null ``value`` after each row."""
        return self._nearest(output_col, value, min_by, desc)

    def _nearest(
        self, output_col: str, value: Column, boundary_fn: Callable, direction: Callable
    ) -> OrderedGroups:
        slice_agg = boundary_fn(value, when(value.isNotNull(), struct(*self.order)))
        return self._scan(
            output_col,
            value,
            lambda column: last(column, True),
            slice_agg,
            coalesce,
            -1,
            direction,
        )

    def _scan(
        self,
        output_col: str,
        value: Column,
        window_fn: Callable[[Column], Column],
        slice_agg: Column,
        combine_fn: Callable[[Column, Column], Column],
        frame_end: int,
        direction: Callable[[str], Column] = asc,
    ) -> OrderedGroups:
        def apply_window(
            column: Column, partition_by: list[str], order_by: list[str], end: int
        ) -> Column:
            window = Window.partitionBy(*partition_by).orderBy(
                *map(direction, order_by)
            )
            return window_fn(column).over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )

        unsliced = self.whole.withColumn(
            output_col, apply_window(value, self.keys, self.order, frame_end)
        )
        if self.sliced is None:
            return replace(self, whole=unsliced)

        sliced = materialize(self.sliced)
        slice_key = [*self.keys, _SLICE]
        prefix_aggregates = (
            sliced.groupBy(*slice_key)
            .agg(slice_agg.alias("_carried"))
            .withColumn(
                "_carried", apply_window(col("_carried"), self.keys, [_SLICE], -1)
            )
        )
        local_result = apply_window(value, slice_key, self.order, frame_end)
        sliced = sliced.join(prefix_aggregates, slice_key).withColumn(
            output_col, combine_fn(local_result, col("_carried"))
        )
        return replace(self, whole=unsliced, sliced=sliced.drop("_carried"))


def numbered(df: DataFrame, order_by: Key, output_col: str) -> DataFrame:
    """Add a 1-based row number across the whole DataFrame."""
    global_group = OrderedGroups.of(df.withColumn("_all", lit(0)), "_all", order_by)
    return global_group.numbered(output_col).rows.drop("_all")


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    key: Key,
    time_col: str,
    tie_break_col: str,
    forward: bool = False,
) -> DataFrame:
    """Add a ``fact`` struct to each probe: the latest fact for its key at or before its ``time_col``.

    With ``forward``, match the first fact at or after that time. ``tie_break_col`` orders facts with
    equal timestamps, and facts with a null timestamp sort first. ``fact`` is null if there is no match.
    The two sides are merged in time order, so the work is linear even if both are skewed on one key.
    """
    keys = key_columns(key)
    timeline = union_all(
        [
            probes.withColumn("_turn", lit(0)),
            facts.select(
                *keys,
                time_col,
                lit(1 if forward else -1).alias("_turn"),
                col(tie_break_col).alias("_tie"),
                struct(*(name for name in facts.columns if name not in keys)).alias(
                    "_fact"
                ),
            ),
        ]
    )
    groups = OrderedGroups.of(timeline, keys, [time_col, "_turn", "_tie"])
    add_nearest = groups.following if forward else groups.previous
    return (
        add_nearest("fact", col("_fact"))
        .rows.where("_turn = 0")
        .select(*probes.columns, "fact")
    )


def state_intervals(states: DataFrame, key: Key, order_by: Sequence[str]) -> DataFrame:
    """Convert a state log into the intervals during which each key had the same non-null ``state``.

    ``order_by`` must start with the time column. A null ``state`` closes the open interval, and consecutive
    duplicates are ignored. Returns the first row of each interval, with ``period_no`` and ``closed_at``.
    """
    transitions = (
        OrderedGroups.of(states, key, order_by)
        .previous("before", struct("state"))
        .where("NOT state <=> before.state")
        .running_sum("period_no", expr("int(state IS NOT NULL)"))
        .following("closed_at", col(order_by[0]))
    )
    return transitions.rows.where("state IS NOT NULL").withColumn(
        "period_no", expr("int(period_no)")
    )
