"""Salted joins for skewed data, where a few hot keys account for a large share of the rows.

Adaptive query execution splits a skewed join only if no operator sits between the join and its two
shuffles, and only if the next operator does not reuse the join's partitioning. Graph query plans rarely
meet both conditions, so hot keys are detected up front and salted explicitly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StructType, VariantType

from kithgraph import settings
from kithgraph.workspace import is_stored, row_count

Key = str | Sequence[str]

SALT = "_salt"
# Keys outside the 1,000 most frequent are not salted; each accounts for under 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_MAX_SALTS = 20_000
# A table up to this multiple of the hot key threshold fits in one task, regardless of skew.
_HOT_KEYS_PER_TASK = 5
# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_ROWS = 200


def key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _key_hash_sql(key: Key) -> str:
    return f"xxhash64({', '.join(key_columns(key))})"


def _flatten_fields(
    schema: StructType, get_column: Callable[[str], Column]
) -> Iterator[Column]:
    """Yield the atomic, non-variant columns of ``schema``, recursing into structs."""
    for column in schema:
        if isinstance(column.dataType, StructType):
            yield from _flatten_fields(
                column.dataType, get_column(column.name).getField
            )
        elif isinstance(column.dataType, AtomicType) and not isinstance(
            column.dataType, VariantType
        ):
            yield get_column(column.name)


@dataclass(frozen=True)
class HotKeys:
    """A table's most frequent keys, stored as a mapping from key hash to number of salt buckets."""

    salts: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def find(cls, df: DataFrame, *keys: Key) -> HotKeys:
        """Detect hot keys in a sample of ``df``. Counts are pooled across ``keys``, such as a pair's endpoints."""
        threshold = settings.hot_key_rows(df.sparkSession)
        if is_stored(df) and row_count(df) <= _HOT_KEYS_PER_TASK * threshold:
            return cls()
        fraction = min(1.0, _SAMPLED_ROWS / threshold)
        sizes = (
            df.sample(fraction, seed=0)
            .selectExpr(
                f"explode(array({', '.join(map(_key_hash_sql, keys))})) AS digest"
            )
            .groupBy("digest")
            .agg((count("*") / fraction).alias("size"))
        )
        return cls._heaviest(sizes, threshold)

    @classmethod
    def from_sizes(
        cls, sizes: DataFrame, key: Key, size_column: str, max_size: int | None
    ) -> HotKeys:
        """Detect hot keys from precomputed group sizes with a known ``max_size``."""
        threshold = settings.hot_key_rows(sizes.sparkSession)
        if (max_size or 0) <= threshold:
            return cls()
        return cls._heaviest(
            sizes.selectExpr(
                f"{_key_hash_sql(key)} AS digest", f"{size_column} AS size"
            ),
            threshold,
        )

    @classmethod
    def _heaviest(cls, sizes: DataFrame, threshold: int) -> HotKeys:
        top_keys = (
            sizes.where(f"size > {threshold}").orderBy(desc("size")).take(_MAX_HOT_KEYS)
        )
        return cls(
            {
                row.digest: min(math.ceil(row.size / threshold), _MAX_SALTS)
                for row in top_keys
            }
        )

    def __len__(self) -> int:
        return len(self.salts)

    def __or__(self, other: HotKeys) -> HotKeys:
        return HotKeys(Counter(self.salts) | Counter(other.salts))

    def holds(self, key: Key) -> Column:
        """Return a predicate that is true for rows with a hot key. Null keys can also be hot."""
        literals = ", ".join(f"{key_hash}L" for key_hash in self.salts)
        return expr(f"{_key_hash_sql(key)} IN ({literals})") if self else lit(False)

    def _salt_count(self, key: Key) -> Column:
        entries = ", ".join(
            f"{key_hash}L, {num_salts}" for key_hash, num_salts in self.salts.items()
        )
        return when(
            self.holds(key), expr(f"map({entries})[{_key_hash_sql(key)}]")
        ).otherwise(1)

    def salted(
        self, df: DataFrame, key: Key, spread_by: Column | None = None
    ) -> DataFrame:
        """Add a salt column. By default it hashes the row's scalar values, so task retries are deterministic."""
        if spread_by is None:
            spread_by = xxhash64(*_flatten_fields(df.schema, col))
        return df.withColumn(SALT, pmod(spread_by, self._salt_count(key)).cast("int"))

    def replicated(self, table: DataFrame, key: Key) -> DataFrame:
        """Replicate each hot key's rows once per salt value."""
        return table.withColumn(
            SALT, explode(sequence(lit(0), self._salt_count(key) - 1))
        )

    def lookup(
        self,
        df: DataFrame,
        table: DataFrame,
        key: Key,
        how: str = "inner",
        spread_by: Column | None = None,
    ) -> DataFrame:
        """Join the skewed ``df`` to a lookup ``table`` with few rows per key, salting the hot keys.

        ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        """
        if not self:
            return df.join(table, key_columns(key), how)
        salted = self.salted(df, key, spread_by)
        return salted.join(
            self.replicated(table, key), [*key_columns(key), SALT], how
        ).drop(SALT)

    def reduced(
        self, df: DataFrame, key: Key, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Compute ``aggregate(df)`` after one shuffle of the raw rows. Every grouping must include ``key``.

        Non-hot keys have too few rows per task to benefit from partial aggregation. Only hot keys are
        aggregated before the shuffle, which requires a second scan of ``df``.
        """
        non_hot_result = aggregate(
            df.where(~self.holds(key)).repartition(*key_columns(key))
        )
        return (
            non_hot_result.unionByName(aggregate(df.where(self.holds(key))))
            if self
            else non_hot_result
        )

    def at_both_ends(
        self,
        pairs: DataFrame,
        users: DataFrame,
        how: str = "inner",
        scope: Sequence[str] = (),
    ) -> DataFrame:
        """Join both ``user_a`` and ``user_b`` to ``users``, which is keyed by ``scope`` and ``user_id``.

        The non-key columns of ``users`` are added twice, with the suffixes ``_a`` and ``_b``.
        """
        value_columns = [
            name for name in users.columns if name not in (*scope, "user_id")
        ]
        for side in "ab":
            renamed = users.selectExpr(
                *scope,
                f"user_id AS user_{side}",
                *(f"{name} AS {name}_{side}" for name in value_columns),
            )
            pairs = self.lookup(pairs, renamed, [*scope, f"user_{side}"], how)
        return pairs


def estimate_key_counts(df: DataFrame, key: str) -> tuple[int, list[tuple]]:
    """Estimate the total row count and each hot key's ``(value, count)`` from one sample.

    The ``key`` column must not contain nulls.
    """
    threshold = settings.hot_key_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS / threshold)
    sizes = (
        df.select(key)
        .sample(fraction, seed=0)
        .rollup(key)
        .agg(ceil(count("*") / fraction).alias("size"))
    )
    total_and_hot_keys = sizes.where(f"{key} IS NULL OR size > {threshold}")
    counts = dict(total_and_hot_keys.orderBy(desc("size")).take(_MAX_HOT_KEYS + 1))
    return counts.pop(None, 0), list(counts.items())


def lookup(
    df: DataFrame,
    table: DataFrame,
    key: Key,
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Detect hot keys in ``df`` and join it to ``table``. ``df`` is scanned twice, so it should be cheap to read.

    If ``table_rows``, the measured row count of a narrow ``table``, is small, a broadcast join is used instead.
    """
    if table_rows is not None and table_rows <= settings.hot_key_rows(df.sparkSession):
        return df.join(broadcast(table), key_columns(key), how)
    return HotKeys.find(df, key).lookup(df, table, key, how)


def prefilter_by_keys(table: DataFrame, keys: DataFrame, key_rows: int) -> DataFrame:
    """Filter ``table`` with a broadcast semi join on ``keys`` if their row count, ``key_rows``, is small.

    A left join cannot broadcast its left side, so without this filter a small batch would trigger a
    full shuffle of a large table.
    """
    limit = settings.hot_key_rows(table.sparkSession)
    if key_rows > limit or (is_stored(table) and row_count(table) <= limit):
        return table
    return table.join(broadcast(keys), keys.columns, "left_semi")


def with_join_hint(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join if a materialized table has too many rows to broadcast, regardless of file size."""
    return (
        table
        if row_count(table) <= settings.hot_key_rows(table.sparkSession)
        else table.hint("merge")
    )


def input_split_salt() -> Column:
    """Return a ``spread_by`` expression for rows read directly from a file scan.

    The hash includes the partition id, so exact duplicates from different input splits are also spread out.
    """
    return xxhash64("*", spark_partition_id())
