"""Hash-partition users into blocks, for steps in which a task processes a whole block at once.

Per-row shuffle overhead outweighs the few ids in each row. Each task therefore sends its rows for a block
as a *message*, one compressed Arrow batch, and Spark groups the messages by block. The number of
blocks grows with the input, while their size does not.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithgraph import settings

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (destination, columns) pairs without nulls. The destination is one block id for all rows, or one per row.
BlockMessages = Iterable[tuple[int | np.ndarray, dict]]

_MESSAGE_SCHEMA = "block INT, sender INT, batch BINARY"
_ROWS_PER_TASK = 1_000_000
_PARTITION_BUFFER_BYTES = 32 << 20

_balanced_keys_cache: dict[tuple[int, int], list[int]] = {}


class Columns(dict):
    """Arrays keyed by column name. A column that received no rows defaults to an empty array."""

    def __missing__(self, name: str) -> np.ndarray:
        return np.zeros(0, np.int64)


@dataclass(frozen=True)
class Blocks:
    """A block partitioning whose shuffle ``keys`` distribute the blocks evenly across ``tasks``."""

    keys: list[int]
    tasks: int

    @property
    def count(self) -> int:
        return len(self.keys)

    def home(self, ids: np.ndarray) -> np.ndarray:
        """Return the block that each id hashes to."""
        return ((_hash_ids(ids) >> 32) * self.count >> 32).astype(np.int32)

    def dealt(
        self, df: DataFrame, key: str | Callable[[Columns], BlockMessages]
    ) -> DataFrame:
        """Pack ``df`` into per-block messages. ``key`` is a column to hash or a routing function."""

        def partition_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for columns in map(_columns, _chunk_batches(batches)):
                yield from _serialize_messages(
                    0,
                    (
                        key(columns)
                        if callable(key)
                        else [(self.home(columns[key]), columns)]
                    ),
                ).to_batches()

        return df.mapInArrow(partition_batches, _MESSAGE_SCHEMA)

    def step(
        self,
        func: Callable[[int, Columns], BlockMessages],
        messages: DataFrame | None,
        cached_df: DataFrame | None = None,
        by: str = "user_id",
    ) -> DataFrame:
        """Call ``func`` with each block's id and received columns, and return the messages it emits.

        Rows in a column are ordered by sender id, then by the order in which they were sent.
        ``cached_df`` comes from :meth:`kept`. ``by`` is the id that the messages are routed by,
        and labels their shuffle in query plans.
        """
        return self._applied(
            lambda block, columns: _serialize_messages(block, func(block, columns)),
            _MESSAGE_SCHEMA,
            messages,
            cached_df,
            by,
        )

    def rows(
        self,
        func: Callable[[Columns], dict],
        schema: str,
        messages: DataFrame | None,
        cached_df: DataFrame | None = None,
        by: str = "user_id",
    ) -> DataFrame:
        """Run a final :meth:`step` that returns plain rows. Columns that ``func`` omits come from the block's input."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def unpack(_: int, columns: Columns) -> pa.Table:
            columns.update(func(columns))
            return pa.table({name: columns[name] for name in arrow_schema.names}).cast(
                arrow_schema
            )

        return self._applied(unpack, schema, messages, cached_df, by)

    @contextmanager
    def kept(self, messages: DataFrame) -> Iterator[DataFrame]:
        """Cache ``messages`` partitioned by block, so that multiple steps can read them without a shuffle."""
        cached_df = (
            self._shuffled(messages, "block").sortWithinPartitions("block").persist()
        )
        try:
            # The planner only knows a cache's partitioning once it is materialized.
            cached_df.count()
            yield cached_df
        finally:
            cached_df.unpersist()

    def _shuffled(self, messages: DataFrame, name: str) -> DataFrame:
        key_expr = f"array({', '.join(map(str, self.keys))})[block] AS {name}"
        return messages.selectExpr(key_expr, "sender", "batch").repartition(
            self.tasks, name
        )

    def _applied(
        self,
        func: Callable,
        schema: str,
        messages: DataFrame | None,
        cached_df: DataFrame | None,
        by: str,
    ) -> DataFrame:
        def process_block(key: tuple, *tables: pa.Table) -> pa.Table:
            columns = _columns(batch for table in tables for batch in _opened(table))
            return func(self.keys.index(key[0].as_py()), columns)

        if messages is None:
            return cached_df.groupBy("block").applyInArrow(
                lambda key, cached: process_block(key, cached), schema
            )
        grouped = self._shuffled(messages, f"{by}_block").groupBy(f"{by}_block")
        if cached_df is None:
            return grouped.applyInArrow(
                lambda key, incoming: process_block(key, incoming), schema
            )
        cogrouped = grouped.cogroup(cached_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda key, incoming, cached: process_block(key, incoming, cached), schema
        )


def plan_blocks(spark: SparkSession, num_rows: int, blocks_per_task: int = 1) -> Blocks:
    """Plan blocks for about ``num_rows`` rows. Wide rows need several ``blocks_per_task``, processed sequentially."""
    num_cores = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_rows / settings.hot_key_rows(spark)),
    )
    num_tasks = max(2, num_cores, math.ceil(num_rows / _ROWS_PER_TASK))
    if (num_tasks, blocks_per_task) not in _balanced_keys_cache:
        # Hash-partitioning so few block ids directly would leave a third of the tasks idle.
        candidate_keys = spark.range(
            0, 40 * num_tasks * blocks_per_task, 1, 1
        ).selectExpr("int(id) AS key")
        keys_by_task = candidate_keys.groupBy(pmod(F.hash("key"), lit(num_tasks))).agg(
            F.slice(collect_list("key"), 1, blocks_per_task)
        )
        _balanced_keys_cache[num_tasks, blocks_per_task] = sorted(
            key for _, keys in keys_by_task.collect() for key in keys
        )
    return Blocks(_balanced_keys_cache[num_tasks, blocks_per_task], num_tasks)


def unique_ids_by_block(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in block order (the order replies arrive in), and each id's index among them."""
    first_indices, inverse_indices = group_indices(_hash_ids(ids))
    return ids[first_indices], inverse_indices


def ascending(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by the given integer columns.

    NumPy's sort is ten times faster than its argsort, so the row index is packed into each value's low bits.
    """
    order = np.arange(len(columns[0]))
    index_bits = len(columns[0]).bit_length()
    row_indices = order.view(np.uint64)
    for values in reversed(columns if index_bits else ()):
        remaining = values.astype(np.uint64) - values.min().astype(np.uint64)
        while remaining.any():
            packed = remaining[order]
            packed <<= index_bits
            packed |= row_indices
            packed.sort()
            packed &= (1 << index_bits) - 1
            order = order[packed.view(np.int64)]
            remaining >>= 64 - index_bits
    return order


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row in each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return is_run_start


def group_indices(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row, in ascending value order, and each row's group index."""
    order = ascending(*columns)
    is_run_start = run_starts(*(values[order] for values in columns))
    inverse_indices = np.empty_like(order)
    inverse_indices[order] = np.cumsum(is_run_start) - 1
    return order[is_run_start], inverse_indices


def find_positions(known_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the index of each id's first occurrence in ``known_ids``, or -1 if it is missing."""
    return (
        pc.index_in(ids, pa.array(known_ids)).fill_null(-1).to_numpy().astype(np.int64)
    )


def taken(columns: dict, rows: np.ndarray) -> dict:
    return {name: values[rows] for name, values in columns.items()}


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    """Hash ids with the SplitMix64 finaliser, which is collision-free."""
    values = ids.astype(np.uint64)
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    chunk, chunk_bytes = [], 0
    for batch in batches:
        chunk.append(batch)
        chunk_bytes += batch.nbytes
        if chunk_bytes >= _PARTITION_BUFFER_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _columns(batches: Iterable[pa.RecordBatch]) -> Columns:
    """Concatenate batches by column, as NumPy arrays for primitive types and Arrow arrays otherwise."""
    chunks, columns = defaultdict(list), Columns()
    for batch in batches:
        for name, values in zip(batch.schema.names, batch.columns):
            chunks[name].append(values)
    for name in list(chunks):
        values = pa.concat_arrays(chunks.pop(name))
        columns[name] = (
            values.to_numpy(zero_copy_only=False)
            if pa.types.is_primitive(values.type)
            else values
        )
    return columns


def _opened(messages: pa.Table) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in messages.sort_by("sender")["batch"]:
        yield from pa.ipc.open_stream(batch.as_buffer(), options=options)


def _serialize_messages(sender: int, messages: BlockMessages) -> pa.Table:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    blocks = []
    batches = []
    for destinations, columns in messages:
        rows = pa.record_batch(columns)
        destinations = np.broadcast_to(destinations, len(rows))
        sizes = np.bincount(destinations)
        if (destinations[1:] < destinations[:-1]).any():
            rows = rows.take(ascending(destinations))
        for block, end in zip(np.flatnonzero(sizes), np.cumsum(sizes[sizes > 0])):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
                stream.write_batch(rows[end - sizes[block] : end])
            blocks.append(block)
            batches.append(sink.getvalue().to_pybytes())
    return pa.table(
        {
            "block": np.array(blocks, np.int32),
            "sender": np.full(len(blocks), sender, np.int32),
            "batch": pa.array(batches, pa.binary()),
        }
    )
