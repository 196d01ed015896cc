"""Shuffle a corpus uniformly into equal shards, using a seeded two-pass external shuffle.

The first pass hash-partitions the rows into buckets that fit in memory. The second loads each bucket,
applies a Fisher-Yates shuffle and writes it. The concatenated buckets form a uniform permutation (Sanders,
1998), which is split into shards. Texts cross the network once, and everything runs in the JVM.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from kithgraph import settings
from kithgraph.llm.records import bind, to_keyed_records, with_start_offsets

# Estimated memory overhead per row, excluding its text.
_ROW_BYTES = 256
_BUCKETS_PER_TASK = 32
_BUCKETS_PER_SECTION = 4096


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's contiguous position within its shard.

    Shard row counts differ by at most one. The same rows, ``seed`` and ``bucket_bytes`` give the
    same result on any cluster. Every row is kept exactly once, including rows with null or empty values;
    duplicates are shuffled independently. Existing ``shard`` and ``slot`` columns are replaced, and
    other columns pass through. With fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    num_rows, text_bytes = docs.select(
        count("*"), zeroifnull(F.sum(octet_length("text")))
    ).first()
    num_buckets = max(1, math.ceil((text_bytes + num_rows * _ROW_BYTES) / bucket_bytes))
    buckets = _shuffle_into_buckets(
        to_keyed_records(docs.drop("shard", "slot"), seed), num_buckets
    )

    rows = col("rows")
    indices_by_key = sort_array(
        transform(rows, lambda row, index: struct(row["key"], index.alias("at")))
    )["at"]
    permutation = fisher_yates(
        F.size(rows), lambda step: pmod(xxhash64(lit(seed), "bucket", step), step + 1)
    )
    shuffled = bind(
        indices_by_key,
        lambda indices: transform(
            permutation, lambda index: rows[indices[index]]["record"]
        ),
    )
    return (
        buckets.select("start", posexplode_outer(shuffled).alias("at", "record"))
        .withColumn(
            "shard", expr(f"(start + at) * {num_shards} div {max(num_rows, 1)}")
        )
        .selectExpr(
            "record.*",
            "int(shard) AS shard",
            f"start + at - (shard * {num_rows} + {num_shards - 1}) div {num_shards} AS slot",
        )
    )


def write_shards(
    docs: DataFrame,
    output_path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 4 << 20,
) -> DataFrame:
    """Write the result of :func:`shuffle_into_shards` as Parquet partitioned by shard, and read it back.

    ``output_path`` must not exist. Reading a shard's files in name order gives its rows in ``slot`` order.
    """
    sharded_docs = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    sharded_docs.sortWithinPartitions("shard", "slot").write.parquet(
        output_path, partitionBy="shard", compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(output_path)


def _shuffle_into_buckets(df: DataFrame, num_buckets: int) -> DataFrame:
    """Return ``bucket, start, rows``: each bucket's rows and the row count of all preceding buckets."""
    num_tasks = max(
        settings.partitions_for(df.sparkSession, num_buckets, 1),
        math.ceil(num_buckets / _BUCKETS_PER_TASK),
    )
    bucketed_rows = df.select(
        pmod("key", lit(num_buckets)).alias("bucket"), struct("*").alias("row")
    )
    section = expr(f"bucket div {_BUCKETS_PER_SECTION}")
    bucket_offsets = with_start_offsets(
        bucketed_rows.groupBy("bucket").count(), [], "bucket", section, "count"
    )
    # Union the offsets with the rows to share one shuffle. Each task gets adjacent buckets, so it writes few shards.
    return (
        bucketed_rows.unionByName(
            bucket_offsets.select("bucket", "start"), allowMissingColumns=True
        )
        .withColumn("task", expr(f"int(bucket * {num_tasks} div {num_buckets})"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "bucket")
        .agg(F.max("start").alias("start"), collect_list("row").alias("rows"))
    )


def fisher_yates(size: Column, draw_index: Callable[[Column], Column]) -> Column:
    """Permute ``0 .. size - 1`` by swapping positions ``i`` and ``draw_index(i) <= i``, for descending ``i``.

    Spark arrays are immutable, and the built-in ``shuffle`` depends on the partition. The swaps are
    therefore traced instead, as in Shun et al. (2015), giving exactly the same result in O(n log n).
    Undoing swap ``i`` takes two moves: move ``size + i`` sends the element at position ``i`` to the
    drawn position, and move ``i`` sends the displaced element to position ``i``. An element stays until
    the next move into its position, so pointer jumping along these chains finds its original position.
    """
    steps = sequence(lit(0), size - 1)

    def find_next_moves(sorted_moves: Column) -> Column:
        def link_to_successor(entry: Column, index: Column) -> Column:
            next_entry = get(sorted_moves, index + 1)
            successor = when(
                next_entry["place"] == entry["place"], next_entry["move"] - size
            )
            return struct(
                entry["move"], coalesce(successor, entry["move"]).alias("next")
            )

        return sort_array(transform(sorted_moves, link_to_successor))["next"]

    def resolve_original_positions(destinations: Column) -> Column:
        moves = transform(
            destinations,
            lambda position, move: struct(position.alias("place"), move.alias("move")),
        )
        last_moves = aggregate(
            sequence(lit(0), ceil(log2(size))),
            bind(sort_array(moves), find_next_moves),
            lambda successors, _: transform(successors, lambda move: successors[move]),
        )
        return transform(
            F.slice(last_moves, size + 1, size), lambda move: destinations[move]
        )

    return bind(
        concat(steps, transform(steps, lambda step: draw_index(step).cast("int"))),
        resolve_original_positions,
    )
