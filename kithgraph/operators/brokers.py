"""Betweenness centrality using multi-source BFS (Brandes, 2001; Then et al., 2014).

Sources are split into batches of 64, with one bit per source. A BFS over the bitmasks alone finds which arcs
lie on a shortest path from each source. Path counting and dependency back-propagation then use only those
arcs. Each row covers one user and one batch: a ``sources`` bitmask, and a packed double per set bit.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from kithgraph.operators.graph import FriendGraph, Send, relay
from kithgraph.operators.ordering import union_all
from kithgraph.workspace import materialize, release, row_count

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARCS_PER_TASK = 500_000

_SOURCES_PER_BATCH = 64
_USERS_PER_GROUP = 10_000
_ROW_SCHEMA = "batch INT, user_id BIGINT, sources BIGINT, value BINARY"


def accumulate_dependencies(
    graph: FriendGraph,
    send: Send,
    edges_with_rise: DataFrame,
    sources: DataFrame,
    totals: DataFrame,
) -> DataFrame:
    """Add each user's per-source betweenness contribution (``credit``) and its ``square`` to ``totals``.

    ``sources`` has ``user_id, number``, numbered from 0. ``edges_with_rise`` has the edges with their ``rise``
    from ``user_a`` to ``user_b``. ``send`` passes messages along the graph's arcs.

    Every path can be found from both endpoints, with weights that sum to one. The larger weight goes to the
    direction with positive ``rise``, away from the highest-degree user. Nearly all sources are on that user's
    side of a broker, so the estimate does not depend on sampling one of the few on the other side.
    """
    batches = range((row_count(sources) - 1) // _SOURCES_PER_BATCH + 1)
    source_masks = sources.selectExpr(
        f"int(number DIV {_SOURCES_PER_BATCH}) AS batch",
        "user_id",
        f"shiftleft(1L, int(number % {_SOURCES_PER_BATCH})) AS sources",
    )
    frontiers = _build_frontiers(send, source_masks, batches)

    def group_by_user_bucket(rows: DataFrame) -> GroupedData:
        bucket = expr(
            f"pmod(xxhash64(user_id), {graph.user_count // _USERS_PER_GROUP + 1})"
        )
        return rows.withColumn("user_group", bucket).groupBy("batch", "user_group")

    marked_arcs = _mark_shortest_path_arcs(graph, edges_with_rise, frontiers, batches)
    with relay(
        marked_arcs, graph.hubs, graph.arc_count, graph.tasks(ARCS_PER_TASK)
    ) as send_marked:

        def send_messages(level: DataFrame, direction: str) -> DataFrame:
            mask_expr = f"sources & array({', '.join(f'{direction}_{batch}' for batch in batches)})[batch] AS wanted"
            messages = send_marked(level).selectExpr(
                "batch", "friend_id", "sources", "value", "rise", mask_expr
            )
            return messages.where("wanted <> 0").mapInArrow(
                _combine_messages, f"{_ROW_SCHEMA}, rise INT"
            )

        levels = [source_masks.withColumn("value", lit(np.ones(1).tobytes()))]
        for _ in frontiers[1:-1]:
            path_counts = group_by_user_bucket(
                send_messages(levels[-1], "onward")
            ).applyInArrow(_count_shortest_paths, f"{_ROW_SCHEMA}, risen BINARY")
            levels.append(materialize(path_counts))
        dependencies = []
        for level in reversed(levels[1:]):
            rows = union_all(
                [
                    level.selectExpr("*", "int(NULL) AS rise"),
                    *(send_messages(df, "back") for df in dependencies[-1:]),
                ]
            )
            dependencies.append(
                materialize(
                    group_by_user_bucket(rows).applyInArrow(
                        _compute_dependencies,
                        f"{_ROW_SCHEMA}, credit DOUBLE, square DOUBLE",
                    )
                )
            )
            release(level)

    contributions = (
        level.where("credit <> 0").select("user_id", "credit", "square")
        for level in dependencies
    )
    sums = (F.sum(name).alias(name) for name in ("friend_count", "credit", "square"))
    updated = materialize(
        union_all([totals, *contributions]).groupBy("user_id").agg(*sums)
    )
    release(totals, sources, *frontiers, *dependencies)
    return updated


def _build_frontiers(
    send: Send, source_masks: DataFrame, batches: range
) -> list[DataFrame]:
    """Return the BFS frontiers, with per-batch bitmasks of the sources at each distance. The last one is empty."""
    masks = [f"mask_{batch}" for batch in batches]
    initial_masks = (
        f"if(batch = {batch}, sources, 0) AS mask_{batch}" for batch in batches
    )
    unvisited_masks = [
        expr(f"bit_or(if(known, 0, {mask})) & ~bit_or(if(known, {mask}, 0)) AS {mask}")
        for mask in masks
    ]
    levels = [materialize(source_masks.selectExpr("user_id", *initial_masks))]
    while row_count(levels[-1]):
        messages = send(levels[-1]).selectExpr(
            "friend_id AS user_id", *masks, "false AS known"
        )
        visited = (level.withColumn("known", lit(True)) for level in levels[-2:])
        reached = (
            union_all([messages, *visited]).groupBy("user_id").agg(*unvisited_masks)
        )
        levels.append(materialize(reached.where(f"({' | '.join(masks)}) <> 0")))
    return levels


def _mark_shortest_path_arcs(
    graph: FriendGraph,
    edges_with_rise: DataFrame,
    frontiers: list[DataFrame],
    batches: range,
) -> DataFrame:
    """Return arcs with per-batch bitmasks of the sources they lead away from (``onward``) and towards (``back``).

    Distances of adjacent users differ by at most one, so distance modulo 3 is enough to tell which is farther.
    """
    phased = union_all(
        level.withColumn("phase", lit(hops % 3)) for hops, level in enumerate(frontiers)
    )
    masks = (
        expr(f"bit_or(if(phase = {phase}, mask_{batch}, 0)) AS mask_{batch}_{phase}")
        for batch in batches
        for phase in range(3)
    )

    def build_mask_expr(batch: int, near: str, far: str) -> str:
        return " | ".join(
            f"(mask_{batch}_{phase}_{near} & mask_{batch}_{(phase + 1) % 3}_{far})"
            for phase in range(3)
        )

    def build_arc_expr(src: str, dst: str, rise: str) -> str:
        fields = [
            f"user_{src} AS user_id",
            f"user_{dst} AS friend_id",
            f"{rise} AS rise",
        ]
        fields += [
            f"{build_mask_expr(batch, src, dst)} AS onward_{batch}" for batch in batches
        ]
        fields += [
            f"{build_mask_expr(batch, dst, src)} AS back_{batch}" for batch in batches
        ]
        return f"struct({', '.join(fields)})"

    edges = graph.hubs.at_both_ends(
        edges_with_rise, phased.groupBy("user_id").agg(*masks)
    )
    return edges.selectExpr(
        f"inline(array({build_arc_expr('a', 'b', 'rise')}, {build_arc_expr('b', 'a', '-rise')}))"
    )


def _masks_to_bits(masks: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        np.unpackbits(masks.to_numpy().view(np.uint8), bitorder="little")
        .view(bool)
        .reshape(-1, _SOURCES_PER_BATCH)
    )


def _bits_to_masks(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little").view(np.int64)


def _unpack_values(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)))


def _pack_values(values: np.ndarray, bits: np.ndarray) -> pa.Array:
    """Pack ``values`` into one binary value per row of ``bits``, with one double per set bit."""
    offsets = np.concatenate(
        [[0], np.cumsum(bits.sum(axis=1)) * values.itemsize]
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(bits), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _scatter_add(
    values: np.ndarray, bits: np.ndarray, row_indices: np.ndarray, num_rows: int
) -> np.ndarray:
    """Scatter-add ``values`` at ``row_indices`` into a matrix with ``num_rows`` rows and one column per source."""
    flat_indices = np.flatnonzero(bits)
    flat_indices += ((row_indices - np.arange(len(row_indices))) * _SOURCES_PER_BATCH)[
        flat_indices // _SOURCES_PER_BATCH
    ]
    return np.bincount(flat_indices, values, num_rows * _SOURCES_PER_BATCH).reshape(
        num_rows, _SOURCES_PER_BATCH
    )


def _combine_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the values selected by ``wanted`` per recipient, so few rows are shuffled to a hub."""
    for messages in batches:
        selected_bits = _masks_to_bits(messages["wanted"])
        batch = messages["batch"].to_numpy()
        rise = messages["rise"].to_numpy()
        friend_indices = np.unique(
            messages["friend_id"].to_numpy(), return_inverse=True
        )[1]
        keys = (friend_indices * (batch.max(initial=0) + 1) + batch) * 3 + rise
        _, first_indices, group_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        sums = _scatter_add(
            _unpack_values(messages["value"])[
                selected_bits[_masks_to_bits(messages["sources"])]
            ],
            selected_bits,
            group_ids,
            len(first_indices),
        )
        source_bits = sums > 0
        yield pa.record_batch(
            {
                "batch": batch[first_indices],
                "user_id": messages["friend_id"].take(first_indices),
                "sources": _bits_to_masks(source_bits),
                "value": _pack_values(sums[source_bits], source_bits),
                "rise": rise[first_indices],
            }
        )


def _sum_messages(
    offers: pa.Table, sorted_user_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unweighted and ``rise``-weighted sums of message values per user and source."""
    bits = _masks_to_bits(offers["sources"])
    values = _unpack_values(offers["value"])
    user_indices = np.searchsorted(sorted_user_ids, offers["user_id"].to_numpy())
    rises = np.repeat(offers["rise"].to_numpy(), bits.sum(axis=1))
    return _scatter_add(values, bits, user_indices, len(sorted_user_ids)), _scatter_add(
        values * rises, bits, user_indices, len(sorted_user_ids)
    )


def _count_shortest_paths(offers: pa.Table) -> pa.Table:
    """Count the shortest paths to each user (``value``) and sum the ``rise`` of their last arcs (``risen``)."""
    user_ids = np.unique(offers["user_id"].to_numpy())
    path_counts, rise_sums = _sum_messages(offers, user_ids)
    source_bits = path_counts > 0
    return pa.table(
        {
            "batch": offers["batch"][: len(user_ids)],
            "user_id": user_ids,
            "sources": _bits_to_masks(source_bits),
            "value": _pack_values(path_counts[source_bits], source_bits),
            "risen": _pack_values(rise_sums[source_bits], source_bits),
        }
    ).combine_chunks()


def _compute_dependencies(rows: pa.Table) -> pa.Table:
    """Compute a BFS level's ``credit`` from the next level's messages, and the ``value`` to back-propagate."""
    level = rows.filter(rows["rise"].is_null()).sort_by("user_id")
    source_bits = _masks_to_bits(level["sources"])
    path_counts = _unpack_values(level["value"])
    rise_sums = _unpack_values(level["risen"])
    successor_sums = _sum_messages(
        rows.filter(rows["rise"].is_valid()), level["user_id"].to_numpy()
    )
    dependency_per_path, rise_weighted_dependency = (
        sums[source_bits] for sums in successor_sums
    )
    dependency = path_counts * dependency_per_path
    credit = (
        dependency / 2
        + (rise_sums * dependency_per_path - path_counts * rise_weighted_dependency) / 4
    )
    user_indices = np.flatnonzero(source_bits) // _SOURCES_PER_BATCH
    return pa.table(
        {
            **{name: level[name] for name in ("batch", "user_id", "sources")},
            "value": _pack_values((1 + dependency) / path_counts, source_bits),
            "credit": np.bincount(user_indices, credit),
            "square": np.bincount(user_indices, credit * credit),
        }
    ).combine_chunks()
