"""Maximal clique enumeration: find groups in which every pair of users are friends."""

import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.triangles import triangles
from kithgraph.workspace import materialize

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CLIQUES_PER_BATCH = 10_000


def maximal_cliques(graph: FriendGraph, min_size: int = 4) -> DataFrame:
    """Return the sorted ``members`` of every maximal clique with at least ``min_size`` (3 or more) users.

    Each search is rooted at a clique's lowest-degree member and covers only its higher-ranked neighbours,
    so no search loads a hub's full adjacency list. A locally maximal clique can be extended by a
    lower-ranked user if and only if it equals another local result with its root removed.
    """
    if min_size < 3:
        raise ValueError("min_size must be at least 3")
    neighborhoods = (
        triangles(graph)
        .groupBy("low")
        .agg(expr("collect_list(struct(mid, high)) AS sides"))
        .where(f"size(sides) >= {(min_size - 1) * (min_size - 2) // 2}")
        .select("low", "sides.mid", "sides.high")
    )

    def find_cliques(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cliques = (
            [root, *rest]
            for batch in batches
            for root, mids, highs in zip(
                *(column.to_pylist() for column in batch.columns)
            )
            for rest in _bron_kerbosch(mids, highs, min_size - 1)
        )
        while chunk := list(islice(cliques, _CLIQUES_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(chunk, pa.list_(pa.int64()))], names=["clique"]
            )

    local_cliques = materialize(
        neighborhoods.mapInArrow(find_cliques, "clique ARRAY<BIGINT>")
    )
    non_maximal = local_cliques.selectExpr(
        "sort_array(slice(clique, 2, size(clique))) AS members"
    )
    return local_cliques.selectExpr("sort_array(clique) AS members").join(
        non_maximal, "members", "left_anti"
    )


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        lowest_bit = mask & -mask
        yield lowest_bit.bit_length() - 1
        mask ^= lowest_bit


def _bron_kerbosch(
    src_ids: list[int], dst_ids: list[int], min_size: int
) -> Iterator[list[int]]:
    """Run Bron-Kerbosch with pivoting over the edges ``zip(src_ids, dst_ids)``, using bitsets."""
    users = list({*src_ids, *dst_ids})
    user_index = {user: index for index, user in enumerate(users)}
    adjacency = [0] * len(users)
    for src, dst in zip(src_ids, dst_ids):
        adjacency[user_index[src]] |= 1 << user_index[dst]
        adjacency[user_index[dst]] |= 1 << user_index[src]

    stack = [(0, (1 << len(users)) - 1, 0)]
    while stack:
        clique, candidates, excluded = stack.pop()
        if (clique | candidates).bit_count() < min_size:
            continue
        if not candidates | excluded:
            yield [users[index] for index in _iter_set_bits(clique)]
            continue
        pivot = max(
            _iter_set_bits(candidates | excluded),
            key=lambda i: (adjacency[i] & candidates).bit_count(),
        )
        for index in _iter_set_bits(candidates & ~adjacency[pivot]):
            bit = 1 << index
            stack.append(
                (
                    clique | bit,
                    candidates & adjacency[index],
                    excluded & adjacency[index],
                )
            )
            candidates ^= bit
            excluded |= bit
