"""Compute the connected components of many small graphs in a single shuffle."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithgraph.operators.links import PAIR_COLUMNS

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_GROUP = 100_000
_SCHEMA = "owner_id BIGINT, user_id BIGINT, component_id BIGINT, component_size BIGINT"


def small_components(
    users: DataFrame, edges: DataFrame, estimated_rows: int
) -> DataFrame:
    """Return ``owner_id, user_id, component_id, component_size``, treating each ``owner_id`` as a separate graph.

    ``component_id`` is the lowest user id in the component. Graphs are hash-partitioned by owner, so each must
    fit in one task. ``estimated_rows`` is the approximate combined row count of ``users`` and ``edges``.
    """
    self_loops = users.selectExpr("owner_id", "user_id AS user_a", "user_id AS user_b")
    bucket = expr(f"pmod(xxhash64(owner_id), {estimated_rows // _ROWS_PER_GROUP + 1})")
    bucketed_edges = (
        edges.select("owner_id", *PAIR_COLUMNS)
        .unionByName(self_loops)
        .withColumn("owner_group", bucket)
    )
    return bucketed_edges.groupBy("owner_group").applyInArrow(
        _compute_components, _SCHEMA
    )


def _compute_components(edges: pa.Table) -> pa.Table:
    owners, owner_indices = np.unique(
        edges["owner_id"].to_numpy().astype(np.int64), return_inverse=True
    )
    endpoints = np.concatenate(
        [edges[column].to_numpy() for column in PAIR_COLUMNS], dtype=np.int64
    )
    users, user_indices = np.unique(endpoints, return_inverse=True)
    nodes, node_indices = np.unique(
        np.tile(owner_indices, 2) * len(users) + user_indices, return_inverse=True
    )
    roots = _find_component_roots(len(nodes), *node_indices.reshape(2, -1))
    user_ids = users[nodes % len(users)]
    return pa.table(
        {
            "owner_id": owners[nodes // len(users)],
            "user_id": user_ids,
            "component_id": user_ids[roots],
            "component_size": np.bincount(roots)[roots],
        }
    )


def _find_component_roots(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return each node's component root using vectorized union-find.

    Each round hooks every root to its lowest neighbouring root and compresses paths by pointer jumping,
    until no edge connects two different trees.
    """
    roots = np.arange(node_count)
    while (is_cross_edge := src != dst).any():
        src, dst = src[is_cross_edge], dst[is_cross_edge]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots
