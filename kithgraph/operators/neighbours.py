"""Message passing between neighbouring users that are partitioned into blocks.

Blocks exchange the user ids they need once, building a routing table. After that, values are sent without
ids, and only once to each block that subscribes to the user.
"""

import sys
from contextlib import AbstractContextManager

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from kithgraph.operators.blocks import (
    BlockMessages,
    Blocks,
    Columns,
    ascending,
    plan_blocks,
    unique_ids_by_block,
    find_positions,
    taken,
)
from kithgraph.operators.links import LINK_COLUMNS
from kithgraph.operators.skew import HotKeys
from kithgraph.workspace import row_count

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def partition_neighbourhoods(
    blocks: Blocks, users: DataFrame, edges: DataFrame, hubs: HotKeys
) -> AbstractContextManager[DataFrame]:
    """Persist ``users`` and the distinct ``edges`` among them by block. Values flow from ``user_id`` to ``friend_id``.

    A block stores its users' columns, sorted by id. Each edge is stored in its destination's block, where
    ``listener`` indexes those users and ``heard`` indexes the values sent by :func:`route_to_neighbours`.
    Edges into one of the ``hubs`` would overload its block, so they are stored in the source's block instead,
    as the id ``hub`` and the source index ``fan``, with their other columns prefixed by ``hub_``.
    """
    user_cols = users.columns
    edge_attr_cols = [name for name in edges.columns if name not in LINK_COLUMNS]

    def route_edges(block_data: Columns) -> BlockMessages:
        yield blocks.home(
            np.where(
                block_data["to_hub"], block_data["speaker"], block_data["friend_id"]
            )
        ), block_data

    def build_block(block: int, block_data: Columns) -> BlockMessages:
        block_users = taken(
            {name: block_data[name] for name in user_cols},
            ascending(block_data["user_id"]),
        )
        yield block, block_users

        user_ids = block_users["user_id"]
        to_hub = block_data["to_hub"].astype(bool)
        hub_edges = {
            "hub": block_data["friend_id"][to_hub],
            "fan": find_positions(user_ids, block_data["speaker"][to_hub]),
        }
        yield block, hub_edges | {
            f"hub_{name}": block_data[name][to_hub] for name in edge_attr_cols
        }

        src_ids, src_indices = unique_ids_by_block(block_data["speaker"][~to_hub])
        dst_indices = find_positions(user_ids, block_data["friend_id"][~to_hub])
        non_hub_edges = {
            "listener": dst_indices.astype(np.int32),
            "heard": src_indices.astype(np.int32),
        }
        non_hub_edges |= {name: block_data[name][~to_hub] for name in edge_attr_cols}
        yield block, taken(
            non_hub_edges, ascending(dst_indices * len(src_ids) + src_indices)
        )
        yield blocks.home(src_ids), {
            "wanted": src_ids,
            "wanted_by": np.full(len(src_ids), block, np.int32),
        }

    flagged_edges = edges.withColumn(
        "to_hub", hubs.holds("friend_id")
    ).withColumnRenamed("user_id", "speaker")
    return blocks.kept(
        blocks.step(
            build_block,
            blocks.dealt(users, "user_id").union(
                blocks.dealt(flagged_edges, route_edges)
            ),
        )
    )


def route_to_neighbours(
    block_data: Columns, **values: np.ndarray
) -> tuple[np.ndarray, dict]:
    """Route ``values``, one per user in the block, to the blocks that subscribe to those users."""
    return block_data["wanted_by"], taken(
        values, find_positions(block_data["user_id"], block_data["wanted"])
    )


def attach_endpoint_labels(
    pairs: DataFrame, labels: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Add ``label_a`` and ``label_b`` to ``pairs``. Each user must have one ``user_id, label`` row in ``labels``.

    The labels of the few ``hubs`` are replicated to every task, so their pairs are partitioned by the other endpoint.
    """
    blocks = plan_blocks(pairs.sparkSession, 2 * row_count(pairs))
    input_cols = pairs.columns
    labels = labels.select("user_id", "label")
    hub_ids, hub_labels = (
        np.array(labels.where(hubs.holds("user_id")).collect(), np.int64)
        .reshape(-1, 2)
        .T
    )

    def assign_blocks(endpoint_ids: np.ndarray, other_ids: np.ndarray) -> np.ndarray:
        return blocks.home(
            np.where(np.isin(endpoint_ids, hub_ids), other_ids, endpoint_ids)
        )

    def lookup_labels(block_data: Columns, id_col: str) -> np.ndarray:
        return np.append(hub_labels, block_data["label"])[
            find_positions(
                np.append(hub_ids, block_data["user_id"]), block_data[id_col]
            )
        ]

    def attach_label_a(_: int, block_data: Columns) -> BlockMessages:
        payload = {name: block_data[name] for name in input_cols} | {
            "label_a": lookup_labels(block_data, "user_a")
        }
        yield assign_blocks(block_data["user_b"], block_data["user_a"]), payload

    routed_labels = blocks.dealt(labels, "user_id")
    routed_pairs = blocks.dealt(
        pairs, lambda batch: [(assign_blocks(batch["user_a"], batch["user_b"]), batch)]
    )
    with_label_a = blocks.step(
        attach_label_a, routed_pairs.union(routed_labels), by="user_a"
    )
    schema = f"{pairs.schema.toNullable().toDDL()}, label_a BIGINT, label_b BIGINT"
    return blocks.rows(
        lambda block_data: {"label_b": lookup_labels(block_data, "user_b")},
        schema,
        with_label_a.union(routed_labels),
        by="user_b",
    )
