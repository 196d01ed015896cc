"""Modularity-based community detection: find groups with more internal edges than expected by chance.

Implements a synchronous Louvain method (Blondel et al., 2008). Nodes move to the neighbouring community
with the highest modularity gain, then each community is contracted to one node and the process repeats.
Weights are integers and random choices are hash-based, so the result is deterministic.
"""

import sys
from dataclasses import dataclass, replace

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least

from kithgraph.operators.blocks import (
    BlockMessages,
    Blocks,
    Columns,
    plan_blocks,
    unique_ids_by_block,
    group_indices,
    find_positions,
    taken,
)
from kithgraph.operators.links import PAIR_COLUMNS, both_directions
from kithgraph.operators.neighbours import (
    route_to_neighbours,
    attach_endpoint_labels,
    partition_neighbourhoods,
)
from kithgraph.operators.skew import HotKeys, lookup
from kithgraph.workspace import materialize, release, row_count

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# If all nodes moved at once, neighbours would oscillate between each other's communities.
_MOVING_PERCENT = 65
_VOTE_COLUMNS = ["mover", "support", "home", "offer"]


def community_hierarchy(
    edges: DataFrame, levels: int = 3, sweeps: int = 4, degrees: DataFrame | None = None
) -> DataFrame:
    """Return ``user_id, labels``, listing each user's nested communities from coarsest to finest.

    ``edges`` must be distinct, with no self-loops. Pass materialized ``degrees`` to avoid recomputing them.
    """
    weighted_edges = materialize(edges.selectExpr(*PAIR_COLUMNS, "1L AS weight"))
    total_volume = max(2 * row_count(weighted_edges), 1)
    volumes = (
        both_directions(weighted_edges).groupBy("user_id").count()
        if degrees is None
        else degrees
    )
    members = None
    for level in range(levels):
        hot_keys = HotKeys.find(weighted_edges, *PAIR_COLUMNS)
        seeds = range(level * sweeps, (level + 1) * sweeps)
        assignments = _move_nodes(
            weighted_edges, volumes, hot_keys, total_volume, seeds
        )
        members = _prepend_level(members, assignments)
        if level + 1 < levels:
            contracted_edges = materialize(
                attach_endpoint_labels(weighted_edges, assignments, hot_keys)
                .where("label_a <> label_b")
                .groupBy(least("label_a", "label_b"), greatest("label_a", "label_b"))
                .sum("weight")
                .toDF(*PAIR_COLUMNS, "weight")
            )
            release(weighted_edges)
            weighted_edges = contracted_edges
            volumes = (
                assignments.groupBy("label").sum("volume").toDF("user_id", "volume")
            )
    return members.select("user_id", "labels")


def _prepend_level(members: DataFrame | None, assignments: DataFrame) -> DataFrame:
    """Prepend the next level's community to each user's ``labels``."""
    if members is None:
        return assignments.selectExpr("user_id", "label", "array(label) AS labels")
    parents = assignments.selectExpr("user_id AS label", "label AS parent")
    return lookup(materialize(members), parents, "label").selectExpr(
        "user_id", "parent AS label", "array_prepend(labels, parent) AS labels"
    )


def _move_nodes(
    edges: DataFrame,
    volumes: DataFrame,
    hot_keys: HotKeys,
    total_volume: int,
    seeds: range,
) -> DataFrame:
    """Run one sweep per seed, starting from singleton communities, and return ``user_id, volume, label``."""
    volumes = materialize(volumes)
    move_flags = (
        f"pmod(xxhash64({seed}, user_id), 100) < {_MOVING_PERCENT} AS moves_{seed}"
        for seed in seeds
    )
    nodes = volumes.toDF("user_id", "volume").selectExpr("*", *move_flags)
    if not seeds:
        return nodes.withColumn("label", col("user_id"))
    # A zero-weight self-loop makes each node's current community a candidate.
    arcs = both_directions(edges, "weight").union(
        nodes.selectExpr("user_id", "user_id AS friend_id", "0L")
    )
    hubs = np.array(nodes.where(hot_keys.holds("user_id")).collect(), np.int64).reshape(
        -1, len(nodes.columns)
    )
    blocks = plan_blocks(edges.sparkSession, 2 * row_count(edges) + row_count(volumes))
    sweeps = [
        _Sweep(blocks, dict(zip(nodes.columns, hubs.T)), total_volume, seed)
        for seed in seeds
    ]

    with partition_neighbourhoods(blocks, nodes, arcs, hot_keys) as neighbourhoods:
        state = blocks.step(sweeps[0].start, None, neighbourhoods)
        for sweep in sweeps:
            votes = blocks.step(
                sweep.announce,
                blocks.step(sweep.weigh, state, by="label"),
                neighbourhoods,
            )
            if sweep is sweeps[-1]:
                schema = "user_id BIGINT, volume BIGINT, label BIGINT"
                next_state = materialize(
                    blocks.rows(
                        sweep.choose, schema, votes, neighbourhoods, "friend_id"
                    )
                )
            else:
                next_state = materialize(
                    blocks.step(sweep.move_on, votes, neighbourhoods, "friend_id")
                )
            release(state)
            state = next_state
    return state


@dataclass(frozen=True)
class _Sweep:
    """Per-block steps that run between the shuffles of one Louvain sweep.

    A vote is the edge weight (``support``) from a node (``mover``) to a candidate community (``offer``), with
    ``home`` flagging its current one. Votes for ``hubs`` are aggregated in the block that holds each
    community's volume, so no single task receives all of a hub's votes.
    """

    blocks: Blocks
    hubs: dict
    total_volume: int
    seed: int

    def start(self, block: int, inputs: Columns) -> BlockMessages:
        return self._tally(block, inputs, inputs["user_id"])

    def weigh(self, block: int, inputs: Columns) -> BlockMessages:
        """Send community volumes to the requesting blocks and forward each hub's best candidate."""
        yield block, {"label": inputs["label"]}
        labels, group_ids = np.unique(inputs["asked"], return_inverse=True)
        volumes = _sum_by_group(group_ids, inputs["part"])
        yield inputs["asker"], {"answer": volumes[group_ids]}
        votes = {name: inputs[name] for name in _VOTE_COLUMNS} | {
            "offer_volume": volumes[find_positions(labels, inputs["offer"])]
        }
        best = self._best(self.hubs, votes)
        yield self.blocks.home(self.hubs["user_id"][best["mover"]]), best

    def announce(self, block: int, inputs: Columns) -> BlockMessages:
        """Send each node's community label and that community's volume to its neighbours."""
        yield route_to_neighbours(
            inputs,
            label=inputs["label"],
            label_volume=inputs["answer"][unique_ids_by_block(inputs["label"])[1]],
        )
        best = self._best(
            self.hubs, {name: inputs[name] for name in [*_VOTE_COLUMNS, "offer_volume"]}
        )
        yield block, {
            "decided": self.hubs["user_id"][best["mover"]],
            "decision": best["offer"],
        }

    def choose(self, inputs: Columns) -> dict:
        """Return the new ``label`` for each node."""
        candidates = taken(
            {"offer": inputs["label"], "offer_volume": inputs["label_volume"]},
            inputs["heard"],
        )
        best = self._best(
            inputs,
            self._votes(inputs, inputs["listener"], inputs["weight"], candidates),
        )
        label = np.empty(len(inputs["user_id"]), np.int64)
        label[best["mover"]] = best["offer"]
        label[find_positions(inputs["user_id"], inputs["decided"])] = inputs["decision"]
        return {"label": label}

    def move_on(self, block: int, inputs: Columns) -> BlockMessages:
        return replace(self, seed=self.seed + 1)._tally(
            block, inputs, self.choose(inputs)["label"]
        )

    def _tally(self, block: int, inputs: Columns, label: np.ndarray) -> BlockMessages:
        """Send partial sums of volumes and hub votes to the block that owns each community."""
        yield block, {"label": label}
        labels, group_ids = unique_ids_by_block(label)
        reply_to = np.full(len(labels), block, np.int32)
        yield self.blocks.home(labels), {
            "asked": labels,
            "part": _sum_by_group(group_ids, inputs["volume"]),
            "asker": reply_to,
        }
        hub_indices = find_positions(self.hubs["user_id"], inputs["hub"])
        votes = _aggregate_votes(
            self._votes(
                self.hubs,
                hub_indices,
                inputs["hub_weight"],
                {"offer": label[inputs["fan"]]},
            )
        )
        yield self.blocks.home(votes["offer"]), votes

    def _votes(
        self,
        nodes: dict,
        node_indices: np.ndarray,
        weights: np.ndarray,
        candidates: dict,
    ) -> dict:
        votes = {
            "mover": node_indices,
            "support": weights,
            "home": weights == 0,
        } | candidates
        return taken(
            votes,
            np.flatnonzero(votes["home"] | nodes[f"moves_{self.seed}"][node_indices]),
        )

    def _best(self, nodes: dict, votes: dict) -> dict:
        """Return each node's aggregated vote with the highest modularity gain, breaking ties by lowest label."""
        candidates = _aggregate_votes(votes)
        node_indices = candidates["mover"]
        volume = nodes["volume"][candidates["mover"]]
        gain = candidates["support"] - volume * (
            (candidates["offer_volume"] - candidates["home"] * volume)
            / self.total_volume
        )
        max_gain = np.full(len(nodes["volume"]), -np.inf)
        np.maximum.at(max_gain, node_indices, gain)
        best_indices = np.flatnonzero(gain == max_gain[node_indices])
        return taken(
            candidates,
            best_indices[np.unique(node_indices[best_indices], return_index=True)[1]],
        )


def _aggregate_votes(votes: dict) -> dict:
    representative_rows, group_ids = group_indices(votes["mover"], votes["offer"])
    return taken(votes, representative_rows) | {
        name: _sum_by_group(group_ids, votes[name]) for name in ("support", "home")
    }


def _sum_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(group_ids, values).astype(np.int64)
