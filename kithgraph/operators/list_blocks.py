"""Friend lists partitioned into blocks, for jobs that intersect a large share of them.

The lists are shuffled once. Each pair is annotated with its two list sizes, and only the shorter list is
then sent to probe the longer one. A hub's list is partitioned across all blocks by entry id.
"""

import math
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when

from kithgraph.operators.blocks import (
    BlockMessages,
    Blocks,
    Columns,
    plan_blocks,
    group_indices,
    find_positions,
    run_starts,
    taken,
)
from kithgraph.operators.links import LINK_COLUMNS, PAIR_COLUMNS, complete_links
from kithgraph.operators.ordering import union_all
from kithgraph.operators.skew import estimate_key_counts
from kithgraph.workspace import materialize, measure

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PROBES_PER_BLOCK = 4_000_000
_PROBE_COLUMNS = ["asker", "holder", "shared_id"]


@dataclass(frozen=True)
class _Layout:
    """Maps entries to blocks. A block stores each ``owner`` and ``size``, with lists as ``rank`` indices into ``entry``."""

    blocks: Blocks
    hubs: np.ndarray
    hub_sizes: np.ndarray

    def home(self, owners: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return self.blocks.home(np.where(np.isin(owners, self.hubs), entries, owners))

    def sizes(self, got: Columns, owners: np.ndarray) -> np.ndarray:
        """Return each owner's list size. Hub sizes are estimates."""
        return np.concatenate([self.hub_sizes, got["size"], [0]])[
            find_positions(np.append(self.hubs, got["owner"]), owners)
        ]

    def dealt(self, links: DataFrame) -> DataFrame:
        """Route (owner, entry) rows to their blocks, deduplicating early so duplicates cannot overload a block."""
        owner_col, entry_col = links.columns

        def route_links(got: Columns) -> BlockMessages:
            deduplicated = taken(got, group_indices(got[owner_col], got[entry_col])[0])
            yield self.home(
                deduplicated[owner_col], deduplicated[entry_col]
            ), deduplicated

        return self.blocks.dealt(
            links.selectExpr(*(f"bigint({name}) AS {name}" for name in links.columns)),
            route_links,
        )


@dataclass(frozen=True)
class ListBlocks:
    """Block-partitioned friend lists created by :func:`list_blocks`."""

    layout: _Layout
    resident: DataFrame

    @property
    def links(self) -> DataFrame:
        """The distinct links, as ``user_id, friend_id``."""

        def decode_links(got: Columns) -> dict:
            return {
                "user_id": np.repeat(got["owner"], got["size"]),
                "friend_id": got["entry"][got["rank"]],
            }

        return self.layout.blocks.rows(
            decode_links, "user_id BIGINT, friend_id BIGINT", None, self.resident
        )

    def listed(self, links: DataFrame) -> DataFrame:
        """Return ``user_id, friend_id, listed``, flagging which of the distinct ``links`` exist in the lists."""
        return self.layout.blocks.rows(
            lambda got: {
                "listed": _contains_entries(got, got["user_id"], got["friend_id"])
            },
            "user_id BIGINT, friend_id BIGINT, listed BOOLEAN",
            self.layout.dealt(links.select(*LINK_COLUMNS)),
            self.resident,
        )

    def mutual_counts(self, pairs: DataFrame) -> DataFrame:
        """Return ``user_a, user_b, reciprocal, mutual_count`` for each distinct pair in which either lists the other."""
        linked_pairs = _annotate_pairs(pairs, self, self).where("a_lists OR b_lists")
        reciprocal_expr = "a_lists AND b_lists AND user_a <> user_b AS reciprocal"
        pairs, metrics = measure(
            linked_pairs.selectExpr(
                *PAIR_COLUMNS, "a_shorter", "probes", reciprocal_expr
            ),
            probes="sum(if(reciprocal, probes, 0))",
        )
        probe_pairs = pairs.where("reciprocal").selectExpr(
            "if(a_shorter, user_a, user_b)", "if(a_shorter, user_b, user_a)"
        )
        counts = materialize(
            _probe_lists(
                probe_pairs,
                self,
                self,
                metrics["probes"],
                _counts,
                "mutual_count BIGINT",
            )
        )

        has_hub = col("asker").isin(hubs := self.layout.hubs.tolist()) | col(
            "holder"
        ).isin(hubs)
        hub_totals = (
            counts.where(has_hub).groupBy("asker", "holder").sum("mutual_count")
        )
        return (
            counts.where(~has_hub)
            .union(hub_totals)
            .selectExpr(
                "least(asker, holder)",
                "greatest(asker, holder)",
                "true",
                "mutual_count",
            )
            .union(
                pairs.where("NOT reciprocal").selectExpr(*PAIR_COLUMNS, "false", "0L")
            )
            .toDF(*PAIR_COLUMNS, "reciprocal", "mutual_count")
        )

    def shared_rows(self, pairs: DataFrame, other: "ListBlocks") -> DataFrame:
        """Return ``user_a, user_b, shared_id`` for ids listed by ``user_a`` in ``self`` and ``user_b`` in ``other``."""
        pairs, metrics = measure(
            _annotate_pairs(pairs, self, other)
            .where("probes > 0")
            .select(*PAIR_COLUMNS, "a_shorter", "probes"),
            of_a="sum(if(a_shorter, probes, 0))",
            of_b="sum(if(a_shorter, 0, probes))",
        )
        a_to_b = pairs.where("a_shorter").select(*PAIR_COLUMNS)
        b_to_a = pairs.where("NOT a_shorter").select(*PAIR_COLUMNS[::-1])
        a_to_b = _probe_lists(
            a_to_b,
            self,
            other,
            metrics["of_a"],
            _filter_matching_probes,
            "shared_id BIGINT",
        )
        b_to_a = _probe_lists(
            b_to_a,
            other,
            self,
            metrics["of_b"],
            _filter_matching_probes,
            "shared_id BIGINT",
        )
        return a_to_b.union(b_to_a.select("holder", "asker", "shared_id")).toDF(
            *PAIR_COLUMNS, "shared_id"
        )


@contextmanager
def list_blocks(
    links: DataFrame | ListBlocks, without: DataFrame | None = None
) -> Iterator[ListBlocks]:
    """Partition ``links`` into blocks, excluding those in ``without``. An existing ``ListBlocks`` is yielded unchanged.

    ``links`` may contain nulls and duplicates. They are scanned twice, so they should be cheap to read.
    """
    if isinstance(links, ListBlocks):
        yield links
        return
    links = complete_links(links).select(*LINK_COLUMNS)
    num_rows, hub_counts = estimate_key_counts(links, "user_id")
    layout = _Layout(
        plan_blocks(links.sparkSession, num_rows),
        *np.array(hub_counts, np.int64).reshape(-1, 2).T,
    )
    messages = layout.dealt(links)
    if without is not None:
        messages = messages.union(
            layout.dealt(
                without.selectExpr("user_id AS gone_from", "friend_id AS gone")
            )
        )
    with layout.blocks.kept(
        layout.blocks.step(_build_block_index, messages)
    ) as block_index:
        yield ListBlocks(layout, block_index)


def _build_block_index(block: int, got: Columns) -> BlockMessages:
    user_ids = np.append(got["user_id"], got["gone_from"])
    friend_ids = np.append(got["friend_id"], got["gone"])
    link_indices, group_ids = group_indices(user_ids, friend_ids)
    link_indices = np.delete(link_indices, group_ids[len(got["user_id"]) :])
    owners, sizes = np.unique(user_ids[link_indices], return_counts=True)
    entry_indices, ranks = group_indices(friend_ids[link_indices])
    yield block, {"owner": owners, "size": sizes}
    yield block, {"entry": friend_ids[link_indices[entry_indices]]}
    yield block, {"rank": ranks.astype(np.int32)}


def _contains_entries(
    got: Columns, owners: np.ndarray, entries: np.ndarray
) -> np.ndarray:
    # Unknown entries map to a sentinel rank that no list uses.
    num_ranks = len(got["entry"]) + 1
    index_keys = (
        np.repeat(np.arange(len(got["owner"])), got["size"]) * num_ranks + got["rank"]
    )
    probe_keys = find_positions(got["owner"], owners) * num_ranks + find_positions(
        got["entry"], entries
    )
    return (
        np.append(index_keys, np.iinfo(np.int64).max)[
            np.searchsorted(index_keys, probe_keys)
        ]
        == probe_keys
    )


def _annotate_pairs(
    pairs: DataFrame, lists_a: ListBlocks, lists_b: ListBlocks
) -> DataFrame:
    """Deduplicate pairs and add ``a_lists``, ``b_lists``, ``a_shorter`` and ``probes``, the shorter list's size."""
    layout_a = lists_a.layout
    layout_b = lists_b.layout

    def annotate_a(_: int, got: Columns) -> BlockMessages:
        unique_indices = group_indices(got["user_a"], got["user_b"])[0]
        a, b = (got[name][unique_indices] for name in PAIR_COLUMNS)
        yield layout_b.home(b, a), {
            "user_a": a,
            "user_b": b,
            "size_a": layout_a.sizes(got, a),
            "a_lists": _contains_entries(got, a, b),
        }

    def annotate_b(got: Columns) -> dict:
        sizes = got["size_a"], layout_b.sizes(got, got["user_b"])
        b_lists = _contains_entries(got, got["user_b"], got["user_a"])
        return {
            "b_lists": b_lists,
            "a_shorter": np.less_equal(*sizes),
            "probes": np.minimum(*sizes),
        }

    annotated_a = layout_a.blocks.step(
        annotate_a,
        layout_a.dealt(pairs.select(*PAIR_COLUMNS)),
        lists_a.resident,
        "user_a",
    )
    schema = "user_a BIGINT, user_b BIGINT, a_lists BOOLEAN, b_lists BOOLEAN, a_shorter BOOLEAN, probes BIGINT"
    return layout_b.blocks.rows(
        annotate_b, schema, annotated_a, lists_b.resident, "user_b"
    )


def _probe_lists(
    pairs: DataFrame,
    source_lists: ListBlocks,
    target_lists: ListBlocks,
    probes: int | None,
    result_fn: Callable,
    result_ddl: str,
) -> DataFrame:
    """Probe each pair's target list with the ids of its source list.

    Returns ``asker, holder`` and the column declared by ``result_ddl``, which ``result_fn`` computes.
    Pairs are split into enough batches for each block's share of the ``probes`` to fit in one task.
    """
    source = source_lists.layout
    target = target_lists.layout

    def route_pairs(got: Columns) -> BlockMessages:
        block_ids = got.pop("piece")
        yield np.where(block_ids < 0, source.blocks.home(got["asker"]), block_ids), got

    def send_probes(_: int, got: Columns) -> BlockMessages:
        list_indices = find_positions(got["owner"], got["asker"])
        sizes = np.append(got["size"], 0)[list_indices]
        end_offsets = np.append(np.cumsum(got["size"]), 0)[list_indices]
        probe_ids = got["entry"][
            got["rank"][
                np.repeat(end_offsets - np.cumsum(sizes), sizes)
                + np.arange(sizes.sum())
            ]
        ]
        source_ids = np.repeat(got["asker"], sizes)
        target_ids = np.repeat(got["holder"], sizes)
        yield target.home(target_ids, probe_ids), {
            "asker": source_ids,
            "holder": target_ids,
            "shared_id": probe_ids,
        }

    all_blocks = expr(f"sequence(0, {source.blocks.count - 1})")
    source_blocks = when(col("asker").isin(source.hubs.tolist()), all_blocks).otherwise(
        lit([-1])
    )
    pairs = pairs.toDF("asker", "holder").withColumn("piece", explode(source_blocks))
    num_batches = math.ceil(
        (probes or 1)
        / _PROBES_PER_BLOCK
        / min(source.blocks.count, target.blocks.count)
    )

    def probe_batch(batch_id: int) -> DataFrame:
        requests = source.blocks.dealt(
            pairs.where(f"pmod(xxhash64(asker, holder), {num_batches}) = {batch_id}"),
            route_pairs,
        )
        messages = source.blocks.step(
            send_probes, requests, source_lists.resident, "asker"
        )
        return target.blocks.rows(
            result_fn,
            f"asker BIGINT, holder BIGINT, {result_ddl}",
            messages,
            target_lists.resident,
            "holder",
        )

    return union_all(map(probe_batch, range(num_batches)))


def _filter_matching_probes(got: Columns) -> dict:
    return taken(
        {name: got[name] for name in _PROBE_COLUMNS},
        _contains_entries(got, got["holder"], got["shared_id"]),
    )


def _counts(got: Columns) -> dict:
    """Count matches in each contiguous run of a pair's probes. Only pairs with a hub have multiple runs."""
    source_ids, target_ids, probe_ids = (got[name] for name in _PROBE_COLUMNS)
    is_run_start = run_starts(source_ids, target_ids)
    match_counts = np.bincount(
        np.cumsum(is_run_start) - 1, _contains_entries(got, target_ids, probe_ids)
    )
    return {
        "asker": source_ids[is_run_start],
        "holder": target_ids[is_run_start],
        "mutual_count": match_counts,
    }
