"""Incremental updates of mutual-friend counts, using only the adjacency lists affected by changed links."""

from pyspark.sql import DataFrame

from kithgraph.operators.links import LINK_COLUMNS, PAIR_COLUMNS, with_pair
from kithgraph.operators.list_blocks import ListBlocks, list_blocks
from kithgraph.workspace import materialize


def affected_pairs(
    changed_links: DataFrame, outgoing: DataFrame | ListBlocks, incoming: DataFrame
) -> DataFrame:
    """Materialize and return the pairs whose mutual-friend count may be affected by ``changed_links``.

    ``changed_links`` contains the distinct added or removed links. ``outgoing`` contains the links from their
    sources and ``incoming`` the links to their targets, from before or after the change. When ``u`` adds or
    removes ``c``, every pair ``(u, v)`` where ``u`` lists ``v`` and ``v`` lists ``c`` is also affected. Finding
    these takes one extra intersection, so changes involving a hub stay cheap. Extra links in ``outgoing`` or
    ``incoming`` can only add pairs to the result.
    """
    changed_links = changed_links.select(*LINK_COLUMNS)
    reversed_links = (
        incoming.select(*LINK_COLUMNS).union(changed_links).toDF(*LINK_COLUMNS[::-1])
    )
    with list_blocks(outgoing) as outgoing_blocks, list_blocks(
        reversed_links
    ) as incoming_blocks:
        shared_neighbours = outgoing_blocks.shared_rows(
            changed_links.toDF(*PAIR_COLUMNS), incoming_blocks
        )
        affected_links = changed_links.union(
            shared_neighbours.select("user_a", "shared_id")
        )
        return materialize(with_pair(affected_links).select(*PAIR_COLUMNS).distinct())


def recompute_mutual_counts(
    adjacency_lists: DataFrame | ListBlocks, pairs: DataFrame
) -> DataFrame:
    """Compute ``user_a, user_b, reciprocal, mutual_count`` for the ``pairs`` that exist in ``adjacency_lists``."""
    with list_blocks(adjacency_lists) as blocks:
        return blocks.mutual_counts(pairs)
