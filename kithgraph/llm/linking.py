"""Shared helpers for near-duplicate detection: pairwise comparison in bounded tiles, and clustering of links.

Identical items are collapsed into one ``node`` with a ``copies`` count. A tile compares the nodes assigned to
a cell (the index side) with those routed to it (the probe side, flagged by ``visiting``). It emits a spanning
forest and per-node link counts instead of pairs, so output size stays linear even if every pair matches.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    when,
    zeroifnull,
)

from kithgraph.llm.records import stored
from kithgraph.operators.components import connected_components
from kithgraph.operators.skew import lookup
from kithgraph.workspace import release, row_count

TALLY_SCHEMA = "node BIGINT, root BIGINT, links BIGINT"

CompareFn = Callable[[pa.Table, pa.Table], np.ndarray]
ReportFn = Callable[[pa.Table, np.ndarray], pa.Table]


def compare_in_tiles(
    rows: DataFrame, load: Column, tile_load: int, compare: CompareFn
) -> DataFrame:
    """Compare rows tile by tile and return materialized link tallies.

    ``rows`` needs ``cell, node, copies, visiting`` and any columns that ``compare`` reads.
    ``compare(probe_rows, index_rows)`` returns a Boolean matrix of linked pairs, and must report each pair
    in only one cell and one direction.
    """

    def tally_links(nodes: pa.Table, adjacency: np.ndarray) -> pa.Table:
        tallies = compute_link_tallies(nodes, adjacency)
        return tallies.filter(tallies["links"].to_numpy() > 0)

    return _map_tiles(rows, load, tile_load, compare, tally_links, TALLY_SCHEMA)


def filter_in_tiles(
    rows: DataFrame,
    load: Column,
    tile_load: int,
    compare: CompareFn,
    columns: list[str],
) -> DataFrame:
    """Like :func:`compare_in_tiles`, but materialize the distinct ``columns`` of rows in any matching pair."""

    def select_matched(tile: pa.Table, matches: np.ndarray) -> pa.Table:
        return tile.select(columns).filter(
            np.concatenate([matches.any(1), matches.any(0)])
        )

    matched = _map_tiles(
        rows,
        load,
        tile_load,
        compare,
        select_matched,
        rows.select(columns).schema.toNullable().toDDL(),
    )
    candidates = stored(matched.distinct())
    release(matched)
    return candidates


def _map_tiles(
    rows: DataFrame,
    load: Column,
    tile_load: int,
    compare: CompareFn,
    report: ReportFn,
    schema: str,
) -> DataFrame:
    """Apply ``report`` to each tile's rows (probe side first) and match matrix, and materialize the results.

    A side of a cell whose total ``load`` exceeds ``tile_load`` is hash-partitioned, and every probe
    partition is compared with every index partition.
    """
    partition_counts = {
        "visitor_parts": ceil(F.sum(when(col("visiting"), load)) / tile_load),
        "resident_parts": ceil(F.sum(when(~col("visiting"), load)) / tile_load),
    }
    sizes = rows.groupBy("cell").agg(
        *(size.alias(name) for name, size in partition_counts.items())
    )
    oversized_cells = stored(sizes.where("visitor_parts * resident_parts > 1"))

    def process_tile(tile: pa.Table) -> pa.Table:
        probe_rows = tile.filter(tile["visiting"])
        index_rows = tile.filter(pc.invert(tile["visiting"]))
        shape = len(probe_rows), len(index_rows)
        matches = (
            compare(probe_rows, index_rows) if all(shape) else np.zeros(shape, bool)
        )
        return report(pa.concat_tables([probe_rows, index_rows]), matches)

    def explode_partition_ids(side: str, is_own_side: Column) -> Column:
        """Assign a row to one partition of its own side, or replicate it to all partitions of the other side."""
        own_id = expr(f"array(pmod(xxhash64(node, cell), {side}) + 1)")
        all_ids = expr(f"sequence(1, {side})")
        return explode(when(is_own_side, own_id).otherwise(all_ids))

    tiled = (
        lookup(rows, oversized_cells, "cell", "left", row_count(oversized_cells))
        .fillna(1, list(partition_counts))
        .withColumn(
            "visitor_parts", explode_partition_ids("visitor_parts", col("visiting"))
        )
        .withColumn(
            "resident_parts", explode_partition_ids("resident_parts", ~col("visiting"))
        )
    )
    results = stored(
        tiled.groupBy("cell", *partition_counts).applyInArrow(process_tile, schema)
    )
    release(oversized_cells)
    return results


def compute_link_tallies(nodes: pa.Table, adjacency: np.ndarray) -> pa.Table:
    """Compute the component ``root`` and the number of ``links`` for each ``node, copies`` row.

    The rows of ``adjacency`` are the leading nodes and its columns the trailing nodes; they may be the same. Each
    union-find pass merges every node with a neighbour in another tree, so even a dense matrix needs few passes.
    """
    copies = nodes["copies"].to_numpy()
    roots = np.arange(len(nodes))
    links = np.zeros(len(nodes), np.int64)
    rows = np.arange(adjacency.shape[0])
    columns = np.arange(len(nodes) - adjacency.shape[1], len(nodes))
    links[rows] += adjacency @ copies[columns]
    links[columns] += np.einsum("r,rc->c", copies[rows], adjacency)
    while adjacency.any():
        row_has_link = adjacency.any(1)
        column_has_link = adjacency.any(0)
        left = roots[
            np.concatenate(
                [rows[row_has_link], rows[adjacency.argmax(0)[column_has_link]]]
            )
        ]
        right = roots[
            np.concatenate(
                [columns[adjacency.argmax(1)[row_has_link]], columns[column_has_link]]
            )
        ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        adjacency = adjacency & (roots[rows, None] != roots[columns])
    return pa.table(
        {"node": nodes["node"], "root": nodes["node"].to_numpy()[roots], "links": links}
    )


def label_linked_nodes(tallies: DataFrame) -> DataFrame:
    """Return ``node, links, label`` from materialized tallies, where ``label`` is the connected component id."""
    vertices = tallies.groupBy(col("node").alias("user_id")).agg(
        F.sum("links").alias("links")
    )
    edges = tallies.where("node <> root").selectExpr("node AS user_a", "root AS user_b")
    return connected_components(vertices, edges).selectExpr(
        "user_id AS node", "links", "component_id AS label"
    )


def with_clusters(items: DataFrame, tallies: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``first`` (the minimum ``rank`` in the item's cluster) to ``node, rank`` rows.

    Both inputs should be materialized. An item with a null node has no links and forms a singleton cluster.
    """
    nodes = stored(
        items.where("node IS NOT NULL")
        .groupBy("node")
        .agg(count("*").alias("copies"), F.min("rank").alias("first"))
        .join(label_linked_nodes(tallies), "node", "left")
        .where("copies > 1 OR links > 0")
        .selectExpr(
            "node",
            "first",
            "coalesce(label, node) AS label",
            "copies - 1 + zeroifnull(links) AS n_links",
        )
    )
    min_ranks = nodes.groupBy("label").agg(F.min("first").alias("first"))
    clusters = lookup(
        nodes.drop("first"), min_ranks, "label", table_rows=row_count(nodes)
    ).drop("label")
    joined = lookup(items, clusters, "node", "left", row_count(nodes))
    return joined.withColumns(
        {"n_links": zeroifnull("n_links"), "first": coalesce("first", "rank")}
    )
