"""Near-duplicate vector detection by cosine similarity, using an inverted multi-index.

Each distinct vector is assigned to one index cell and probes its nearest cells. The number of probes
is derived from a target recall, measured against brute force before the search. Probing uses compact
quantized codes. Full vectors are shuffled only to cells where the codes indicate a possible match,
and are then verified in double precision.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    expr,
    first,
    lit,
    pmod,
    size,
    xxhash64,
)

from kithgraph.llm.batches import (
    lists_to_matrix,
    flatten_lists,
    matrix_to_lists,
    offsets_to_parent_indices,
    to_struct_array,
)
from kithgraph.llm.linking import (
    TALLY_SCHEMA,
    compare_in_tiles,
    filter_in_tiles,
    with_clusters,
)
from kithgraph.llm.multi_index import ROWS_PER_BATCH, MultiIndex, unit_rows
from kithgraph.llm.records import stored
from kithgraph.llm.vector_codes import quantize, may_reach_threshold
from kithgraph.operators.skew import lookup
from kithgraph.workspace import release, row_count

log = logging.getLogger(__name__)

_VALID_EMBEDDING_PREDICATE = """exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
_MIN_CODEBOOK_SIZE = 8
_SAMPLE_ROWS_PER_CENTROID = 8
_RECALL_QUERIES = 1000


@dataclass(frozen=True)
class SearchPlan:
    """An index of vectors truncated or padded to ``width``, and the number of cells to probe per vector.

    ``recall`` is the fraction of true matches, between sampled vectors and all rows, that those probes find.
    """

    index: MultiIndex
    width: int
    probes: int
    recall: float


def cluster_by_cosine(
    vectors: DataFrame,
    threshold: float = 0.95,
    target_recall: float = 0.98,
    cell_rows: int = 64,
    max_sample_rows: int = 32_768,
    tile_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``vec_id, embedding`` rows, returning ``vec_id, n_links, component_id, kept`` for each.

    Two rows are linked if their cosine similarity is at least ``threshold`` and the search finds them; there
    are no false positives. ``component_id`` is the minimum id in the connected component, and that row is
    marked ``kept``. The codebooks are fitted on at most ``max_sample_rows`` vectors, targeting about
    ``cell_rows`` rows per cell, and all rows are indexed. Skewed cells are compared exhaustively, in tiles
    of about ``tile_rows`` rows per side.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are
    vectors of different dimensions. Identical vectors and duplicate rows are always linked. Null ids sort
    last. Other columns are ignored, and empty input yields empty output.
    """
    hashed_df = vectors.selectExpr(
        "struct(vec_id IS NULL AS unnamed, vec_id) AS rank",
        f"if({_VALID_EMBEDDING_PREDICATE}, xxhash64(embedding), NULL) AS node",
        "embedding",
    )
    nodes = stored(
        hashed_df.where("node IS NOT NULL")
        .groupBy("node")
        .agg(first("embedding").alias("embedding"), count("*").alias("copies"))
    )
    if row_count(nodes):
        plan = plan_search(
            nodes, threshold, target_recall, cell_rows, max_sample_rows, seed
        )
        log.info(
            "visiting %d of %d cells; measured recall %.3f",
            plan.probes,
            plan.index.side**2,
            plan.recall,
        )
        link_counts_df = _find_similar_vectors(nodes, plan, threshold, tile_rows)
    else:
        link_counts_df = vectors.sparkSession.createDataFrame([], TALLY_SCHEMA)
    clusters_df = with_clusters(stored(hashed_df.drop("embedding")), link_counts_df)
    release(nodes, link_counts_df)
    return clusters_df.selectExpr(
        "rank.vec_id",
        "n_links",
        "first.vec_id AS component_id",
        "rank.vec_id <=> first.vec_id AS kept",
    )


def plan_search(
    nodes: DataFrame,
    threshold: float,
    target_recall: float,
    cell_rows: int,
    max_sample_rows: int,
    seed: int,
) -> SearchPlan:
    """Fit the index on distinct valid vectors (``node, embedding``) and choose the number of probes.

    The probe count must meet ``target_recall`` on two sets: brute-force matches between sampled vectors
    and all rows, and synthetic worst-case neighbors that lie exactly on the similarity threshold.
    """
    num_nodes = row_count(nodes)
    rng = np.random.default_rng(seed)
    sample_key = pmod(xxhash64(lit(seed), "node"), lit(num_nodes))
    sample_df = (
        nodes.where(sample_key < max_sample_rows + 64)
        .orderBy(sample_key, "node")
        .limit(max_sample_rows)
    )
    sample_table = sample_df.select("node", "embedding").toArrow()
    dim = int(np.median(np.diff(flatten_lists(sample_table["embedding"])[1])))
    sample = _resize_and_normalize(sample_table["embedding"], dim)
    codebook_size = min(
        max(_MIN_CODEBOOK_SIZE, math.isqrt(num_nodes // cell_rows)),
        math.ceil(len(sample) / _SAMPLE_ROWS_PER_CENTROID),
    )
    index = MultiIndex.fit(sample, codebook_size, rng)

    queries = sample[:_RECALL_QUERIES]
    query_ids = sample_table["node"].to_numpy()[:_RECALL_QUERIES]
    orthogonal = rng.normal(size=queries.shape)
    orthogonal = unit_rows(
        orthogonal - queries * (orthogonal * queries).sum(1, keepdims=True)
    )
    worst_case_cells = index.nearest_cells(
        threshold * queries + math.sqrt(1 - threshold**2) * orthogonal, 1
    )
    worst_case_probes = np.concatenate(
        [index.steps_to(query, cell) for query, cell in zip(queries, worst_case_cells)]
    )
    num_probes = int(np.quantile(worst_case_probes, target_recall, method="higher"))

    probe_counts, link_counts = _compute_probe_histogram(
        nodes, index, queries, query_ids, threshold
    )
    if not len(link_counts):
        return SearchPlan(index, dim, num_probes, 1.0)
    num_probes = max(
        num_probes,
        int(
            np.quantile(
                probe_counts, target_recall, weights=link_counts, method="inverted_cdf"
            )
        ),
    )
    return SearchPlan(
        index,
        dim,
        num_probes,
        link_counts[probe_counts <= num_probes].sum() / link_counts.sum(),
    )


def _compute_probe_histogram(
    nodes: DataFrame,
    index: MultiIndex,
    queries: np.ndarray,
    query_ids: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a histogram of the number of probes needed to find each true match of the queries."""

    def count_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                block = batch.slice(start, ROWS_PER_BATCH)
                vectors = _resize_and_normalize(block["embedding"], queries.shape[1])
                is_match = (queries @ vectors.T >= threshold) & (
                    query_ids[:, None] != block["node"].to_numpy()
                )
                cells = index.nearest_cells(vectors, 1)[:, 0]
                probe_counts = [
                    index.steps_to(queries[i], cells[is_match[i]])
                    for i in np.flatnonzero(is_match.any(1))
                ]
                if probe_counts:
                    yield pa.record_batch(
                        list(np.unique_counts(np.concatenate(probe_counts))),
                        ["steps", "links"],
                    )

    partial_counts_df = nodes.select("node", "embedding").mapInArrow(
        count_probes, "steps BIGINT, links BIGINT"
    )
    histogram = (
        partial_counts_df.groupBy("steps").agg(F.sum("links").alias("links")).toArrow()
    )
    return histogram["steps"].to_numpy(), histogram["links"].to_numpy()


def _find_similar_vectors(
    nodes: DataFrame, plan: SearchPlan, threshold: float, tile_rows: int
) -> DataFrame:
    def verify_pairs(queries: pa.Table, indexed: pa.Table) -> np.ndarray:
        cosines = (
            unit_rows(lists_to_matrix(queries["embedding"]))
            @ unit_rows(lists_to_matrix(indexed["embedding"])).T
        )
        return (cosines >= threshold) & _build_pair_mask(queries, indexed)

    candidates_df = _find_candidate_cells(nodes, plan, threshold, tile_rows)
    candidate_vectors_df = stored(
        lookup(nodes, candidates_df, "node", table_rows=row_count(candidates_df))
    )
    link_counts_df = compare_in_tiles(
        candidate_vectors_df, lit(1), tile_rows, verify_pairs
    )
    release(candidates_df, candidate_vectors_df)
    return link_counts_df


def _find_candidate_cells(
    nodes: DataFrame, plan: SearchPlan, threshold: float, tile_rows: int
) -> DataFrame:
    """Return materialized ``cell, node, visiting, at_home`` rows where quantized codes indicate a possible match."""

    @arrow_udf("cells ARRAY<BIGINT>, code BINARY, slack FLOAT")
    def assign_and_quantize(embeddings: pa.Array) -> pa.Array:
        assignments = []
        for start in range(0, len(embeddings), ROWS_PER_BATCH):
            block = embeddings[start : start + ROWS_PER_BATCH]
            cells = plan.index.nearest_cells(
                _resize_and_normalize(block, plan.width), plan.probes
            )
            codes, error_bounds = quantize(block)
            assignments.append(
                to_struct_array(
                    cells=matrix_to_lists(cells), code=codes, slack=error_bounds
                )
            )
        return pa.concat_arrays(assignments)

    def prefilter_pairs(queries: pa.Table, indexed: pa.Table) -> np.ndarray:
        return may_reach_threshold(queries, indexed, threshold) & _build_pair_mask(
            queries, indexed
        )

    assigned_df = stored(
        nodes.select(
            "node",
            size("embedding").alias("width"),
            assign_and_quantize("embedding").alias("route"),
        )
    )
    # Probe between two cells in one direction only, by hash order, so that no pair is compared twice.
    probes_df = (
        assigned_df.withColumn(
            "cells", expr("transform(route.cells, cell -> xxhash64(cell, width))")
        )
        .withColumn("cells", expr("filter(cells, cell -> cell >= cells[0])"))
        .select(
            "*",
            expr("posexplode(array_prepend(cells, cells[0]))").alias("stop", "cell"),
        )
        .selectExpr(
            "cell",
            "node",
            "route.code",
            "route.slack",
            "stop > 0 AS visiting",
            "stop <= 1 AS at_home",
        )
    )
    candidates_df = filter_in_tiles(
        probes_df,
        lit(1),
        tile_rows,
        prefilter_pairs,
        ["cell", "node", "visiting", "at_home"],
    )
    release(assigned_df)
    return candidates_df


def _build_pair_mask(queries: pa.Table, indexed: pa.Table) -> np.ndarray:
    """Return a mask that deduplicates a tile's pairs, since two vectors in the same cell both probe it."""
    has_greater_id = queries["node"].to_numpy()[:, None] > indexed["node"].to_numpy()
    return has_greater_id | ~queries["at_home"].to_numpy()[:, None]


def _resize_and_normalize(
    embeddings: pa.Array | pa.ChunkedArray, dim: int
) -> np.ndarray:
    """Truncate or zero-pad embeddings to ``dim`` dimensions and L2-normalize them."""
    values, offsets = flatten_lists(embeddings)
    rows = offsets_to_parent_indices(offsets)
    columns = np.arange(len(values)) - offsets[rows]
    in_bounds = columns < dim
    matrix = np.zeros((len(embeddings), dim))
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return unit_rows(matrix)
