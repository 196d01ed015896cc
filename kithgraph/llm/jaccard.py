"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix (Li et al., 2021).

Similar documents are assigned to size-bounded groups, and each group's token union forms a row of the
matrix. A document's overlap with a union is an upper bound on its overlap with any member, so groups below
the threshold are pruned. Most links are found within a group, and many near-duplicates share one matrix row.

1. Collapse identical sets into one node, and prune nodes with too many unique tokens to match any group.
   Counting unique tokens on a subset of the matrix columns is enough to prune most of a corpus.
2. Group the remaining nodes by MinHash and compare them within each group.
3. Use the rarest matrix columns to find other candidate groups for each node. Passages shared by many
   documents map to frequent columns, so they generate no candidates.
4. Route each node to its candidate groups, and compare it with the members if the upper bound allows a match.

Grouping affects only performance: every link is found. Shingles and sets are compared by 64-bit hashes.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    size,
    when,
)

from kithgraph.llm.batches import clean_text, apply_text_udf, to_struct_array
from kithgraph.llm.linking import compare_in_tiles, label_linked_nodes, with_clusters
from kithgraph.llm.records import to_keyed_records, stored
from kithgraph.llm.token_groups import (
    MEMBER_SCHEMA,
    QUERY_SCHEMA,
    TOKENS_TYPE,
    GroupMatcher,
    build_shingle_sets,
)
from kithgraph.operators.ordering import latest_per_key, union_all
from kithgraph.operators.skew import lookup
from kithgraph.workspace import release, row_count

_SKETCH_SCHEMA = "node BIGINT, size BIGINT, lowest ARRAY<BIGINT>, counted ARRAY<BIGINT>"
_NUM_MINHASHES = 9
# The pruning pass samples this multiple of the fraction of a set's tokens that a matching set may lack.
_COUNTED_MARGIN = 1.6
_MAX_GROUP_MEMBERS = 1024


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_tokens: int = 1 << 19,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, n_links`` for every row.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. Two rows are linked if the Jaccard
    similarity of their shingle sets is at least ``threshold``, including exact ties. ``n_links`` counts
    directly linked rows, and ``component_id`` is the smallest id in the connected component. ``group_tokens``
    is the approximate token limit per group; it bounds task memory and does not affect the result.

    A text with fewer than ``shingle_words`` words is a single shingle. Null and blank texts have no shingles
    and no links. Repeated rows are linked like any other duplicates. Null ids sort last.
    Other columns are ignored, and empty input gives empty output.
    """
    rows = to_keyed_records(docs.select("doc_id", "text"))
    clusters = _build_clusters(
        rows, _build_matcher(shingle_words, threshold), group_tokens, count_links=True
    )
    return clusters.selectExpr(
        "rank.doc_id", "size AS n_shingles", "first.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_tokens: int = 1 << 19,
) -> DataFrame:
    """Keep one row with the smallest id from each :func:`cluster_by_jaccard` cluster, with all its columns.

    Link counts are not needed here, so groups that are already connected are not compared. The cost of a
    near-duplicate cluster is therefore linear in its size, even if it spans many groups.
    """
    rows = to_keyed_records(docs)
    clusters = _build_clusters(
        rows, _build_matcher(shingle_words, threshold), group_tokens, count_links=False
    )
    duplicate_keys = stored(clusters.where("rank.key <> first.key").select("rank.key"))
    return lookup(
        rows, duplicate_keys, "key", "left_anti", row_count(duplicate_keys)
    ).select("record.*")


def _build_matcher(shingle_words: int, threshold: float) -> GroupMatcher:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    return GroupMatcher(shingle_words, Fraction(threshold).limit_denominator(1_000_000))


def _estimate_load(num_tokens: Column | str, group_tokens: int) -> Column:
    """Estimate a set's load on a group or tile. A minimum load per set limits the number of small sets."""
    return greatest(num_tokens, lit(group_tokens // _MAX_GROUP_MEMBERS))


def _build_clusters(
    rows: DataFrame, matcher: GroupMatcher, group_tokens: int, count_links: bool
) -> DataFrame:
    items, candidate_nodes = _build_sketches(rows, matcher)

    assignments = stored(_assign_groups(candidate_nodes, group_tokens))
    texts = rows.select("key", clean_text("record.text").alias("text"))
    groups = lookup(
        texts, assignments, "key", table_rows=row_count(assignments)
    ).groupBy("cell")
    members = stored(
        groups.applyInArrow(lambda group: matcher.members(group), MEMBER_SCHEMA)
    )
    release(candidate_nodes, assignments)

    def find_links(routed: DataFrame) -> DataFrame:
        return compare_in_tiles(
            routed,
            _estimate_load(size("tokens"), group_tokens),
            2 * group_tokens,
            matcher.compare,
        )

    queries = _build_cross_group_queries(members, matcher)
    tallies = [members.where("links > 0").select("node", "root", "links")]
    queries_with_side = queries.withColumn("side", col("cell"))
    if not count_links:
        tallies.append(
            find_links(_route_queries(queries_with_side, one_holder_only=True))
        )
        queries_with_side = _with_component_side(queries, union_all(tallies))
    tallies.append(find_links(_route_queries(queries_with_side)))
    clusters = with_clusters(items, union_all(tallies))
    release(members, queries, queries_with_side, *tallies)
    return clusters


def _build_sketches(
    rows: DataFrame, matcher: GroupMatcher
) -> tuple[DataFrame, DataFrame]:
    """Return ``rank, node, size`` for every row, and the candidate nodes that remain after pruning."""
    sample_fraction = min(1.0, _COUNTED_MARGIN * float(1 - matcher.threshold) + 0.01)
    max_sampled_hash = int(sample_fraction * 2**64) - 2**63 - 1

    def compute_sketches(texts: pa.Array) -> pa.StructArray:
        sets = build_shingle_sets(texts, matcher.width)
        sizes = np.array([len(tokens) for tokens in sets])
        digests = np.array(
            [xxhash.xxh3_64_intdigest(tokens) for tokens in sets], np.uint64
        )
        return to_struct_array(
            node=pa.array(digests.view(np.int64), mask=sizes == 0),
            size=sizes,
            lowest=pa.array([tokens[:_NUM_MINHASHES] for tokens in sets], TOKENS_TYPE),
            counted=pa.array(
                [tokens[tokens <= max_sampled_hash] for tokens in sets], TOKENS_TYPE
            ),
        )

    rank = expr("struct(record.doc_id IS NULL AS unnamed, record.doc_id, key) AS rank")
    with_sketch = rows.select(
        rank,
        apply_text_udf(compute_sketches, _SKETCH_SCHEMA, "record.text").alias(
            "outline"
        ),
    )
    sketches = stored(with_sketch.select("rank", "outline.*"))
    numerator, denominator = matcher.threshold.as_integer_ratio()
    unique_token_counts = (
        sketches.select("node", explode("counted").alias("token"))
        .groupBy("token")
        .agg(F.min("node").alias("node"), F.max("node").alias("other"))
        .where("node = other")
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    candidate_nodes = stored(
        sketches.where("node IS NOT NULL")
        .groupBy("node", "size", "lowest")
        .agg(F.min("rank.key").alias("key"), count("*").alias("copies"))
        .join(unique_token_counts, "node", "left")
        .where(f"(size - zeroifnull(own)) * {denominator} >= size * {numerator}")
    )
    items = stored(sketches.select("rank", "node", "size"))
    release(sketches)
    return items, candidate_nodes


def _assign_groups(nodes: DataFrame, group_tokens: int) -> DataFrame:
    """Assign each node to a group, returning ``key, node, copies, cell``.

    The grouping key is the node's smallest MinHash with a load close to the median of its MinHashes. This skips
    unique edits and boilerplate, so near-duplicates get the same key. Oversized groups are split by hash.
    """
    hashes = nodes.select(
        "key", "node", "copies", "size", explode("lowest").alias("token")
    )
    token_loads = hashes.groupBy("token").agg(
        F.sum(_estimate_load("size", group_tokens)).alias("load")
    )
    return (
        lookup(hashes, token_loads, "token")
        .groupBy("key", "node", "copies")
        .agg(expr("sort_array(collect_list(struct(token, load))) AS options"))
        .withColumn("median", expr("sort_array(options.load)[int(size(options) / 2)]"))
        .withColumn(
            "leader",
            expr("filter(options, o -> o.load BETWEEN median / 2 AND median * 2)[0]"),
        )
        .withColumn(
            "part", expr(f"pmod(xxhash64(node), ceil(leader.load / {group_tokens}))")
        )
        .selectExpr("key", "node", "copies", "xxhash64(leader.token, part) AS cell")
    )


def _build_cross_group_queries(members: DataFrame, matcher: GroupMatcher) -> DataFrame:
    """Return the members that share enough tokens with other groups, keeping only the shared tokens."""
    matrix = members.select("cell", explode("token_union").alias("token"))
    column_sums = (
        matrix.groupBy("token").agg(count("*").alias("groups")).where("groups > 1")
    )
    shared_tokens = lookup(
        matrix, column_sums.hint("shuffle_hash"), "token"
    ).withColumnRenamed("cell", "owner")
    sets = members.select("cell", "node", "copies", "tokens")
    groups = sets.groupBy("cell").cogroup(shared_tokens.groupBy("owner"))
    return stored(
        groups.applyInArrow(
            lambda group, columns: matcher.queries(group, columns), QUERY_SCHEMA
        )
    )


def _with_component_side(queries: DataFrame, tallies: DataFrame) -> DataFrame:
    """Add ``side``: the query's current component label if it is the most common in its group, else the group id."""
    labelled = queries.join(
        label_linked_nodes(tallies).select("node", "label"), "node", "left"
    )
    mode = F.mode("label", deterministic=True).over(Window.partitionBy("cell"))
    return stored(
        labelled.withColumn(
            "side", when(col("label") == mode, mode).otherwise(col("cell"))
        )
    )


def _route_queries(queries: DataFrame, one_holder_only: bool = False) -> DataFrame:
    """Route each query to the index side of its own group and the probe side of the groups its probes match.

    Queries with the same ``side`` need no comparison. With ``one_holder_only``, each token routes to one group only.
    """
    probes = queries.selectExpr("cell", "side", "explode(probes) AS token").distinct()
    anchors = queries.selectExpr(
        "cell AS target", "side AS other_side", "explode(anchors) AS token"
    ).distinct()
    if one_holder_only:
        anchors = latest_per_key(anchors, "token", ["target", "other_side"])
    routes = stored(
        probes.join(anchors.select("token", "other_side").distinct(), "token")
        .where("side <> other_side")
        .join(anchors, ["token", "other_side"])
        .where("cell <> target")
        .groupBy("cell", "side", "target")
        .agg(collect_set("token").alias("hits"))
    )
    payload_cols = ["node", "copies", "size", "tokens"]
    probe_rows = queries.join(routes, ["cell", "side"]).where(
        "arrays_overlap(probes, hits)"
    )
    target_cells = routes.selectExpr("target AS cell").distinct()
    index_rows = queries.where("size(anchors) > 0").join(
        target_cells, "cell", "left_semi"
    )
    return probe_rows.selectExpr(
        "target AS cell", "true AS visiting", *payload_cols
    ).unionByName(index_rows.selectExpr("cell", "false AS visiting", *payload_cols))
