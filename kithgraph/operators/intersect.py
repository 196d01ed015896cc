"""Compute friend list intersections for any number of user pairs.

Short lists are joined to their pairs as arrays and intersected within the row. Long lists are never
joined as arrays: the other list's ids probe them through an evenly distributed join on ``(owner, id)``.
The cost per pair is therefore roughly proportional to its shorter list, regardless of the longer one.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, count, expr, sort_array

from kithgraph import settings
from kithgraph.operators.links import LINK_COLUMNS, PAIR_COLUMNS, both_directions
from kithgraph.operators.skew import HotKeys, lookup, prefilter_by_keys
from kithgraph.workspace import is_stored, materialize, measure, row_count


class ListIndex:
    """Friend lists indexed for computing intersections.

    ``sizes`` holds ``user_id, size`` for every owner, and ``hubs`` the owners whose lists make them
    hot keys. A list is *long* if it has more than ``piece_ids`` entries.
    """

    def __init__(self, links: DataFrame):
        """``links`` must be distinct and non-null. They are scanned repeatedly, so materialize them first."""
        self.links = links.select(*LINK_COLUMNS)
        self.piece_ids = settings.piece_ids(links.sparkSession)
        self.sizes, metrics = measure(
            links.groupBy("user_id").agg(count("*").alias("size")),
            largest="max(size)",
            long_lists=f"count_if(size > {self.piece_ids})",
            long_links=f"coalesce(sum(if(size > {self.piece_ids}, size, 0)), 0)",
        )
        self.hubs = HotKeys.from_sizes(
            self.sizes, "user_id", "size", metrics["largest"]
        )
        self.long_link_count = metrics["long_links"]
        self.long_list_count = metrics["long_lists"]
        self.long_sizes = self.sizes.where(f"size > {self.piece_ids}")

    def _join_long_sizes(self, how: str) -> DataFrame:
        return lookup(self.links, self.long_sizes, "user_id", how, self.long_list_count)

    @cached_property
    def heads(self) -> DataFrame:
        """``user_id, size, friends`` for every owner; ``friends`` is null for a long list."""
        short_lists = (
            self._join_long_sizes("left_anti")
            .groupBy("user_id")
            .agg(count("*").alias("size"), collect_list("friend_id").alias("friends"))
        )
        return materialize(
            short_lists.unionByName(self.long_sizes, allowMissingColumns=True)
        )

    @cached_property
    def long_links(self) -> DataFrame:
        """The entries of the long lists, each with its list's ``size``."""
        return self._join_long_sizes("inner")


def pair_neighborhoods(
    pairs: DataFrame, index: ListIndex, hot_keys: HotKeys
) -> DataFrame:
    """Add ``size_a``, ``friends_a``, ``size_b`` and ``friends_b`` to each pair.

    A user without a list has size 0. The array is null for missing lists and for long lists.
    """
    return hot_keys.at_both_ends(pairs, _prefilter_heads(pairs, index), "left").fillna(
        0, ["size_a", "size_b"]
    )


def _prefilter_heads(pairs: DataFrame, index: ListIndex) -> DataFrame:
    if not is_stored(pairs):
        return index.heads
    return prefilter_by_keys(
        index.heads, both_directions(pairs).select("user_id"), 2 * row_count(pairs)
    )


def shared_counts(
    pairs: DataFrame, index: ListIndex, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``size_a``, ``size_b`` and ``shared``, the number of ids on both lists, to each pair.

    The rows of ``pairs`` must be distinct. ``hot_keys`` identifies users who appear in enough pairs
    to cause skew; if omitted, they are detected automatically.
    """
    array_results, probe_results = _intersect(
        pairs, index, hot_keys, "bigint(array_size({}))"
    )
    return _combine_intersections(array_results, probe_results, count("shared_id"))


def shared_ids(
    pairs: DataFrame, index: ListIndex, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Like :func:`shared_counts`, but ``shared`` is an array of the shared ids in ascending order."""
    array_results, probe_results = _intersect(pairs, index, hot_keys, "sort_array({})")
    return _combine_intersections(
        array_results, probe_results, sort_array(collect_list("shared_id"))
    )


def shared_rows(
    pairs: DataFrame, index: ListIndex, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return one row per pair and ``shared_id``, avoiding oversized rows when both users are hubs."""
    array_results, probe_results = _intersect(pairs, index, hot_keys, "{}")
    exploded = array_results.selectExpr(*pairs.columns, "explode(shared) AS shared_id")
    if probe_results is None:
        return exploded
    return exploded.unionByName(
        probe_results.where("shared_id IS NOT NULL").select(*exploded.columns)
    )


def _combine_intersections(
    array_results: DataFrame, probe_results: DataFrame | None, shared_agg: Column
) -> DataFrame:
    if probe_results is None:
        return array_results
    return array_results.unionByName(
        probe_results.groupBy(*array_results.columns[:-1]).agg(
            shared_agg.alias("shared")
        )
    )


def _intersect(
    pairs: DataFrame, index: ListIndex, hot_keys: HotKeys | None, expr_template: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return array intersection results for short lists and probe results for long lists.

    In the first DataFrame, ``shared`` is ``expr_template`` applied to the intersection. The second
    has one row per id of the shorter list, with ``shared_id`` set to that id if the longer list
    contains it and null otherwise. It is ``None`` if the index has no long lists.
    """
    if hot_keys is None:
        pairs = materialize(pairs)
        hot_keys = HotKeys.find(pairs, *PAIR_COLUMNS)
    output_cols = [*pairs.columns, "size_a", "size_b"]
    shared_expr = (
        expr_template.format("coalesce(array_intersect(friends_a, friends_b), array())")
        + " AS shared"
    )
    neighborhoods = pair_neighborhoods(pairs, index, hot_keys)
    if not index.long_link_count:
        return neighborhoods.selectExpr(*output_cols, shared_expr), None

    needs_probe = (
        f"(greatest(size_a, size_b) > {index.piece_ids} AND least(size_a, size_b) > 0)"
    )
    long_list_pairs, metrics = measure(
        _pairs_with_long_list(pairs, index, hot_keys),
        both_long="count_if(shorter IS NULL)",
        probes="coalesce(sum(least(size_a, size_b)), 0)",
    )
    probes = long_list_pairs.selectExpr(*output_cols, "explode(shorter) AS friend_id")
    if metrics["both_long"]:
        both_long_pairs = long_list_pairs.where("shorter IS NULL").select(*output_cols)
        probes = probes.unionByName(_explode_shorter_list(both_long_pairs, index))
    probes = probes.withColumn("user_id", expr("if(size_a <= size_b, user_b, user_a)"))
    lookup_links = index.long_links.selectExpr(*LINK_COLUMNS, "friend_id AS shared_id")
    if metrics["probes"] < index.long_link_count:
        lookup_links = prefilter_by_keys(
            lookup_links, probes.select(*LINK_COLUMNS), metrics["probes"]
        )
    probe_results = lookup(
        probes,
        lookup_links,
        LINK_COLUMNS,
        "left",
        min(metrics["probes"], index.long_link_count),
    )
    return (
        neighborhoods.where(f"NOT {needs_probe}").selectExpr(*output_cols, shared_expr),
        probe_results,
    )


def _pairs_with_long_list(
    pairs: DataFrame, index: ListIndex, hot_keys: HotKeys
) -> DataFrame:
    """Return pairs of lists where at least one is long, with both sizes and ``shorter`` (null if both are long)."""
    sized_pairs = pairs
    for side in "ab":
        sizes = index.long_sizes.toDF(f"user_{side}", f"long_{side}")
        sized_pairs = lookup(
            sized_pairs, sizes, f"user_{side}", "left", index.long_list_count
        )
    long_list_pairs = sized_pairs.where(
        "coalesce(long_a, long_b) IS NOT NULL"
    ).selectExpr("*", "if(long_a IS NULL, user_a, user_b) AS other_end")
    other_lists = _prefilter_heads(pairs, index).withColumnRenamed(
        "user_id", "other_end"
    )
    return hot_keys.lookup(long_list_pairs, other_lists, "other_end").selectExpr(
        *pairs.columns,
        "coalesce(long_a, size) AS size_a",
        "coalesce(long_b, size) AS size_b",
        "friends AS shorter",
    )


def _explode_shorter_list(pairs: DataFrame, index: ListIndex) -> DataFrame:
    """Expand each pair of long lists to one row per ``friend_id`` of the shorter, joining by hash bucket."""
    bucketed_pairs = pairs.selectExpr(
        "*",
        "if(size_a <= size_b, user_a, user_b) AS user_id",
        f"explode(sequence(0, least(size_a, size_b) DIV {index.piece_ids})) AS piece",
    )
    bucket_expr = f"pmod(xxhash64(friend_id), size DIV {index.piece_ids} + 1) AS piece"
    bucketed_links = index.long_links.selectExpr(*LINK_COLUMNS, bucket_expr)
    joined = lookup(
        bucketed_pairs,
        bucketed_links,
        ["user_id", "piece"],
        table_rows=index.long_link_count,
    )
    return materialize(joined.select(*pairs.columns, "friend_id"))
