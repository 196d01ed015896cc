"""Conversions between the three representations of a friendship network.

* *links* ``(user_id, friend_id)``: one row per friend list entry.
* *lists* ``(user_id, friends)``: one row per list.
* *pairs* ``(user_a, user_b)`` with ``user_a <= user_b``: one row per undirected edge.

A *friendship* is a pair of two different users who list each other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, sort_array

from kithgraph.operators.skew import HotKeys, input_split_salt

LINK_COLUMNS = ["user_id", "friend_id"]
PAIR_COLUMNS = ["user_a", "user_b"]


def friend_arcs(lists: DataFrame) -> DataFrame:
    """Explode friend lists into one link per entry."""
    return lists.selectExpr("user_id", "explode(friends) AS friend_id")


def as_links(df: DataFrame) -> DataFrame:
    """Convert lists to links, or return the input unchanged if it already contains links."""
    return df if "friend_id" in df.columns else friend_arcs(df)


def friend_lists(links: DataFrame) -> DataFrame:
    """Collect one sorted, deduplicated list per owner; empty if the owner's entries are all null.

    Single-row lists are intended for output. The operators use links, which do not limit list size.
    """
    return links.groupBy("user_id").agg(
        sort_array(collect_set("friend_id")).alias("friends")
    )


def complete_links(links: DataFrame) -> DataFrame:
    """Drop rows where either id is null."""
    return links.where("user_id IS NOT NULL AND friend_id IS NOT NULL")


def distinct_links(links: DataFrame, keep_self: bool = True) -> DataFrame:
    """Deduplicate links and drop rows with a null id."""
    valid_links = (
        complete_links(links) if keep_self else links.where("user_id <> friend_id")
    )
    return valid_links.select(*LINK_COLUMNS).distinct()


def links_for_owners(links: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the distinct links of the users in the ``user_id`` column of ``owners``."""
    owner_links = HotKeys.find(links, "user_id").lookup(
        links.select(*LINK_COLUMNS),
        owners.select("user_id").distinct(),
        "user_id",
        "left_semi",
        input_split_salt(),
    )
    return distinct_links(owner_links)


def earliest_links(links: DataFrame) -> DataFrame:
    """Deduplicate links, keeping the earliest known ``listed_at`` for each."""
    return (
        complete_links(links)
        .groupBy(*LINK_COLUMNS)
        .agg(F.min("listed_at").alias("listed_at"))
    )


def with_pair(
    df: DataFrame, src_col: str = "user_id", dst_col: str = "friend_id"
) -> DataFrame:
    """Add ``user_a`` and ``user_b``, the two ids in ascending order; both are null if either id is null."""
    return df.selectExpr(
        "*",
        f"CASE WHEN {src_col} <= {dst_col} THEN {src_col} WHEN {src_col} > {dst_col} THEN {dst_col} END AS user_a",
        f"CASE WHEN {src_col} <= {dst_col} THEN {dst_col} WHEN {src_col} > {dst_col} THEN {src_col} END AS user_b",
    )


def friend_pairs(links: DataFrame) -> DataFrame:
    """Return every pair in which either user lists the other.

    ``a_lists`` and ``b_lists`` flag each direction; a self link sets only ``a_lists``.
    ``reciprocal`` marks the friendships.
    """
    return (
        with_pair(complete_links(links))
        .groupBy(*PAIR_COLUMNS)
        .agg(
            expr("bool_or(user_id <= friend_id) AS a_lists"),
            expr("bool_or(user_id > friend_id) AS b_lists"),
        )
        .withColumn("reciprocal", expr("a_lists AND b_lists"))
    )


def friendships(links: DataFrame) -> DataFrame:
    return friend_pairs(links).where("reciprocal").select(*PAIR_COLUMNS)


def pair_relations(links: DataFrame) -> DataFrame:
    """Return every pair with its relation type and listing timestamps.

    ``relation`` is ``self``, ``both``, ``a_only`` or ``b_only``. ``a_listed_at`` and
    ``b_listed_at`` are the earliest known times at which each user listed the other.
    """
    relation_expr = """
        CASE WHEN user_a = user_b THEN 'self'
             WHEN min(user_id) <> max(user_id) THEN 'both'
             WHEN min(user_id) = user_a THEN 'a_only'
             ELSE 'b_only' END
    """
    return (
        with_pair(complete_links(links))
        .groupBy(*PAIR_COLUMNS)
        .agg(
            expr(relation_expr).alias("relation"),
            expr("min(listed_at) FILTER (WHERE user_id = user_a) AS a_listed_at"),
            expr("min(listed_at) FILTER (WHERE user_id = user_b) AS b_listed_at"),
        )
    )


def timed_friendships(links: DataFrame) -> DataFrame:
    """Return friendships with ``offered_at`` (first listed) and ``started_at`` (reciprocated).

    Both are null unless both directions have a timestamp.
    """
    has_both_timestamps = "a_listed_at IS NOT NULL AND b_listed_at IS NOT NULL"
    return (
        pair_relations(links)
        .where("relation = 'both'")
        .selectExpr(
            *PAIR_COLUMNS,
            f"if({has_both_timestamps}, least(a_listed_at, b_listed_at), NULL) AS offered_at",
            f"if({has_both_timestamps}, greatest(a_listed_at, b_listed_at), NULL) AS started_at",
        )
    )


def both_directions(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand each pair into its two directed links in a single pass, keeping ``extra_cols``."""
    return pairs.selectExpr(
        "stack(2, user_a, user_b, user_b, user_a) AS (user_id, friend_id)", *extra_cols
    )


def select_pair(pairs: DataFrame, user_id: int, other_user_id: int) -> DataFrame:
    """Filter to the rows of one pair, whose user ids may be given in either order."""
    user_a, user_b = sorted((user_id, other_user_id))
    return pairs.where((col("user_a") == user_a) & (col("user_b") == user_b))


def linked_users(links: DataFrame) -> DataFrame:
    """Return the distinct ids from both endpoints of the links, as ``user_id``."""
    endpoints = complete_links(links).selectExpr(
        "stack(2, user_id, friend_id) AS user_id"
    )
    return endpoints.distinct()
