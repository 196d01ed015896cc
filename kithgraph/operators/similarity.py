"""Find pairs of users with similar friend lists, measured by Jaccard similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from kithgraph.operators.intersect import ListIndex, shared_counts
from kithgraph.operators.links import PAIR_COLUMNS, distinct_links
from kithgraph.operators.ordering import OrderedGroups
from kithgraph.operators.skew import lookup
from kithgraph.workspace import materialize

_MAX_BUCKET_LISTS = 64


def similar_lists(
    links: DataFrame, threshold: Fraction, min_size: int = 5
) -> DataFrame:
    """Find all pairs of lists with at least ``min_size`` ids and a similarity of at least ``threshold``.

    Returns ``user_a, user_b, shared, combined, similarity``.
    """
    index = ListIndex(materialize(distinct_links(links)))
    owners = index.sizes.where(f"size >= {min_size}")
    return _verify_candidates(
        _prefix_candidates(index, owners, threshold), index, threshold
    )


def most_similar_lists(
    links: DataFrame, threshold: Fraction, min_size: int = 5, bands: int = 16
) -> DataFrame:
    """Approximate :func:`similar_lists` with MinHash LSH, using ``bands`` rows per list regardless of length.

    In each band, a list's bucket is derived from the minimum and maximum hash of its ids. Two lists
    collide if both hashes come from ids they share. At a similarity of 0.5 that happens in over 20%
    of the bands, so at most 2.1% of such pairs are missed. Identical lists are never missed.
    Self-joining an oversized bucket would be quadratic, so its lists fall back to exact prefix filtering,
    which finds every similar pair the bucket would have produced.
    """
    index = ListIndex(materialize(distinct_links(links)))
    owners = index.sizes.where(f"size >= {min_size}")
    p, q = threshold.numerator, threshold.denominator
    buckets = _shared_buckets(index, owners, bands)
    small_buckets = buckets.where(f"lists <= {_MAX_BUCKET_LISTS}").select(
        "bucket", "user_id", "size"
    )
    collisions = (
        small_buckets.toDF("bucket", "user_a", "size_a")
        .join(small_buckets.toDF("bucket", "user_b", "size_b"), "bucket")
        .where(
            f"user_a < user_b AND least(size_a, size_b) * {q} >= greatest(size_a, size_b) * {p}"
        )
    )
    fallback_owners = (
        buckets.where(f"lists > {_MAX_BUCKET_LISTS}").select(*owners.columns).distinct()
    )
    candidates = collisions.select(*PAIR_COLUMNS).unionByName(
        _prefix_candidates(index, fallback_owners, threshold)
    )
    return _verify_candidates(candidates, index, threshold)


def _shared_buckets(index: ListIndex, owners: DataFrame, bands: int) -> DataFrame:
    """Return ``bucket, user_id, size, lists`` for MinHash buckets that contain more than one list."""

    def bucket_sql(band: int) -> str:
        return f"xxhash64(min(xxhash64({band}, friend_id)), max(xxhash64({band}, friend_id)))"

    members = materialize(
        index.hubs.lookup(index.links, owners, "user_id")
        .groupBy(*owners.columns)
        .agg(expr(f"array({', '.join(map(bucket_sql, range(bands)))}) AS buckets"))
        .selectExpr(*owners.columns, "explode(buckets) AS bucket")
    )
    bucket_sizes = (
        members.groupBy("bucket").agg(count("*").alias("lists")).where("lists > 1")
    )
    return materialize(lookup(members, bucket_sizes, "bucket"))


def _verify_candidates(
    candidates: DataFrame, index: ListIndex, threshold: Fraction
) -> DataFrame:
    return (
        shared_counts(candidates.distinct(), index)
        .selectExpr(*PAIR_COLUMNS, "shared", "size_a + size_b - shared AS combined")
        .where(f"shared * {threshold.denominator} >= combined * {threshold.numerator}")
        .withColumn("similarity", expr("shared / combined"))
    )


def _prefix_candidates(
    index: ListIndex, owners: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return a superset of the similar pairs among ``owners`` using prefix filtering (Xiao et al., 2008).

    With each list sorted by ascending id frequency, two similar lists must share an id early enough
    for the remaining ids to reach the required overlap. Frequent ids sort last, so they generate no
    candidates, but they still count when a pair is verified.
    """
    p, q = threshold.numerator, threshold.denominator
    entries = materialize(index.hubs.lookup(index.links, owners, "user_id"))
    frequencies = entries.groupBy("friend_id").agg(count("*").alias("listers"))
    by_frequency = OrderedGroups.of(
        lookup(entries, frequencies, "friend_id"), "user_id", ["listers", "friend_id"]
    )
    prefixes = materialize(
        by_frequency.numbered("position")
        .rows.selectExpr(
            "user_id",
            "friend_id",
            "size",
            "size - position + 1 AS room",
            f"listers DIV {index.piece_ids} + 1 AS pieces",
        )
        .where(f"room * {q} >= size * {p}")
    )
    smaller = prefixes.where(f"room * {p + q} >= size * {2 * p}").selectExpr(
        "friend_id",
        "explode(sequence(0, pieces - 1)) AS piece",
        "user_id",
        "size",
        "room",
    )
    larger = prefixes.selectExpr(
        "friend_id",
        "pmod(xxhash64(user_id), pieces) AS piece",
        "user_id AS other_id",
        "size AS other_size",
        "room AS other_room",
    )
    return (
        smaller.join(larger, ["friend_id", "piece"])
        .where("size < other_size OR (size = other_size AND user_id < other_id)")
        .where(f"least(room, other_room) * {p + q} >= (size + other_size) * {p}")
        .selectExpr(
            "least(user_id, other_id) AS user_a",
            "greatest(user_id, other_id) AS user_b",
        )
    )
