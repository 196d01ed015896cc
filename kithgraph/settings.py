"""Session-level tuning settings. They affect execution plans, never results."""

import math

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.kithgraph.hotKeyRows"
PIECE_IDS = "spark.kithgraph.pieceIds"
HUB_FRIENDS = "spark.kithgraph.hubFriends"
BUCKET_BYTES = "spark.kithgraph.bucketBytes"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "100000"))


def piece_ids(spark: SparkSession) -> int:
    """Return the length above which a friend list is split into chunks instead of held in one array."""
    return int(spark.conf.get(PIECE_IDS, "512"))


def hub_friends(spark: SparkSession) -> int:
    """Return the degree above which friend-of-friend searches handle a user by counting instead of traversal."""
    return int(spark.conf.get(HUB_FRIENDS, "64"))


def bucket_bytes(spark: SparkSession) -> int:
    """Return the target size of a merge table's hash buckets. A key lookup reads only the matching bucket."""
    return int(spark.conf.get(BUCKET_BYTES, str(64 << 20)))


def partitions_for(
    spark: SparkSession, num_rows: int, min_rows_per_partition: int
) -> int:
    """Return the session's shuffle partition count, reduced for small inputs that Spark cannot coalesce itself."""
    return max(
        1,
        min(
            int(spark.conf.get(SHUFFLE_PARTITIONS)),
            math.ceil(num_rows / min_rows_per_partition),
        ),
    )
