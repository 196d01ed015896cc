"""External release of the graph with pseudonymized ids and generalized profiles.

Graph structure alone can re-identify users, so a release is pseudonymous, not anonymous.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    lit,
    sha2,
    sort_array,
    unhex,
)

from kithgraph import folders
from kithgraph.functions.labels import join_fields, format_id_list
from kithgraph.operators.links import LINK_COLUMNS, PAIR_COLUMNS, distinct_links
from kithgraph.operators.ordering import OrderedGroups, numbered
from kithgraph.operators.skew import HotKeys, lookup
from kithgraph.sources.exports import read_links
from kithgraph.sources.results import write_table, write_text
from kithgraph.sources.tables import read_with_schema
from kithgraph.workspace import materialize, row_count, scratch_scope

ADJACENCY, PROFILES = "adjacency", "profiles"

_IDS_PER_LINE = 1000


def write_release(
    spark: SparkSession,
    friend_links: str,
    user_profiles: str,
    secret: str,
    output: str,
    key_output: str,
    min_class: int = 10,
) -> int:
    """Write the pseudonymized graph to a new folder, and the id-to-alias mapping to another.

    Aliases are assigned sequentially from 0, ordered by the SHA-256 of ``secret`` and the id. The release
    contains ``adjacency`` text and ``profiles`` with state and birth decade, both of which are suppressed
    when fewer than ``min_class`` users share the combination. Returns the number of users.
    """
    folders.require_absent(spark, output, key_output)
    if f"{key_output.rstrip('/')}/".startswith(f"{output.rstrip('/')}/"):
        raise ValueError("the table of aliases must lie outside the release")
    profiles = read_with_schema(spark, user_profiles, "user_profiles")
    with scratch_scope():
        links = materialize(
            distinct_links(read_with_schema(spark, friend_links, "friend_links")).toDF(
                *PAIR_COLUMNS
            )
        )
        users = links.selectExpr("stack(2, user_a, user_b) AS user_id").union(
            profiles.select("user_id")
        )
        digest = sha2(concat(lit(secret), col("user_id").cast("string")), 256)
        ranked_users = numbered(
            users.distinct().withColumn("digest", unhex(digest)), "digest", "place"
        )
        aliases = write_table(
            ranked_users.selectExpr("user_id", "place - 1 AS user_alias"), key_output
        )

        aliased_links = HotKeys.find(links, *PAIR_COLUMNS).at_both_ends(links, aliases)
        write_text(
            _format_adjacency_lines(
                aliased_links.select("user_alias_a", "user_alias_b").toDF(*LINK_COLUMNS)
            ),
            f"{output}/{ADJACENCY}",
        )
        user_count = write_table(
            _generalize_profiles(aliases, profiles, min_class), f"{output}/{PROFILES}"
        ).count()
    folders.write_success_marker(spark, output)
    return user_count


def read_release(spark: SparkSession, output: str) -> DataFrame:
    """Read ``user_alias, friend_alias, state, birth_decade``, with one row per link or per user with an empty list."""
    folders.require_success_marker(spark, output)
    links = materialize(
        read_links(spark, f"{output}/{ADJACENCY}").toDF("user_alias", "friend_alias")
    )
    profiles = spark.read.parquet(f"{output}/{PROFILES}")
    unmatched_profiles = profiles.join(
        links.select("user_alias").distinct(), "user_alias", "left_anti"
    )
    return lookup(links, profiles, "user_alias").unionByName(
        unmatched_profiles, allowMissingColumns=True
    )


def _format_adjacency_lines(links: DataFrame) -> DataFrame:
    numbered_links = (
        OrderedGroups.of(links, "user_id", "friend_id").numbered("position").rows
    )
    line = join_fields(
        "\t", col("user_id"), format_id_list(sort_array(collect_list("friend_id")))
    )
    chunks = numbered_links.groupBy(
        "user_id", expr(f"(position - 1) DIV {_IDS_PER_LINE}")
    )
    return chunks.agg(line.alias("line")).select("line")


def _generalize_profiles(
    aliases: DataFrame, profiles: DataFrame, min_class_size: int
) -> DataFrame:
    decade_expr = "year(birth_date) - pmod(year(birth_date), 10)"
    generalized = materialize(
        aliases.join(profiles, "user_id", "left").selectExpr(
            "user_alias", f"struct(state, {decade_expr} AS birth_decade) AS class"
        )
    )
    class_sizes = materialize(generalized.groupBy("class").count())
    masked = lookup(
        generalized, class_sizes, "class", table_rows=row_count(class_sizes)
    ).selectExpr("user_alias", f"if(count >= {min_class_size}, class, NULL) AS class")
    # Sort by alias so the file layout does not leak information about the original ids.
    return masked.select("user_alias", "class.*").orderBy("user_alias")
