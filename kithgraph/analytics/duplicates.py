"""Duplicate account detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from kithgraph.operators.intersect import ListIndex, shared_counts
from kithgraph.operators.links import both_directions, links_for_owners
from kithgraph.operators.profiles import ADDRESS_COLUMNS
from kithgraph.operators.skew import lookup
from kithgraph.workspace import materialize


def find_duplicate_profiles(profiles: DataFrame, links: DataFrame) -> DataFrame:
    """Find profiles with the same name, address and birth date as one with a lower id, ``original_id``.

    Case and extra spaces are ignored; profiles missing any of these fields never match. As supporting evidence,
    ``listed`` is the length of the duplicate's friend list and ``shared`` is its overlap with the original's.
    """
    match_keys = [*ADDRESS_COLUMNS, "birth_date"]
    is_complete = " AND ".join(
        ["birth_date IS NOT NULL", *(f"trim({name}) <> ''" for name in ADDRESS_COLUMNS)]
    )
    normalized_cols = (
        f"lower(trim(regexp_replace({name}, '  +', ' '))) AS {name}"
        for name in ADDRESS_COLUMNS
    )
    normalized_profiles = materialize(
        profiles.where(is_complete).selectExpr(
            "user_id", *normalized_cols, "birth_date"
        )
    )
    originals = (
        normalized_profiles.groupBy(*match_keys)
        .agg(F.min("user_id").alias("user_a"), count("*").alias("accounts"))
        .where("accounts > 1")
    )
    duplicate_pairs = materialize(
        lookup(normalized_profiles, originals, match_keys)
        .where("user_id > user_a")
        .selectExpr("user_a", "user_id AS user_b")
    )
    index = ListIndex(
        materialize(links_for_owners(links, both_directions(duplicate_pairs)))
    )
    return shared_counts(duplicate_pairs, index).selectExpr(
        "user_b AS user_id", "user_a AS original_id", "size_b AS listed", "shared"
    )
