"""Schemas and readers for the social network tables, stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

PROFILE_TEXT_COLUMNS = [
    "first_name",
    "field_2",
    "street",
    "city",
    "state",
    "field_6",
    "field_7",
    "field_8",
]
_PROFILE_SCHEMA = ", ".join(
    [*(f"{name} STRING" for name in PROFILE_TEXT_COLUMNS), "birth_date DATE"]
)

SCHEMAS = {
    "adjacency_lines": "line_no BIGINT, line STRING",
    "profile_lines": "line_no BIGINT, line STRING",
    "friend_links": "user_id BIGINT, friend_id BIGINT, listed_at TIMESTAMP",
    "user_profiles": f"user_id BIGINT, {_PROFILE_SCHEMA}",
    "friend_events": (
        "event_id BIGINT, user_id BIGINT, friend_id BIGINT, kind STRING, "
        "event_at TIMESTAMP, arrived_at TIMESTAMP"
    ),
    "profile_changes": (
        f"change_id BIGINT, user_id BIGINT, kind STRING, {_PROFILE_SCHEMA}, "
        "changed_at TIMESTAMP, arrived_at TIMESTAMP"
    ),
    "pair_requests": "request_id BIGINT, user_id BIGINT, other_id BIGINT",
    "account_reviews": "user_id BIGINT, is_fake BOOLEAN",
    "known_groups": "group_id BIGINT, kind STRING",
    "group_members": "group_id BIGINT, user_id BIGINT, joined_at TIMESTAMP",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``path`` with the table's declared schema to avoid inferring it from Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_with_schema(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
