"""Erasure of deleted accounts from the profile table and all friend lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kithgraph import folders
from kithgraph.operators.changes import latest_changes, log_digest
from kithgraph.operators.links import LINK_COLUMNS
from kithgraph.operators.ordering import union_all
from kithgraph.operators.skew import HotKeys, input_split_salt
from kithgraph.sources.results import write_table
from kithgraph.workspace import materialize


def get_erased_users(changes: DataFrame) -> DataFrame:
    """Return materialized ``user_id, deleted_at`` rows for users whose latest change is a delete."""
    deletes = latest_changes(changes).where("kind = 'delete'")
    return materialize(deletes.selectExpr("user_id", "changed_at AS deleted_at"))


def without_users(links: DataFrame, users: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Drop links with either endpoint in ``users``, using the links' ``hot_keys`` to handle skew."""
    filtered = links
    for join_key in LINK_COLUMNS:
        filtered = hot_keys.lookup(
            filtered,
            users.select("user_id").toDF(join_key),
            join_key,
            "left_anti",
            input_split_salt(),
        )
    return filtered.select(*links.columns)


def erase_users(
    changes: DataFrame, profiles: DataFrame, links: DataFrame, output: str
) -> DataFrame:
    """Write a version of ``user_profiles`` and ``friend_links`` under ``output`` without the erased users.

    A user is erased if their latest change is a delete. All other rows, including duplicates and rows
    with nulls, are written unchanged, and the output tables are checked for erased ids. Rerunning the
    job for the same users reuses completed tables and only repeats the check. A different set of
    users produces a new version; see :func:`get_current_version_path`.

    Returns an audit record per erased user: ``deleted_at``, ``had_profile``, and the number of link rows
    in their own list (``own_rows``) and referencing them in other lists (``other_rows``).
    """
    erased_users = get_erased_users(changes)
    ids = erased_users.select("user_id")
    hot_keys = HotKeys.find(links, *LINK_COLUMNS)
    version_path = _resolve_version_path(ids, output)
    remaining_count = _find_user_references(
        ids,
        _write_if_absent(
            profiles.join(ids, "user_id", "left_anti"),
            f"{version_path}/user_profiles.parquet",
        ),
        _write_if_absent(
            without_users(links, ids, hot_keys), f"{version_path}/friend_links.parquet"
        ),
        hot_keys,
    ).count()
    if remaining_count:
        raise RuntimeError(
            f"{remaining_count} erased users are still named in {version_path}"
        )
    folders.write_success_marker(ids.sparkSession, version_path)

    return erased_users.join(
        _find_user_references(ids, profiles, links, hot_keys), "user_id", "left"
    ).fillna({"had_profile": False, "own_rows": 0, "other_rows": 0})


def get_current_version_path(spark: SparkSession, output: str) -> str:
    """Return the latest verified version's path. Older versions contain users erased later and should be expired."""
    version_paths = [f"{output}/{name}" for name in _list_versions(spark, output)]
    verified_paths = [
        path for path in version_paths if folders.has_success_marker(spark, path)
    ]
    if not verified_paths:
        raise FileNotFoundError(f"no finished erasure in {output}")
    return verified_paths[-1]


def _list_versions(spark: SparkSession, output: str) -> list[str]:
    return [
        name for name in folders.names(spark, output) if name.startswith("version-")
    ]


def _resolve_version_path(ids: DataFrame, output: str) -> str:
    """Return the latest version's path if it erases the same ``ids``, otherwise the next version's path."""
    versions = _list_versions(ids.sparkSession, output)
    digest = ids.agg(log_digest("user_id")).first()[0]
    is_rerun = bool(versions) and versions[-1].endswith(f"-{digest}")
    return f"{output}/version-{len(versions) + (not is_rerun):06d}-{digest}"


def _write_if_absent(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    folders.quarantine_incomplete_output(spark, path)
    return (
        spark.read.parquet(path)
        if folders.has_success_marker(spark, path)
        else write_table(df, path)
    )


def _find_user_references(
    ids: DataFrame, profiles: DataFrame, links: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return a profile flag and link reference counts for each of ``ids`` found in either table."""
    link_references = links.selectExpr(
        "stack(2, user_id, 'owner', if(friend_id <=> user_id, NULL, friend_id), 'friend')"
        " AS (user_id, role)"
    )
    references = union_all(
        [link_references, profiles.selectExpr("user_id", "'profile' AS role")]
    )
    return (
        hot_keys.lookup(
            references.dropna(), ids, "user_id", "left_semi", input_split_salt()
        )
        .groupBy("user_id")
        .agg(
            expr("bool_or(role = 'profile') AS had_profile"),
            expr("count_if(role = 'owner') AS own_rows"),
            expr("count_if(role = 'friend') AS other_rows"),
        )
    )
