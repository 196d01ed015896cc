"""Reference SQL definitions of the named queries, in DuckDB's dialect.

They express each query as directly as possible, share no logic with the Spark code, and are used to
validate it on data that fits on one machine. They read the input tables as views of the same names.
"""

from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_SHARED_SQL_NAME = "shared_terms"


def defined_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    names = (entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())
    return sorted(name for name in names if name != _SHARED_SQL_NAME)


def sql_definition(name: str) -> str:
    """Build a complete SQL statement from the shared CTEs and the named query's SQL."""
    shared_sql, query_sql = (
        (_SQL_DIR / f"{stem}.sql").read_text(encoding="utf-8")
        for stem in (_SHARED_SQL_NAME, name)
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
