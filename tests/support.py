"""Helpers for building inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from kithgraph.plans.definitions import sql_definition
from kithgraph.sources.tables import SCHEMAS

LINK_SCHEMA = "user_id BIGINT, friend_id BIGINT"


@contextmanager
def configured(spark, options):
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in options:
            spark.conf.unset(key)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, with naive UTC timestamps and floats rounded to nine significant digits."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(
            *(
                map(_normalize_value, column.to_pylist())
                for column in arrow_table.columns
            )
        )
    )


def to_multiset(table: DataFrame | pa.Table) -> Counter:
    return Counter(to_tuples(table))


def index_by_first_column(df: DataFrame) -> dict:
    """Index rows by their first column, which must be unique. A single value column is returned as a scalar."""
    rows = to_tuples(df)
    rows_by_key = {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def stored_rows(data_dir: str, table: str) -> list[tuple]:
    return to_tuples(pq.read_table(f"{data_dir}/{table}.parquet"))


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql_definition(query_name)).to_arrow_table()


def write_text_file(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_folder_lines(folder: Path | str) -> list[str]:
    part_files = sorted(Path(folder).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").splitlines()
    ]


def physical_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out
