"""Materialize intermediate tables in the cluster's shared directory.

Reused results and the state of iterative jobs are written as Parquet under
``spark.checkpoint.dir``. This truncates their lineage, lets them survive executor loss, and gives the
optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from kithgraph.folders import TemporaryFolder

# Scratch tables hold mostly IDs, which gain nothing from dictionary encoding, and only their writer reads them.
_SCRATCH_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


class _StoredTable(NamedTuple):
    folder: TemporaryFolder
    name: str
    rows: int


_scratch_folders: dict[SparkContext, TemporaryFolder] = {}
_stored_tables: WeakKeyDictionary[DataFrame, _StoredTable] = WeakKeyDictionary()
_scope: ContextVar[list[_StoredTable] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="kithgraph-"))
    return context.getCheckpointDir()


def new_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for output with no explicit destination."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def _scratch_folder(spark: SparkSession) -> TemporaryFolder:
    context = spark.sparkContext
    if context not in _scratch_folders:
        _scratch_folders[context] = TemporaryFolder(spark, new_path(spark, "scratch"))
    return _scratch_folders[context]


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory. The path is deleted when Spark shuts down."""
    return f"{_scratch_folder(spark).path}/{uuid.uuid4().hex}"


def measure(
    rows: DataFrame, session: SparkSession | None = None, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate SQL aggregates over them in the same pass.

    Returns the materialized DataFrame, read in ``session`` if one is given, and the aggregate values by name.
    """
    spark = session or rows.sparkSession
    folder = _scratch_folder(spark)
    name = uuid.uuid4().hex
    metric_exprs = {"stored_rows": "count(1)", **aggregates}
    observation = Observation()
    observed = rows.observe(
        observation, *(expr(f"{sql} AS {key}") for key, sql in metric_exprs.items())
    )
    observed.write.options(**_SCRATCH_OPTIONS).parquet(f"{folder.path}/{name}")
    metrics = dict(observation.get)

    table = spark.read.schema(rows.schema).parquet(f"{folder.path}/{name}")
    _stored_tables[table] = _StoredTable(folder, name, metrics.pop("stored_rows"))
    if (scope := _scope.get()) is not None:
        scope.append(_stored_tables[table])
    return table, metrics


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return it. No-op if already materialized."""
    return rows if is_stored(rows) else measure(rows, session)[0]


def is_stored(rows: DataFrame) -> bool:
    return rows in _stored_tables


def row_count(rows: DataFrame) -> int:
    """Return the row count, without running a Spark job if the table is materialized."""
    return _stored_tables[rows].rows if is_stored(rows) else rows.count()


def release(*tables: DataFrame) -> None:
    """Delete materialized tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if stored_table := _stored_tables.pop(table, None):
            stored_table.folder.remove(stored_table.name)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all tables materialized inside the block on exit, such as after a job's final write."""
    scoped_tables: list[_StoredTable] = []
    token = _scope.set(scoped_tables)
    try:
        yield
    finally:
        _scope.reset(token)
        for table in scoped_tables:
            table.folder.remove(table.name)


def frees_scratch(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to delete the tables it materializes, except those its result reads."""

    @wraps(query)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_scope = _scope.get()
        with scratch_scope():
            scoped_tables = _scope.get()
            result = query(*args, **kwargs)
            referenced_names = (
                {file.split("/")[-2] for file in result.inputFiles()}
                if scoped_tables
                else set()
            )
            if outer_scope is not None:
                outer_scope += [
                    table for table in scoped_tables if table.name in referenced_names
                ]
            scoped_tables[:] = [
                table for table in scoped_tables if table.name not in referenced_names
            ]
        return result

    return wrapper
