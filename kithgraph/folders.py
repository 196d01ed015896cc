"""Hadoop FileSystem helpers for any storage Spark supports: HDFS, object stores or local disk."""

import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def _list_status(spark: SparkSession, path: str):
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []


def names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    return sorted(entry.getPath().getName() for entry in _list_status(spark, path))


def count_entries(spark: SparkSession, path: str) -> int:
    """Count a folder's direct children without fetching their names."""
    return len(_list_status(spark, path))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a folder in bytes."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a path that does not exist yet."""
    require_absent(spark, target)
    fs, destination = _resolve_path(spark, target)
    fs.mkdirs(destination.getParent())
    if not fs.rename(_resolve_path(spark, source)[1], destination):
        raise OSError(f"could not move {source} to {target}")


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file. Fails if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has a ``_SUCCESS`` marker, indicating a completed write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def write_success_marker(spark: SparkSession, path: str) -> None:
    """Write the ``_SUCCESS`` marker if missing, since the output committer may be configured to skip it."""
    if not has_success_marker(spark, path):
        write_note(spark, f"{path}/{SUCCESS_MARKER}")


def quarantine_incomplete_output(spark: SparkSession, path: str) -> None:
    """Rename a partially written folder so its path can be reused, keeping the files for inspection."""
    if exists(spark, path) and not has_success_marker(spark, path):
        move(spark, path, f"{path}-unfinished-{uuid.uuid4().hex}")


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any output path already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output path already exists: {path}")


def require_success_marker(spark: SparkSession, path: str) -> None:
    if not has_success_marker(spark, path):
        raise FileNotFoundError(f"not a completely written folder: {path}")


class TemporaryFolder:
    """A folder created by this process and deleted when Spark shuts down."""

    def __init__(self, spark: SparkSession, path: str):
        require_absent(spark, path)
        self._spark = spark
        self.path = path
        fs, hadoop_path = _resolve_path(spark, path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def remove(self, name: str) -> None:
        """Recursively delete one entry without waiting for shutdown."""
        fs, hadoop_path = _resolve_path(self._spark, f"{self.path}/{name}")
        fs.delete(hadoop_path, True)
