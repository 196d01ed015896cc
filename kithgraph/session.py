"""SparkSession builders with the recommended configuration for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the legacy INT96 encoding, this one has column statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Iterative jobs build many plans, so cache their generated code and skip call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. Master, memory and partition settings come from spark-submit."""
    options = {**RECOMMENDED_CONF, **(overrides or {})}
    return SparkSession.builder.appName("kithgraph").config(map=options).getOrCreate()


def local_session(
    cores: int, memory: str = "8g", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core."""
    return get_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(cores),
            **(overrides or {}),
        }
    )
