"""Base class for streaming jobs, providing the file source, checkpointing and exactly-once batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from kithgraph.sources.merge_table import MergeTable
from kithgraph.sources.tables import SCHEMAS
from kithgraph.workspace import materialize, row_count, scratch_scope


class StreamJob(ABC):
    """Process files arriving in ``input_dir``, storing the job's tables and checkpoint under ``root``.

    Spark replays an interrupted micro-batch with the same rows and batch id. Each table tracks its
    committed batches, so a replay updates only the tables that have not yet committed that batch.

    All state is stored in these tables rather than on executors, and no watermark drops late rows.
    """

    max_files_per_batch = 1000

    def __init__(self, spark: SparkSession, input_dir: str, root: str):
        self.spark = spark
        self.inbox = input_dir
        self.root = root

    @abstractmethod
    def updates(self) -> DataFrame:
        """Return the job's input as a stateless streaming DataFrame."""

    @abstractmethod
    def apply(self, updates: DataFrame, batch: str) -> None:
        """Merge one micro-batch of :meth:`updates` into the tables under the name ``batch``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed batch."""

    def start(self, **trigger) -> StreamingQuery:
        """Start the query in the background, passing ``trigger`` to ``DataStreamWriter.trigger``."""

        def process_batch(updates: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                # Materialize the batch into the job's own session, where adaptive query execution is enabled.
                batch_df = materialize(updates, self.spark)
                if row_count(batch_df):
                    self.apply(batch_df, f"micro-{batch_id}")

        writer = self.updates().writeStream.option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return (
            writer.foreachBatch(process_batch)
            .trigger(**(trigger or {"processingTime": "0 seconds"}))
            .start()
        )

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run, then stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _kept(self, name: str, schema: str, *args, **kwargs) -> MergeTable:
        """Return a :class:`MergeTable` stored under the job's root directory."""
        return MergeTable(self.spark, f"{self.root}/{name}", schema, *args, **kwargs)

    def _reader(self) -> DataStreamReader:
        return self.spark.readStream.options(
            recursiveFileLookup=True, maxFilesPerTrigger=self.max_files_per_batch
        )

    def _log(self, table_name: str) -> DataFrame:
        """Stream Parquet files from the input directory using the named change log's schema."""
        return self._reader().schema(SCHEMAS[table_name]).parquet(self.inbox)
