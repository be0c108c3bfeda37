"""Shared output folder, checkpoint and trigger handling for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from platetrace.scale.scratch import scratch_scope
from platetrace.sinks.keyed import KeyedTable
from platetrace.sinks.stores import Stores


class StreamJob(ABC):
    """A streaming job whose tables and checkpoints are stored under one folder.

    Restarting with the same folder resumes from the checkpoint without data loss or duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.stores = Stores(spark, folder)
        self.spark = self.stores.spark
        self.folder = self.stores.folder

    @abstractmethod
    def writers(self, passages: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result. Safe to call while the job is running."""

    def start(
        self, passages: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger interval such as ``1 minute``, or else ``availableNow``."""
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/_checkpoints/{name}"
            )
            for name, writer in self.writers(passages).items()
        ]

    def drain(self, passages: DataFrame) -> None:
        """Process all available data, then stop."""
        queries = self.start(passages)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def foreach_batch(
    stream: DataFrame, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call ``handler(df, batch)`` per micro-batch. A retried batch has the same rows and name."""

    def process_batch(df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(df, f"{batch_id:012d}")

    return stream.writeStream.foreachBatch(process_batch)


def upsert_changes(aggregated: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Sync a table with a streaming aggregation by upserting each micro-batch's updated rows."""

    def upsert_batch(df: DataFrame, batch: str) -> None:
        if table.has(batch):
            # Spark commits an aggregation's state only after its output is fully consumed.
            df.write.format("noop").mode("append").save()
        else:
            table.upsert(df, batch)

    return foreach_batch(aggregated, upsert_batch).outputMode("update")
