"""Base classes and helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from metricrank.sources.merged import MergedTable


class StreamJob(ABC):
    """Writes a stream to storage. Resumes from its checkpoint when restarted on the same folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query. The default trigger processes all available data and then stops."""
        return (
            self._writer(stream)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter: ...


def is_batch_merged(table: MergedTable, batch_id: int) -> bool:
    """Return whether this micro-batch is already merged, as Spark may replay it after a restart."""
    return table.progress().get("batch_id", -1) >= batch_id


class StreamingMergeJob(StreamJob):
    """Aggregates each micro-batch to one row per key and merges the result into a table.

    Keys never expire, so their state is kept in the table rather than the executors' state store.
    Each micro-batch is processed with the batch operators, which handle hot keys.
    """

    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = MergedTable(
            spark, f"{folder}/table", self.schema, self.keys, self._combine
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch idempotently, skipping it if it was already merged."""
        if not is_batch_merged(self._table, batch_id):
            self._table.merge(self._summarise(batch_df), batch_id=batch_id)

    def result(self) -> DataFrame:
        return self._table.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process)

    @abstractmethod
    def _summarise(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a micro-batch to one row per key, conforming to ``schema``."""

    @abstractmethod
    def _combine(self, summaries: DataFrame) -> DataFrame:
        """Combine the partial aggregates of several micro-batches into one row per key."""
