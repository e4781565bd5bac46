"""Streaming ingestion of raw usage files from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from metricrank.sources.usage_text import (
    select_invalid_lines,
    select_valid_rows,
    parse_usage_lines,
    compact_parsed_lines,
    with_file_name,
)
from metricrank.streaming.jobs import StreamJob

_SCHEMA = (
    "user_id BIGINT, item_id BIGINT, file_name STRING, line STRING, verdict STRING"
)


def read_landing_stream(
    spark: SparkSession, landing_dir: str, **options: str
) -> DataFrame:
    """Stream ``(file_name, line)`` from the text files that arrive in ``landing_dir``."""
    return with_file_name(spark.readStream.options(**options).text(landing_dir))


class UsageIngest(StreamJob):
    """Appends valid lines to an interaction table and quarantines invalid ones, exactly once.

    Both outputs are partitions of one file sink, so input is read once and they share a commit.
    """

    def result(self) -> DataFrame:
        """Return ``(user_id, item_id)`` for each valid line."""
        return select_valid_rows(self._stored())

    def quarantine(self) -> DataFrame:
        """Return ``(file_name, line, verdict)`` for each invalid line."""
        return select_invalid_lines(self._stored())

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(f"{self.folder}/table")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        parsed = compact_parsed_lines(parse_usage_lines(stream))
        writer = parsed.writeStream.format("parquet").partitionBy("verdict")
        return writer.option("path", f"{self.folder}/table")
