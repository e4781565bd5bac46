"""Maintain the latest vector for each user from a stream of updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricrank.operators.updates import (
    get_latest_valid_updates,
    get_latest_per_user,
    filter_invalid_updates,
)
from metricrank.sources.merged import MergedTable
from metricrank.sources.tables import SCHEMAS
from metricrank.streaming.jobs import StreamingMergeJob, is_batch_merged


class LatestVectors(StreamingMergeJob):
    """Upserts each user's latest valid update. A late, older update never overwrites it."""

    schema = SCHEMAS["factor_updates"]
    keys = ("user_id",)

    def __init__(self, spark: SparkSession, folder: str, rank: int):
        super().__init__(spark, folder)
        self._rank = rank
        quarantine_schema = f"{self.schema}, verdict STRING"
        self._rejected = MergedTable(
            spark,
            f"{folder}/quarantine",
            quarantine_schema,
            ["update_id"],
            lambda df: df.distinct(),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_merged(self._rejected, batch_id):
            self._rejected.merge(
                filter_invalid_updates(batch_df, self._rank).distinct(),
                batch_id=batch_id,
            )
        super().process(batch_df, batch_id)

    def quarantine(self) -> DataFrame:
        """Return the distinct invalid updates with their ``verdict``."""
        return self._rejected.read()

    def _summarise(self, batch_df: DataFrame) -> DataFrame:
        return get_latest_valid_updates(batch_df, self._rank)

    def _combine(self, summaries: DataFrame) -> DataFrame:
        return get_latest_per_user(summaries)
