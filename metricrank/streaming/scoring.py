"""Score a stream of ranking requests ``(request_id, user_id, item_id)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from metricrank.factors import Factors
from metricrank.operators.embeddings import pair_distances
from metricrank.operators.interactions import select_interactions
from metricrank.streaming.jobs import StreamingMergeJob


class NearestItemJob(StreamingMergeJob):
    """Upserts the nearest item for each request and user as new rows arrive.

    Rows whose user or item has no embedding are ignored. Ties are broken by the lowest item id.
    """

    schema = "request_id BIGINT, user_id BIGINT, item_id BIGINT, distance DOUBLE, n_rows BIGINT"
    keys = ("request_id", "user_id")

    def __init__(self, spark: SparkSession, folder: str, factors: Factors):
        super().__init__(spark, folder)
        self._factors = factors

    def _summarise(self, batch_df: DataFrame) -> DataFrame:
        requests = select_interactions(batch_df, "request_id", "1L AS n_rows")
        return self._combine(
            pair_distances(requests, self._factors).filter("distance IS NOT NULL")
        )

    def _combine(self, summaries: DataFrame) -> DataFrame:
        return (
            summaries.groupBy("request_id", "user_id")
            .agg(
                expr("min(struct(distance, item_id)) AS best"),
                expr("sum(n_rows) AS n_rows"),
            )
            .select("request_id", "user_id", "best.item_id", "best.distance", "n_rows")
        )
