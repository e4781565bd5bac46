"""Running metrics over a stream of usage rows ``(user_id, item_id, used_at, arrived_at)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from metricrank.factors import Factors
from metricrank.functions.dates import MICROS_PER_HOUR, utc_date
from metricrank.operators.embeddings import pair_distances
from metricrank.operators.interactions import (
    explode_by_side,
    count_rows,
    select_interactions,
)
from metricrank.operators.numbering import top_k_per_group
from metricrank.operators.support import MIN_SUPPORT
from metricrank.streaming.jobs import StreamingMergeJob


class SupportCounts(StreamingMergeJob):
    """Counts rows per user and item, and records when each reached the minimum training support.

    State is bounded: only the earliest ``min_support`` arrival times are kept for each id.
    """

    schema = "side STRING, id BIGINT, n_rows BIGINT, earliest ARRAY<TIMESTAMP>"
    keys = ("side", "id")

    def __init__(
        self, spark: SparkSession, folder: str, min_support: int = MIN_SUPPORT
    ):
        super().__init__(spark, folder)
        self._min_support = min_support

    def result(self) -> DataFrame:
        """Return ``(side, id, n_rows, qualified_at)``. The time is null below ``min_support``."""
        qualified_at = f"get(earliest, {self._min_support - 1}) AS qualified_at"
        return super().result().selectExpr("side", "id", "n_rows", qualified_at)

    def _summarise(self, batch_df: DataFrame) -> DataFrame:
        arrivals = explode_by_side(
            select_interactions(batch_df, "arrived_at"), "arrived_at"
        )
        earliest_arrivals = (
            top_k_per_group(arrivals, ["id", "side"], ["arrived_at"], self._min_support)
            .groupBy("id", "side")
            .agg(expr("sort_array(collect_list(arrived_at)) AS earliest"))
        )
        return count_rows(arrivals, "id", "side").join(
            earliest_arrivals, ["id", "side"]
        )

    def _combine(self, summaries: DataFrame) -> DataFrame:
        earliest_expr = f"slice(sort_array(flatten(collect_list(earliest))), 1, {self._min_support})"
        return summaries.groupBy("side", "id").agg(
            expr("sum(n_rows) AS n_rows"), expr(f"{earliest_expr} AS earliest")
        )


class DailyDriftMonitor(StreamingMergeJob):
    """Tracks the daily mean user-item distance under a model. An increase indicates a stale model.

    Lateness depends on ``arrived_at - used_at``, not on stream order, so replays are deterministic.
    """

    schema = (
        "use_date DATE, n_rows BIGINT, n_late BIGINT, n_scored BIGINT, total DOUBLE"
    )
    keys = ("use_date",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        factors: Factors,
        late_after_hours: int = 24,
    ):
        super().__init__(spark, folder)
        self._factors = factors
        self._late_after_micros = late_after_hours * MICROS_PER_HOUR

    def result(self) -> DataFrame:
        """Return ``(use_date, n_rows, n_late, n_scored, mean_distance)``.

        Late rows are counted in ``n_late`` and excluded from the other metrics.
        """
        mean_distance = "try_divide(total, n_scored) AS mean_distance"
        return (
            super()
            .result()
            .selectExpr("use_date", "n_rows", "n_late", "n_scored", mean_distance)
        )

    def _summarise(self, batch_df: DataFrame) -> DataFrame:
        delay_micros = "unix_micros(arrived_at) - unix_micros(used_at)"
        interactions = select_interactions(
            batch_df.filter("used_at IS NOT NULL"),
            f"{utc_date('used_at')} AS use_date",
            f"{delay_micros} > {self._late_after_micros} AS is_late",
        )
        return (
            pair_distances(interactions, self._factors)
            .groupBy("use_date")
            .agg(
                expr("count_if(NOT is_late) AS n_rows"),
                expr("count_if(is_late) AS n_late"),
                expr("count(distance) FILTER (WHERE NOT is_late) AS n_scored"),
                expr("sum(distance) FILTER (WHERE NOT is_late) AS total"),
            )
        )

    def _combine(self, summaries: DataFrame) -> DataFrame:
        metric_cols = ("n_rows", "n_late", "n_scored", "total")
        return summaries.groupBy("use_date").agg(
            *(expr(f"sum({c}) AS {c}") for c in metric_cols)
        )
