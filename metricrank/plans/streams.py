"""Backfills that replay an archived table through a streaming job.

The table is split into two batches. The job stops after each and restarts from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricrank.operators.interactions import PAIR_KEYS, pair_counts
from metricrank.plans.common import (
    DIMS_SQL,
    EXPLODE_FEATURES,
    LATEST_UPDATES_SQL,
    LOG_SQL,
    PARSED_LINES_SQL,
    SETTINGS,
    distance_sql,
)
from metricrank.runtime import run_folder
from metricrank.sources.tables import STORED_RANK, read_factors, read_table
from metricrank.streaming.ingest import UsageIngest
from metricrank.streaming.monitoring import DailyDriftMonitor, SupportCounts
from metricrank.streaming.online import OnlineTraining
from metricrank.streaming.replay import (
    split_by_hash,
    split_by_time,
    replay,
    replay_lines,
)
from metricrank.streaming.scoring import NearestItemJob
from metricrank.streaming.screening import UsageDeduplicator
from metricrank.streaming.updates import LatestVectors


def stream_ingest_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw usage files exactly once and count the stored rows per user-item pair."""
    run_dir = run_folder(spark, "stream-ingest")
    batches = split_by_hash(read_table(spark, data_dir, "usage_lines"), "file_name")
    job = replay_lines(batches, f"{run_dir}/landing", UsageIngest(spark, run_dir))
    return pair_counts(job.result())


STREAM_INGEST_USAGE_SQL = f"""WITH {PARSED_LINES_SQL}
SELECT user_id, item_id, count(*) AS n_rows FROM parsed
WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL"""


def stream_screen_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated usage log along with its quarantined late and incomplete rows."""
    run_dir = run_folder(spark, "stream-screen")
    batches = split_by_time(read_table(spark, data_dir, "usage_log"), "arrived_at")
    return replay(
        batches, f"{run_dir}/landing", UsageDeduplicator(spark, run_dir)
    ).outcomes()


STREAM_SCREEN_USAGE_SQL = """
SELECT user_id, item_id, used_at, arrived_at,
       CASE WHEN user_id IS NULL OR item_id IS NULL OR used_at IS NULL THEN 'incomplete'
            WHEN epoch_us(arrived_at) - epoch_us(used_at) > 86400000000 THEN 'late'
            ELSE 'kept' END AS outcome
FROM usage_log
QUALIFY outcome != 'kept'
     OR row_number() OVER (PARTITION BY user_id, item_id, used_at ORDER BY arrived_at) = 1"""


def stream_support_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running row counts per user and per item, with the time each count reached ten."""
    run_dir = run_folder(spark, "stream-support")
    usage_df = read_table(spark, data_dir, "usage_log").select(*PAIR_KEYS, "arrived_at")
    batches = split_by_hash(usage_df, "arrived_at")
    return replay(batches, f"{run_dir}/landing", SupportCounts(spark, run_dir)).result()


STREAM_SUPPORT_COUNTS_SQL = f"""WITH {LOG_SQL}
SELECT side, id, count(*) AS n_rows, list(arrived_at ORDER BY arrived_at)[10] AS qualified_at
FROM (SELECT 'user' AS side, user_id AS id, arrived_at FROM log
      UNION ALL SELECT 'item', item_id, arrived_at FROM log)
GROUP BY ALL"""


def stream_daily_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean user-item distance under the stored model to detect model drift."""
    run_dir = run_folder(spark, "stream-daily-fit")
    batches = split_by_hash(read_table(spark, data_dir, "usage_log"), "arrived_at")
    job = DailyDriftMonitor(spark, run_dir, read_factors(spark, data_dir))
    return replay(batches, f"{run_dir}/landing", job).result()


STREAM_DAILY_FIT_SQL = f"""WITH {LOG_SQL}
SELECT use_date, count(*) FILTER (NOT is_late) AS n_rows, count(*) FILTER (is_late) AS n_late,
       count(distance) FILTER (NOT is_late) AS n_scored,
       avg(distance) FILTER (NOT is_late) AS mean_distance
FROM (SELECT make_timestamp(epoch_us(used_at))::DATE AS use_date,
             epoch_us(arrived_at) - epoch_us(used_at) > 86400000000 AS is_late,
             {distance_sql("u.features", "i.features")} AS distance
      FROM log LEFT JOIN user_factors u USING (user_id) LEFT JOIN item_factors i USING (item_id)
      WHERE used_at IS NOT NULL)
GROUP BY use_date"""


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest item for each ranking request, updated as more candidates arrive."""
    run_dir = run_folder(spark, "stream-requests")
    batches = split_by_hash(
        read_table(spark, data_dir, "score_requests"), "requested_at"
    )
    job = NearestItemJob(spark, run_dir, read_factors(spark, data_dir))
    return replay(batches, f"{run_dir}/landing", job).result()


STREAM_SCORE_REQUESTS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY request_id, user_id) AS n_rows
FROM (SELECT request_id, user_id, item_id, {distance_sql("u.features", "i.features")} AS distance
      FROM score_requests JOIN user_factors u USING (user_id) JOIN item_factors i USING (item_id))
QUALIFY row_number() OVER (PARTITION BY request_id, user_id ORDER BY distance, item_id) = 1"""


def stream_factor_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest valid vector, handling out-of-order and duplicate updates."""
    run_dir = run_folder(spark, "stream-updates")
    batches = split_by_hash(read_table(spark, data_dir, "factor_updates"), "update_id")
    job = replay(
        batches, f"{run_dir}/landing", LatestVectors(spark, run_dir, STORED_RANK)
    )
    exploded_df = job.result().selectExpr("*", EXPLODE_FEATURES)
    return exploded_df.select(
        "user_id", "dim", "update_id", "saved_at", "grad_sq_sum", "value"
    )


STREAM_FACTOR_UPDATES_SQL = f"""WITH {LATEST_UPDATES_SQL}
SELECT user_id, dim, update_id, saved_at, grad_sq_sum, features[dim + 1] AS value
FROM latest, {DIMS_SQL}"""


def stream_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train incrementally on each day's usage in arrival order, adding new users and items."""
    run_dir = run_folder(spark, "stream-training")
    usage_df = read_table(spark, data_dir, "usage_log").select(*PAIR_KEYS, "arrived_at")
    batches = split_by_time(usage_df, "arrived_at")
    job = replay(
        batches, f"{run_dir}/landing", OnlineTraining(spark, run_dir, SETTINGS)
    )
    job.flush()
    return job.result().selectExpr("side", "id", EXPLODE_FEATURES, "n_rows")
