"""Jobs that analyse usage over time: sessionization, point-in-time scoring and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricrank.evaluation import replay
from metricrank.operators import sessions
from metricrank.plans.common import LATEST_UPDATES_SQL, VALID_UPDATES_SQL, distance_sql
from metricrank.runtime import run_folder
from metricrank.sources.reach import ReachSummaries
from metricrank.sources.tables import read_factors, read_table

_EVENTS_SQL = """uses AS (
    SELECT user_id, item_id, used_at, make_timestamp(epoch_us(used_at))::DATE AS day FROM usage_log
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND used_at IS NOT NULL)"""

_SESSIONS_SQL = f"""{_EVENTS_SQL},
paced AS (
    SELECT *, lag(item_id) OVER own AS item_before,
           coalesce(epoch_us(used_at) - lag(epoch_us(used_at)) OVER own > 1.8e9, true) AS starts
    FROM uses WINDOW own AS (PARTITION BY user_id ORDER BY used_at, item_id)),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY used_at) AS session_no
    FROM paced)"""


def usage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize user events at gaps over 30 minutes, summarising each session's span and items."""
    return sessions.sessionize(read_table(spark, data_dir, "usage_log"))


USAGE_SESSIONS_SQL = f"""WITH {_SESSIONS_SQL}
SELECT user_id, session_no, min(used_at) AS started_at, max(used_at) AS ended_at,
       first(item_id ORDER BY used_at, item_id) AS first_item_id,
       last(item_id ORDER BY used_at, item_id) AS last_item_id,
       count(*) AS n_rows, count(DISTINCT item_id) AS n_items
FROM numbered GROUP BY user_id, session_no"""


def pair_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sessions per user-item pair, alongside the row count used in training."""
    return sessions.count_sessions_per_pair(read_table(spark, data_dir, "usage_log"))


PAIR_SESSIONS_SQL = f"""WITH {_SESSIONS_SQL}
SELECT user_id, item_id, count(*) AS n_rows, count(DISTINCT session_no) AS n_sessions
FROM numbered GROUP BY ALL"""


def next_item_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item-to-item transitions within sessions and add the distance between their vectors."""
    transitions_df = sessions.item_transitions(read_table(spark, data_dir, "usage_log"))
    return sessions.with_item_distance(transitions_df, read_factors(spark, data_dir))


NEXT_ITEM_TRANSITIONS_SQL = f"""WITH {_SESSIONS_SQL},
counted AS (
    SELECT item_before, item_id AS next_item_id, count(*) AS n_transitions,
           count(DISTINCT user_id) AS n_users
    FROM paced WHERE NOT starts AND item_before != item_id GROUP BY ALL)
SELECT item_before AS item_id, next_item_id, n_transitions, n_users,
       n_transitions / sum(n_transitions) OVER (PARTITION BY item_before) AS share,
       {distance_sql("a.features", "b.features")} AS distance
FROM counted LEFT JOIN item_factors a ON a.item_id = item_before
LEFT JOIN item_factors b ON b.item_id = next_item_id"""


_REPLAYED_SQL = f"""{_EVENTS_SQL},
versions AS (
    {VALID_UPDATES_SQL}
    QUALIFY row_number() OVER (PARTITION BY user_id, saved_at ORDER BY update_id DESC) = 1),
replayed AS (
    SELECT uses.user_id, uses.item_id, used_at, day, update_id, saved_at,
           CASE WHEN update_id IS NOT NULL THEN 'update' WHEN u.user_id IS NOT NULL THEN 'stored'
                ELSE 'none' END AS origin,
           {distance_sql("coalesce(v.features, u.features)", "i.features")} AS distance
    FROM uses ASOF LEFT JOIN versions v ON v.user_id = uses.user_id AND used_at >= saved_at
    LEFT JOIN user_factors u ON u.user_id = uses.user_id
    LEFT JOIN item_factors i ON i.item_id = uses.item_id)"""


def replay_usage_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each usage event with the user vector as of its event time."""
    usage_df, updates_df = (
        read_table(spark, data_dir, name) for name in ("usage_log", "factor_updates")
    )
    return replay.replay_as_of(
        usage_df, read_factors(spark, data_dir), updates_df
    ).drop("saved_at")


REPLAY_USAGE_AS_OF_SQL = f"""WITH {_REPLAYED_SQL}
SELECT user_id, item_id, used_at, update_id, origin, distance FROM replayed"""


def hindsight_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily look-ahead bias from scoring past events with the latest user vectors."""
    usage_df, updates_df = (
        read_table(spark, data_dir, name) for name in ("usage_log", "factor_updates")
    )
    return replay.compute_hindsight_gap(
        usage_df, read_factors(spark, data_dir), updates_df
    )


HINDSIGHT_GAP_SQL = f"""WITH {_REPLAYED_SQL}, {LATEST_UPDATES_SQL}
SELECT day AS use_date, count(*) AS n_rows, count(r.update_id) AS n_updated,
       avg((epoch_us(used_at) - epoch_us(r.saved_at)) / 3.6e9) AS mean_age_hours,
       avg(distance) AS distance_then,
       avg({distance_sql("coalesce(l.features, u.features)", "i.features")}) AS distance_now
FROM replayed r JOIN item_factors i USING (item_id)
LEFT JOIN latest l USING (user_id) LEFT JOIN user_factors u USING (user_id)
WHERE distance IS NOT NULL GROUP BY day"""


def _build_reach_summaries(spark: SparkSession, data_dir: str) -> ReachSummaries:
    summaries = ReachSummaries(spark, run_folder(spark, "reach"))
    summaries.merge("usage_log", read_table(spark, data_dir, "usage_log"))
    return summaries


def reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per item and day, then roll up daily, weekly and overall reach estimates."""
    return _build_reach_summaries(spark, data_dir).rollup()


EXACT_REACH_ROLLUP_SQL = f"""WITH {_EVENTS_SQL},
periods AS (
    SELECT 'day' AS grain, day AS period_start, item_id, user_id FROM uses
    UNION ALL SELECT 'week', date_trunc('week', day)::DATE, item_id, user_id FROM uses
    UNION ALL SELECT 'all', NULL, item_id, user_id FROM uses)
SELECT grain, period_start, item_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM periods GROUP BY grain, period_start, ROLLUP (item_id)"""


def trailing_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trailing seven-day distinct users per item and active day from daily sketches."""
    return _build_reach_summaries(spark, data_dir).trailing(n_days=7)


EXACT_TRAILING_REACH_SQL = f"""WITH {_EVENTS_SQL}
SELECT d.day, d.item_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM (SELECT DISTINCT day, item_id FROM uses) d
JOIN uses u ON u.item_id = d.item_id AND u.day BETWEEN d.day - 6 AND d.day GROUP BY ALL"""
