"""Jobs that evaluate the ranking quality of the stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricrank.evaluation import distances, metrics, ranks
from metricrank.operators.splits import holdout_entries
from metricrank.operators.updates import get_latest_valid_updates
from metricrank.plans.common import (
    HOLDOUT_SQL,
    LATEST_UPDATES_SQL,
    LOG_SQL,
    SEED,
    SETTINGS,
    STORED_SETS_SQL,
    read_train_and_holdout,
    distance_sql,
    read_train_interactions,
    unpack_checkpoint,
)
from metricrank.runtime import run_folder
from metricrank.sources.tables import STORED_RANK, read_factors, read_table
from metricrank.sources.text_checkpoint import EVAL_SETS_FOLDER, read_eval_sets

K_VALUES = (1, 5, 10, 20, 50, 100)
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_entries(*read_train_and_holdout(spark, data_dir))


def _compute_heldout_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = _entries(spark, data_dir)
    factors = read_factors(spark, data_dir)
    return ranks.heldout_ranks(entries, factors, rivalry=ranks.COUNTS_ONLY)


def _ranks_sql(
    prefix: str, users_table: str, distance_expr: str, items_table: str = "item_factors"
) -> str:
    """Build the ``<prefix>_ranks`` and ``<prefix>_scores`` CTEs for the given users and distance."""
    return f"""{prefix}_distances AS (
    SELECT user_id, item_id, {distance_expr} AS distance
    FROM {users_table} u, {items_table} i WHERE user_id IN (SELECT user_id FROM held)),
{prefix}_ranks AS (
    SELECT h.user_id, h.item_id, n_rows, h.distance, count(r.item_id) AS item_rank
    FROM (FROM held JOIN {prefix}_distances USING (user_id, item_id)) h
    LEFT JOIN (FROM {prefix}_distances ANTI JOIN log USING (user_id, item_id)
               ANTI JOIN holdout USING (user_id, item_id)) r
      ON r.user_id = h.user_id AND r.distance <= h.distance
    GROUP BY ALL),
{prefix}_scores AS (
    SELECT user_id, sum(n_rows)::BIGINT AS n_rows,
           sum(n_rows / log2(item_rank + 2)) / sum(n_rows) AS score
    FROM {prefix}_ranks GROUP BY user_id)"""


_DISTANCE_SQL = distance_sql("u.features", "i.features")

_RANKED_SQL = f"""{LOG_SQL}, {HOLDOUT_SQL},
held AS (
    SELECT user_id, item_id, count(*) AS n_rows FROM holdout ANTI JOIN log USING (user_id, item_id)
    WHERE user_id IN (SELECT user_id FROM log) GROUP BY ALL),
{_ranks_sql("model", "user_factors", _DISTANCE_SQL)}"""


def heldout_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact rank of each held-out item among items its user has not interacted with."""
    return _compute_heldout_ranks(spark, data_dir).drop("nearest_rival")


HELDOUT_RANKS_SQL = f"WITH {_RANKED_SQL} SELECT * FROM model_ranks"


def sampled_heldout_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each held-out rank from 200 sampled items, for when exact ranks are too expensive."""
    entries = _entries(spark, data_dir)
    factors = read_factors(spark, data_dir)
    return ranks.sampled_heldout_ranks(entries, factors, seed=SEED)


def user_rank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's ranking score, to show how model quality varies across users."""
    return metrics.user_rank_scores(_compute_heldout_ranks(spark, data_dir))


USER_RANK_SCORES_SQL = f"WITH {_RANKED_SQL} SELECT * FROM model_scores"


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall model score from the catalogue ranks of each user's held-out items."""
    return metrics.evaluate(_entries(spark, data_dir), read_factors(spark, data_dir))


EVALUATE_MODEL_SQL = f"""WITH {_RANKED_SQL}
SELECT count(*) AS n_users, coalesce(sum(n_rows), 0)::BIGINT AS n_rows, avg(score) AS score
FROM model_scores"""


def recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall@k and hit rate on held-out items, for cutoffs between 1 and 100."""
    return metrics.recall_at_k(_compute_heldout_ranks(spark, data_dir), K_VALUES)


RECALL_AT_K_SQL = f"""WITH {_RANKED_SQL},
lengths AS (SELECT unnest({list(K_VALUES)}) AS k),
shares AS (
    SELECT k, user_id, sum(n_rows * (item_rank < k)::INT) / sum(n_rows) AS share
    FROM model_ranks, lengths GROUP BY ALL)
SELECT k, count(user_id) AS n_users, avg((share > 0)::INT) AS hit_rate, avg(share) AS recall
FROM lengths LEFT JOIN shares USING (k) GROUP BY k"""


def score_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down ranking quality by user activity and item popularity, to find weak segments."""
    return metrics.score_by_activity(
        _compute_heldout_ranks(spark, data_dir),
        read_train_interactions(spark, data_dir),
    )


SCORE_BY_ACTIVITY_SQL = f"""WITH {_RANKED_SQL}
SELECT coalesce(u.band, 0) AS user_band, coalesce(i.band, 0) AS item_band,
       sum(n_rows)::BIGINT AS n_rows, count(DISTINCT user_id) AS n_users,
       sum(n_rows * item_rank) / sum(n_rows) AS mean_rank,
       sum(n_rows / log2(item_rank + 2)) / sum(n_rows) AS mean_gain
FROM model_ranks
LEFT JOIN (SELECT user_id, (10 ** floor(log10(count(*) + 0.5)))::BIGINT AS band
           FROM log GROUP BY user_id) u USING (user_id)
LEFT JOIN (SELECT item_id, (10 ** floor(log10(count(*) + 0.5)))::BIGINT AS band
           FROM log GROUP BY item_id) i USING (item_id)
GROUP BY ALL"""


def popularity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's score with a popularity baseline, which it should outperform."""
    return metrics.popularity_baseline(
        *read_train_and_holdout(spark, data_dir), read_factors(spark, data_dir)
    )


POPULARITY_BASELINE_SQL = f"""WITH {_RANKED_SQL},
counted_items AS (
    SELECT item_id, count(user_id) AS n_uses FROM item_factors LEFT JOIN log USING (item_id)
    GROUP BY item_id),
{_ranks_sql("popularity", "user_factors", "-n_uses", "counted_items")}
SELECT count(*) AS n_users, avg(m.score) AS model_score, avg(p.score) AS popularity_score
FROM model_scores m JOIN popularity_scores p USING (user_id)"""


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user with both their stored vector and their latest update, before upserting it."""
    latest_updates = get_latest_valid_updates(
        read_table(spark, data_dir, "factor_updates"), STORED_RANK
    )
    entries = _entries(spark, data_dir)
    factors = read_factors(spark, data_dir)
    return metrics.compare_models(entries, factors, latest_updates)


COMPARE_MODELS_SQL = f"""WITH {_RANKED_SQL}, {LATEST_UPDATES_SQL},
{_ranks_sql("update", "latest", _DISTANCE_SQL)}
SELECT user_id, m.score AS old_score, n.score AS new_score,
       {distance_sql("u.features", "l.features")} AS moved
FROM model_scores m JOIN update_scores n USING (user_id)
JOIN user_factors u USING (user_id) JOIN latest l USING (user_id)"""


def evaluate_stored_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the model on the evaluation sets in an earlier run's text checkpoint."""
    checkpoint_dir = unpack_checkpoint(
        spark, data_dir, run_folder(spark, "score-sets"), EVAL_SETS_FOLDER
    )
    return metrics.evaluate_sets(
        read_eval_sets(spark, checkpoint_dir), read_factors(spark, data_dir)
    )


EVALUATE_STORED_SETS_SQL = f"""WITH {STORED_SETS_SQL},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS set_no FROM sets),
distances AS (
    SELECT set_no, item_id, {_DISTANCE_SQL} AS distance
    FROM numbered JOIN user_factors u USING (user_id), item_factors i),
rivals AS (
    FROM distances ANTI JOIN (SELECT set_no, unnest(seen || held_out) AS item_id FROM numbered)
    USING (set_no, item_id)),
entries AS (
    SELECT set_no, unnest(held_out) AS item_id, generate_subscripts(held_out, 1) AS entry_no
    FROM numbered),
ranked AS (
    SELECT e.set_no, entry_no, count(r.item_id) AS item_rank
    FROM (FROM entries JOIN distances USING (set_no, item_id)) e
    LEFT JOIN rivals r ON r.set_no = e.set_no AND r.distance <= e.distance
    GROUP BY ALL)
SELECT (SELECT count(*) FROM sets) AS n_sets, count(*) AS n_scored, avg(score) AS score
FROM (SELECT avg(1 / log2(item_rank + 2)) AS score FROM ranked GROUP BY set_no)"""


def train_rank_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's training loss using exact ranks over the full catalogue."""
    return metrics.train_rank_loss(
        read_train_interactions(spark, data_dir), read_factors(spark, data_dir)
    )


TRAIN_RANK_LOSS_SQL = f"""WITH {LOG_SQL},
distances AS (
    SELECT user_id, item_id, {_DISTANCE_SQL} AS distance FROM user_factors u, item_factors i),
used AS (
    SELECT user_id, item_id, distance, count(*) AS n_rows
    FROM log JOIN distances USING (user_id, item_id) GROUP BY ALL),
losses AS (
    SELECT n_rows, coalesce(max(t.distance - r.distance), 0) * log2(count(r.item_id) + 2) AS loss
    FROM used t
    LEFT JOIN (FROM distances ANTI JOIN log USING (user_id, item_id)) r
      ON r.user_id = t.user_id AND r.distance <= t.distance
    GROUP BY t.user_id, t.item_id, n_rows)
SELECT coalesce(sum(n_rows), 0)::BIGINT AS n_rows, sum(n_rows * loss) / sum(n_rows) AS loss
FROM losses"""


def exact_rank_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each training pair's impostors exactly, with the probability that a step samples one."""
    interactions = read_train_interactions(spark, data_dir)
    factors = read_factors(spark, data_dir)
    return metrics.exact_rank_weights(interactions, factors, SETTINGS)


EXACT_RANK_WEIGHTS_SQL = f"""WITH {LOG_SQL},
distances AS (
    SELECT user_id, item_id, {_DISTANCE_SQL} AS distance FROM user_factors u, item_factors i),
used AS (
    SELECT user_id, item_id, distance, count(*) AS n_rows
    FROM log JOIN distances USING (user_id, item_id) GROUP BY ALL)
SELECT t.user_id, t.item_id, n_rows, count(r.item_id) AS n_impostors,
       CASE WHEN n_impostors > 0 THEN log2(n_impostors + 3) ELSE 0 END AS weight,
       1 - (1 - n_impostors / (SELECT count(*) FROM item_factors)) ** 20 AS step_chance
FROM used t
LEFT JOIN (FROM distances ANTI JOIN log USING (user_id, item_id)) r
  ON r.user_id = t.user_id AND r.distance <= t.distance + 1
GROUP BY t.user_id, t.item_id, n_rows"""


def distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance percentiles for positive and negative items, to help tune the margin."""
    interactions = read_train_interactions(spark, data_dir)
    factors = read_factors(spark, data_dir)
    return distances.distance_quantiles(interactions, factors, PERCENTILES)
