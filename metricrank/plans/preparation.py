"""Jobs that filter, split and summarise interactions before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricrank.operators import interactions, splits, support
from metricrank.plans.common import (
    HOLDOUT_SQL,
    LOG_SQL,
    SEED,
    read_train_and_holdout,
    read_train_interactions,
    unpack_usage_files,
)
from metricrank.runtime import run_folder
from metricrank.sources.snapshots import snapshot_eval_sets
from metricrank.training import preparation

SWEEP_THRESHOLDS = (1, 5, 10, 25, 50)

_SUPPORT_COUNTS_SQL = f"""{LOG_SQL}, counted AS (
    SELECT user_id, item_id, count(*) OVER (PARTITION BY user_id) AS user_rows,
           count(*) OVER (PARTITION BY item_id) AS item_rows
    FROM log)"""


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with the minimum support for training (ten interactions), and their counts."""
    return support.active_users(read_train_interactions(spark, data_dir))


ACTIVE_USERS_SQL = f"""WITH {LOG_SQL}
SELECT user_id, count(*) AS n_rows FROM log GROUP BY user_id HAVING count(*) >= 10"""


def popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with the minimum support for training (ten interactions), and their counts."""
    return support.popular_items(read_train_interactions(spark, data_dir))


POPULAR_ITEMS_SQL = f"""WITH {LOG_SQL}
SELECT item_id, count(*) AS n_rows FROM log GROUP BY item_id HAVING count(*) >= 10"""


def filter_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the rows whose user and item each have at least ten interactions."""
    return support.filter_min_support(read_train_interactions(spark, data_dir))


FILTER_MIN_SUPPORT_SQL = f"""WITH {_SUPPORT_COUNTS_SQL}
SELECT user_id, item_id FROM counted WHERE user_rows >= 10 AND item_rows >= 10"""


def support_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users, items and rows that pass the support filter."""
    return support.support_report(read_train_interactions(spark, data_dir))


SUPPORT_REPORT_SQL = f"""WITH {_SUPPORT_COUNTS_SQL}
SELECT count(DISTINCT user_id) FILTER (user_rows >= 10) AS n_users,
       count(DISTINCT item_id) FILTER (item_rows >= 10) AS n_items,
       count(*) AS rows_before,
       count(*) FILTER (user_rows >= 10 AND item_rows >= 10) AS rows_after
FROM counted"""


def support_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data is retained under each of 25 combinations of support thresholds."""
    return support.support_threshold_sweep(
        read_train_interactions(spark, data_dir), SWEEP_THRESHOLDS
    )


SUPPORT_THRESHOLD_SWEEP_SQL = f"""WITH {_SUPPORT_COUNTS_SQL},
levels AS (SELECT unnest({list(SWEEP_THRESHOLDS)}) AS n),
grid AS (SELECT a.n AS min_user, b.n AS min_item FROM levels a, levels b)
SELECT min_user, min_item, count(user_id) AS n_rows,
       count(DISTINCT user_id) AS kept_users, count(DISTINCT item_id) AS kept_items
FROM grid LEFT JOIN counted ON user_rows >= min_user AND item_rows >= min_item
GROUP BY ALL"""


def support_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core: the pairs left after repeating the support filter until convergence."""
    return support.support_core(read_train_interactions(spark, data_dir))


SUPPORT_CORE_SQL = f"""WITH RECURSIVE {LOG_SQL},
passes(pass_no, user_id, item_id, n_rows, is_last) AS (
    SELECT 0, user_id, item_id, count(*), false FROM log GROUP BY user_id, item_id
    UNION ALL
    SELECT pass_no + 1, user_id, item_id, n_rows, all_stay
    FROM (SELECT *, bool_and(stays) OVER () AS all_stay
          FROM (SELECT *, sum(n_rows) OVER (PARTITION BY user_id) >= 10
                          AND sum(n_rows) OVER (PARTITION BY item_id) >= 10 AS stays
                FROM passes WHERE NOT is_last))
    WHERE stays)
SELECT user_id, item_id, n_rows FROM passes WHERE is_last"""


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and approximate distinct users per item, as one user can inflate the row count."""
    return interactions.approx_item_reach(read_train_interactions(spark, data_dir))


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense index to the training items, for negative sampling."""
    catalog, n_items = interactions.item_catalog(
        read_train_interactions(spark, data_dir)
    )
    return catalog.selectExpr("*", f"{n_items}L AS n_items")


ITEM_CATALOG_SQL = f"""WITH {LOG_SQL}
SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS item_idx, count(*) OVER () AS n_items
FROM (SELECT DISTINCT item_id FROM log)"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the interactions 80:20 deterministically, without dropping or duplicating rows."""
    return splits.holdout_split(read_train_interactions(spark, data_dir), SEED)


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's full item history in ascending id order, keeping duplicates."""
    return interactions.user_histories(read_train_interactions(spark, data_dir))


USER_HISTORIES_SQL = f"""WITH {LOG_SQL}
SELECT user_id, list(item_id ORDER BY item_id) AS history, count(*) AS n_rows
FROM log GROUP BY user_id"""


def drop_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop validation rows whose user-item pair appears in the training data, to avoid leakage."""
    train, holdout = read_train_and_holdout(spark, data_dir)
    return splits.drop_seen(holdout, train)


DROP_SEEN_SQL = f"""WITH {LOG_SQL}, {HOLDOUT_SQL}
SELECT user_id, item_id FROM holdout ANTI JOIN log USING (user_id, item_id)"""


def build_eval_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's seen items and unseen held-out items, and return the stored sets."""
    eval_sets = splits.eval_sets(*read_train_and_holdout(spark, data_dir))
    return snapshot_eval_sets(eval_sets, run_folder(spark, "eval-sets"))


BUILD_EVAL_SETS_SQL = f"""WITH {LOG_SQL}, {HOLDOUT_SQL}
SELECT user_id, seen, held_out
FROM (SELECT user_id, list(item_id ORDER BY item_id) AS seen FROM log GROUP BY user_id)
JOIN (SELECT user_id, list(item_id ORDER BY item_id) AS held_out
      FROM holdout ANTI JOIN log USING (user_id, item_id)
      WHERE item_id IN (SELECT item_id FROM log)
      GROUP BY user_id) USING (user_id)"""


def eval_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evaluation sets as one row per user and item, which scales to any history size."""
    return splits.eval_entries(*read_train_and_holdout(spark, data_dir))


EVAL_ENTRIES_SQL = f"""
SELECT user_id, item_id, count(*) FILTER (is_seen) AS n_seen,
       count(*) FILTER (NOT is_seen) AS n_held_out
FROM (WITH sets AS ({BUILD_EVAL_SETS_SQL})
      SELECT user_id, unnest(seen) AS item_id, true AS is_seen FROM sets
      UNION ALL SELECT user_id, unnest(held_out), false FROM sets)
GROUP BY ALL"""


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a split of the raw usage files and summarise how each pair's rows were assigned."""
    output_dir = run_folder(spark, "training-data")
    usage_dir = unpack_usage_files(spark, data_dir, output_dir)
    return preparation.prepare_training_data(
        spark, usage_dir, output_dir, SEED
    ).pair_summary()
