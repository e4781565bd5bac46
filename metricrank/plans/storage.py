"""Jobs that read, validate, snapshot and merge files and tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from metricrank.operators.interactions import pair_counts
from metricrank.operators.splits import eval_sets
from metricrank.operators.updates import filter_invalid_updates, build_validation_report
from metricrank.plans.common import (
    DIMS_SQL,
    EXPLODE_FEATURES,
    LATEST_UPDATES_SQL,
    LOG_SQL,
    PARSED_LINES_SQL,
    STORED_SETS_SQL,
    VECTORS_SQL,
    read_train_and_holdout,
    parse_id_sql,
    read_train_interactions,
    unpack_checkpoint,
    unpack_usage_files,
)
from metricrank.plans.preparation import BUILD_EVAL_SETS_SQL
from metricrank.runtime import cut_lineage, run_folder
from metricrank.sources import snapshots, text_checkpoint, usage_text
from metricrank.sources.tables import STORED_RANK, read_factors, read_table
from metricrank.sources.text_checkpoint import (
    TRAINING_ROWS_FOLDER,
    EVAL_SETS_FOLDER,
    SLOT_COLUMNS,
    GRAD_SUMS_FOLDER,
    VECTORS_FOLDER,
)
from metricrank.sources.usage_counts import UsageCounts, split_into_weekly_loads
from metricrank.sources.versions import publish

_log = logging.getLogger(__name__)


def read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse user and item IDs from the raw usage files, quarantining malformed lines."""
    run_dir = run_folder(spark, "read-interactions")
    usage_files = unpack_usage_files(spark, data_dir, run_dir)
    return usage_text.read_interactions(
        spark, usage_files, quarantine=f"{run_dir}/quarantine"
    )


READ_INTERACTIONS_SQL = f"""WITH {PARSED_LINES_SQL}
SELECT user_id, item_id FROM parsed WHERE user_id IS NOT NULL AND item_id IS NOT NULL"""


def validate_usage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw files would fail a strict read and why, as a check before a long run."""
    return usage_text.validate_usage_files(read_table(spark, data_dir, "usage_lines"))


VALIDATE_USAGE_FILES_SQL = f"""WITH {PARSED_LINES_SQL}
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (user_id IS NOT NULL AND item_id IS NOT NULL) AS n_good,
       count(*) FILTER (n_fields < 3) AS n_short,
       count(*) FILTER (n_fields >= 3 AND user_id IS NULL) AS n_bad_user,
       count(*) FILTER (n_fields >= 3 AND user_id IS NOT NULL AND item_id IS NULL) AS n_bad_item,
       min(line_no) FILTER (user_id IS NULL OR item_id IS NULL) AS first_bad_line,
       n_good = n_lines AS loadable
FROM parsed GROUP BY file_name"""


def snapshot_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the logged interactions and count the snapshot's rows per user-item pair."""
    path = run_folder(spark, "interactions")
    return pair_counts(
        snapshots.snapshot_interactions(read_train_interactions(spark, data_dir), path)
    )


SNAPSHOT_INTERACTIONS_SQL = f"""WITH {LOG_SQL}
SELECT user_id, item_id, count(*) AS n_rows FROM log GROUP BY ALL"""


def snapshot_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model with its optimiser state and return the reloaded values."""
    path = run_folder(spark, "model")
    snapshots.save_model(read_factors(spark, data_dir), path)
    loaded_model, _ = snapshots.load_model(spark, path)
    return loaded_model.stacked().selectExpr(
        "side", "id", EXPLODE_FEATURES, "grad_sq_sum"
    )


SNAPSHOT_MODEL_SQL = f"""WITH {VECTORS_SQL}
SELECT side, id, dim, features[dim + 1] AS value, grad_sq_sum FROM vectors, {DIMS_SQL}"""


def snapshot_eval_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the text checkpoint's evaluation sets as a table. Malformed lines are quarantined."""
    run_dir = run_folder(spark, "stored-sets")
    lines_df = read_table(spark, data_dir, "checkpoint_lines").filter(
        f"folder = '{EVAL_SETS_FOLDER}'"
    )
    eval_sets_df = text_checkpoint.parse_eval_sets(
        lines_df, quarantine=f"{run_dir}/quarantine"
    )
    return snapshots.snapshot_eval_sets(eval_sets_df, f"{run_dir}/sets")


SNAPSHOT_EVAL_SETS_SQL = (
    f"WITH {STORED_SETS_SQL} SELECT user_id, seen, held_out FROM sets"
)


def write_text_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user vectors as a text checkpoint and return the reloaded values."""
    user_slots_df = cut_lineage(
        text_checkpoint.with_slots(read_table(spark, data_dir, "user_factors"))
    )
    checkpoint_dir = text_checkpoint.write_text_checkpoint(
        spark, run_folder(spark, "text-checkpoint"), slotted_users=user_slots_df
    )
    reloaded_df = text_checkpoint.read_slots(spark, checkpoint_dir, STORED_RANK)
    return (
        user_slots_df.select("user_id", *SLOT_COLUMNS)
        .join(reloaded_df, SLOT_COLUMNS)
        .selectExpr("*", EXPLODE_FEATURES)
        .select("user_id", "dim", *SLOT_COLUMNS, "value", "grad_sq_sum")
    )


WRITE_TEXT_CHECKPOINT_SQL = f"""
SELECT user_id, dim, block_no, block_index, features[dim + 1] AS value,
       round(grad_sq_sum, 6) AS grad_sq_sum
FROM (SELECT *, row_number() OVER (PARTITION BY block_no ORDER BY user_id) - 1 AS block_index
      FROM (SELECT *, ((user_id % 256 + 256) % 256)::INT AS block_no FROM user_factors)),
     {DIMS_SQL}"""


def write_text_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write interactions as a text checkpoint, reload them and count rows per user-item pair."""
    path = run_folder(spark, "text-rows")
    interactions_df = read_train_interactions(spark, data_dir)
    checkpoint_dir = text_checkpoint.write_text_checkpoint(
        spark, path, rows=interactions_df
    )
    return pair_counts(text_checkpoint.read_training_rows(spark, checkpoint_dir))


WRITE_TEXT_TRAINING_ROWS_SQL = SNAPSHOT_INTERACTIONS_SQL


def write_text_eval_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the evaluation sets as a text checkpoint and return the reloaded sets."""
    path = run_folder(spark, "text-sets")
    eval_sets_df = eval_sets(*read_train_and_holdout(spark, data_dir))
    checkpoint_dir = text_checkpoint.write_text_checkpoint(
        spark, path, sets=eval_sets_df
    )
    return text_checkpoint.read_eval_sets(spark, checkpoint_dir).drop("set_id")


WRITE_TEXT_EVAL_SETS_SQL = BUILD_EVAL_SETS_SQL


def _restore_checkpoint(
    spark: SparkSession, data_dir: str
) -> text_checkpoint.RestoredCheckpoint:
    subdirs = (TRAINING_ROWS_FOLDER, VECTORS_FOLDER, GRAD_SUMS_FOLDER)
    checkpoint_dir = unpack_checkpoint(
        spark, data_dir, run_folder(spark, "restore"), *subdirs
    )
    return text_checkpoint.restore_text_checkpoint(spark, checkpoint_dir, STORED_RANK)


def restore_text_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore user vectors and squared-gradient sums from an interrupted run, logging data loss."""
    restored = _restore_checkpoint(spark, data_dir)
    _log.warning("restored a text checkpoint: %s", restored.damage.first().asDict())
    exploded_df = restored.users.selectExpr(
        "*", f"explode(sequence(0, {STORED_RANK - 1})) AS dim"
    )
    return exploded_df.selectExpr(
        "user_id", "dim", "features[dim] AS value", "grad_sq_sum", "complete"
    )


_SLOTS_SQL = rf"""training_rows AS (
    SELECT {parse_id_sql("fields[1]")} AS user_id
    FROM (SELECT string_split(line, ',') AS fields FROM checkpoint_lines WHERE folder = 'Usage')
    WHERE len(fields) = 2 AND user_id IS NOT NULL AND {parse_id_sql("fields[2]")} IS NOT NULL),
users AS (
    SELECT user_id, (user_id % 256 + 256) % 256 AS block_no,
           row_number() OVER (PARTITION BY block_no ORDER BY user_id) - 1 AS block_index
    FROM (SELECT DISTINCT user_id FROM training_rows)),
parsed AS (
    SELECT folder, line, {parse_id_sql("fields[1]")} AS block_no, {parse_id_sql("fields[2]")} AS block_index,
           list_transform(string_split(fields[3], ','), lambda x:
               CASE WHEN regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         AND isfinite(try_cast(x AS DOUBLE))
                    THEN try_cast(x AS DOUBLE) END) AS numbers
    FROM (SELECT *, string_split(line, '|') AS fields FROM checkpoint_lines)
    WHERE len(fields) = 3),
sound AS (
    FROM parsed
    WHERE block_no IS NOT NULL AND block_index IS NOT NULL AND list_count(numbers) = len(numbers)
      AND len(numbers) = CASE folder WHEN 'userFactors' THEN 10 WHEN 'userGrads' THEN 1 END),
slots AS (
    SELECT folder, block_no, block_index,
           CASE WHEN count(DISTINCT line) = 1 THEN any_value(numbers) END AS numbers
    FROM sound GROUP BY ALL)"""

RESTORE_TEXT_CHECKPOINT_SQL = f"""WITH {_SLOTS_SQL}
SELECT user_id, dim, v.numbers[dim + 1] AS value, g.numbers[1] AS grad_sq_sum,
       v.numbers IS NOT NULL AND g.numbers IS NOT NULL AS complete
FROM users
LEFT JOIN (FROM slots WHERE folder = 'userFactors') v USING (block_no, block_index)
LEFT JOIN (FROM slots WHERE folder = 'userGrads') g USING (block_no, block_index), {DIMS_SQL}"""


def text_checkpoint_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of a text checkpoint is usable, to decide whether to restore or retrain."""
    return _restore_checkpoint(spark, data_dir).damage


TEXT_CHECKPOINT_DAMAGE_SQL = f"""WITH {_SLOTS_SQL},
per_slot AS (
    SELECT block_no, block_index, count(numbers) AS n_parts, count(numbers) < count(*) AS conflicts
    FROM slots GROUP BY ALL)
SELECT count(user_id) AS n_users, count(user_id) FILTER (n_parts = 2) AS n_complete,
       (SELECT count(*) FROM checkpoint_lines WHERE folder IN ('Usage', 'userFactors', 'userGrads'))
       - (SELECT count(*) FROM training_rows) - (SELECT count(*) FROM sound) AS n_skipped_lines,
       count(*) FILTER (conflicts) AS n_conflicting_slots,
       count(*) FILTER (user_id IS NULL) AS n_slots_without_user
FROM users FULL JOIN per_slot USING (block_no, block_index)"""


def validate_factor_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each vector update, quarantining invalid updates."""
    updates_df = read_table(spark, data_dir, "factor_updates")
    publish(
        filter_invalid_updates(updates_df, STORED_RANK),
        run_folder(spark, "rejected-updates"),
    )
    return build_validation_report(updates_df, STORED_RANK)


VALIDATE_FACTOR_UPDATES_SQL = """
SELECT update_id, user_id,
       CASE WHEN user_id IS NULL THEN 'no_user'
            WHEN features IS NULL THEN 'no_vector'
            WHEN len(features) != 10 THEN 'wrong_length'
            WHEN len(list_filter(features, lambda x: isfinite(x))) != 10 THEN 'not_finite'
            WHEN isfinite(grad_sq_sum) AND grad_sq_sum >= 0 THEN 'ok'
            ELSE 'bad_sum' END AS verdict,
       count(*) AS n_copies
FROM factor_updates GROUP BY ALL"""


def upsert_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid vector updates into a stored copy of the user factors."""
    run_dir = run_folder(spark, "upsert")
    publish(read_table(spark, data_dir, "user_factors"), f"{run_dir}/users")
    updates_df = read_table(spark, data_dir, "factor_updates")
    merged_df = snapshots.upsert_user_factors(
        updates_df, f"{run_dir}/users", f"{run_dir}/quarantine", STORED_RANK
    )
    return merged_df.selectExpr("user_id", EXPLODE_FEATURES, "grad_sq_sum", "outcome")


UPSERT_USER_FACTORS_SQL = f"""WITH {LATEST_UPDATES_SQL}
SELECT user_id, dim, coalesce(l.features, u.features)[dim + 1] AS value,
       coalesce(l.grad_sq_sum, u.grad_sq_sum) AS grad_sq_sum,
       CASE WHEN l.features IS NULL THEN 'kept' WHEN u.features IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM user_factors u FULL JOIN latest l USING (user_id), {DIMS_SQL}"""


def merge_usage_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge weekly loads of the usage log into a table of user-item pair counts."""
    usage_counts = UsageCounts(spark, run_folder(spark, "usage-counts"))
    for week, load_df in split_into_weekly_loads(
        read_table(spark, data_dir, "usage_log")
    ):
        usage_counts.merge(week, load_df)
    return usage_counts.read()


MERGE_USAGE_LOADS_SQL = f"""WITH {LOG_SQL}
SELECT user_id, item_id, count(*) AS n_rows, min(used_at) AS first_used, max(used_at) AS last_used,
       count(DISTINCT date_trunc('week', make_timestamp(epoch_us(arrived_at)))) AS n_loads
FROM log GROUP BY ALL"""
