"""Read and write block-indexed text checkpoints, to exchange state with jobs that use this format.

A checkpoint is a folder with up to four subfolders of text files:

    Usage        user,item                    one training row
    valid        user|i1,i2,...|j1,j2,...     items seen in training, then held-out items
    userFactors  block|index|x1,x2,...        a user's vector
    userGrads    block|index|sum              its sum of squared gradients, to six decimals

Vectors are keyed by *slot* rather than user id. A slot consists of the user's block (the id modulo
the number of blocks) and the user's index within that block, ordered by ascending id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from metricrank.functions.text import (
    split_pipe_fields,
    parse_id,
    parse_ids,
    parse_numbers,
)
from metricrank.operators.columns import with_computed_columns
from metricrank.operators.numbering import add_group_index
from metricrank.runtime import cut_lineage, create_small_df
from metricrank.sources.files import HadoopFiles
from metricrank.sources.versions import publish, replace_subfolders

# Subfolder names and block count required by the format.
TRAINING_ROWS_FOLDER = "Usage"
EVAL_SETS_FOLDER = "valid"
VECTORS_FOLDER = "userFactors"
GRAD_SUMS_FOLDER = "userGrads"
N_BLOCKS = 256

SLOT_COLUMNS = ["block_no", "block_index"]


def with_slots(users: DataFrame, n_blocks: int = N_BLOCKS) -> DataFrame:
    """Add ``block_no`` and ``block_index`` to a DataFrame with one row per user."""
    users_with_block = users.selectExpr(
        "*", f"int(pmod(user_id, {n_blocks})) AS block_no"
    )
    return add_group_index(
        users_with_block, "block_index", by=["block_no"], order=["user_id"]
    )


def write_text_checkpoint(
    spark: SparkSession,
    path: str,
    slotted_users: DataFrame | None = None,
    rows: DataFrame | None = None,
    sets: DataFrame | None = None,
) -> str:
    """Write the given datasets to ``path``, replacing their existing subfolders. Returns ``path``.

    ``slotted_users`` holds user vectors with the columns added by ``with_slots``, ``rows`` holds
    training rows and ``sets`` holds evaluation sets as ``(user_id, seen, held_out)``.
    """
    lines_by_folder = {}
    if slotted_users is not None:
        slot_sql = ", ".join(SLOT_COLUMNS)
        lines_by_folder[VECTORS_FOLDER] = slotted_users.selectExpr(
            f"concat_ws('|', {slot_sql}, {_comma_separated_sql('features')})"
        )
        lines_by_folder[GRAD_SUMS_FOLDER] = slotted_users.selectExpr(
            f"concat_ws('|', {slot_sql}, format_string('%.6f', grad_sq_sum))"
        )
    if rows is not None:
        lines_by_folder[TRAINING_ROWS_FOLDER] = rows.selectExpr(
            "concat_ws(',', user_id, item_id)"
        )
    if sets is not None:
        lines_by_folder[EVAL_SETS_FOLDER] = sets.selectExpr(
            f"concat_ws('|', user_id, {_comma_separated_sql('seen')}, {_comma_separated_sql('held_out')})"
        )
    with replace_subfolders(spark, path) as staging_dir:
        for subfolder, lines in lines_by_folder.items():
            lines.write.text(f"{staging_dir}/{subfolder}")
    return path


def _comma_separated_sql(array_col: str) -> str:
    return f"array_join(CAST({array_col} AS ARRAY<STRING>), ',')"


def _read_lines(
    spark: SparkSession, folder: str, subfolder: str, optional: bool = False
) -> DataFrame:
    """Read the lines in one subfolder of the checkpoint in ``folder``."""
    path = f"{folder}/{subfolder}"
    is_missing = optional and not HadoopFiles(spark, path).exists(path)
    text_df = (
        create_small_df(spark, [], "value STRING")
        if is_missing
        else spark.read.text(path)
    )
    return text_df.selectExpr(f"'{subfolder}' AS folder", "value AS line")


def parse_eval_sets(lines: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Parse each distinct, well-formed ``line`` into ``(set_id, user_id, seen, held_out)``.

    The arrays preserve order and duplicates. A user can have several sets, each identified by
    ``set_id``, a hash of the line. Malformed lines are published to ``quarantine``, if given.
    """
    parsed = with_computed_columns(
        lines.select("line")
        .distinct()
        .selectExpr("line", f"{split_pipe_fields('line')} AS fields"),
        n_fields="size(fields)",
        user_id=parse_id("get(fields, 0)"),
        seen=parse_ids("get(fields, 1)"),
        held_out=parse_ids("get(fields, 2)"),
    )
    is_well_formed = "n_fields <=> 3 AND user_id IS NOT NULL AND seen IS NOT NULL AND held_out IS NOT NULL"
    if quarantine is not None:
        publish(parsed.filter(f"NOT ({is_well_formed})").select("line"), quarantine)
    return parsed.filter(is_well_formed).selectExpr(
        "unhex(sha2(line, 256)) AS set_id", "user_id", "seen", "held_out"
    )


def read_eval_sets(
    spark: SparkSession, folder: str, quarantine: str | None = None
) -> DataFrame:
    """Read the evaluation sets from the checkpoint in ``folder``. See ``parse_eval_sets``."""
    return parse_eval_sets(_read_lines(spark, folder, EVAL_SETS_FOLDER), quarantine)


def _parse_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the training data into one row per line. Malformed lines have a null ``user_id``."""
    parsed = with_computed_columns(
        _read_lines(spark, folder, TRAINING_ROWS_FOLDER).selectExpr(
            "split(line, ',', 2) AS fields"
        ),
        user_id=parse_id("get(fields, 0)"),
        item_id=parse_id("get(fields, 1)"),
    )
    return parsed.selectExpr("IF(item_id IS NULL, NULL, user_id) AS user_id", "item_id")


def read_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read well-formed ``(user_id, item_id)`` training rows from the checkpoint in ``folder``."""
    return _parse_training_rows(spark, folder).filter("user_id IS NOT NULL")


def read_slots(spark: SparkSession, folder: str, rank: int) -> DataFrame:
    """Read ``features`` and ``grad_sq_sum`` for each slot of the checkpoint in ``folder``.

    Identical lines are deduplicated. A value with conflicting lines is unreliable, so it is null
    and ``has_conflict`` is set. Malformed lines are counted in ``n_lines`` under a null slot.
    """
    vector_lines = _read_lines(spark, folder, VECTORS_FOLDER, optional=True)
    grad_sum_lines = _read_lines(spark, folder, GRAD_SUMS_FOLDER, optional=True)
    is_well_formed = (
        "block_no IS NOT NULL AND block_index IS NOT NULL "
        f"AND array_size(numbers) = IF(is_vector, {rank}, 1)"
    )
    parsed = with_computed_columns(
        vector_lines.union(grad_sum_lines).selectExpr(
            "*", f"{split_pipe_fields('line', limit=3)} AS fields"
        ),
        is_vector=f"folder = '{VECTORS_FOLDER}'",
        block_no=parse_id("get(fields, 0)"),
        block_index=parse_id("get(fields, 1)"),
        numbers=parse_numbers("get(fields, 2)"),
    ).selectExpr(
        *(f"IF({is_well_formed}, {name}, NULL) AS {name}" for name in SLOT_COLUMNS),
        "IF(is_vector, struct(line, numbers), NULL) AS vector",
        "IF(is_vector, NULL, struct(line, numbers)) AS total",
    )
    return (
        parsed.groupBy(*SLOT_COLUMNS)
        .agg(
            expr("max(vector).numbers AS features"),
            expr("max(total).numbers[0] AS grad_sq_sum"),
            expr("NOT min(vector.line) <=> max(vector).line AS vectors_differ"),
            expr("NOT min(total.line) <=> max(total).line AS sums_differ"),
            expr("count(*) AS n_lines"),
        )
        .selectExpr(
            *SLOT_COLUMNS,
            "IF(vectors_differ, NULL, features) AS features",
            "IF(sums_differ, NULL, grad_sq_sum) AS grad_sq_sum",
            "block_no IS NOT NULL AND (vectors_differ OR sums_differ) AS has_conflict",
            "n_lines",
        )
    )


@dataclass(frozen=True)
class RestoredCheckpoint:
    """User state recovered from a text checkpoint, with a data quality summary.

    Attributes:
        users: ``(user_id, features, grad_sq_sum, complete)`` for every user in the training rows.
            Unrecoverable values are null.
        damage: A single-row summary with ``n_users``, ``n_complete``, ``n_skipped_lines``,
            ``n_conflicting_slots`` and ``n_slots_without_user``.
    """

    users: DataFrame
    damage: DataFrame


def restore_text_checkpoint(
    spark: SparkSession, folder: str, rank: int, n_blocks: int = N_BLOCKS
) -> RestoredCheckpoint:
    """Restore a possibly incomplete checkpoint by joining its slots to its training users."""
    user_counts = cut_lineage(
        _parse_training_rows(spark, folder).groupBy("user_id").count()
    )
    user_slots = with_slots(
        user_counts.filter("user_id IS NOT NULL").select("user_id"), n_blocks
    )
    joined = cut_lineage(
        user_slots.join(
            read_slots(spark, folder, rank), SLOT_COLUMNS, "full"
        ).selectExpr(
            "*", "features IS NOT NULL AND grad_sq_sum IS NOT NULL AS complete"
        )
    )
    skipped_counts = user_counts.filter("user_id IS NULL").selectExpr(
        "count AS n_lines"
    )
    quality_summary = joined.unionByName(
        skipped_counts, allowMissingColumns=True
    ).selectExpr(
        "count(user_id) AS n_users",
        "count_if(user_id IS NOT NULL AND complete) AS n_complete",
        "coalesce(sum(n_lines) FILTER (WHERE block_no IS NULL), 0L) AS n_skipped_lines",
        "count_if(has_conflict) AS n_conflicting_slots",
        "count_if(user_id IS NULL AND block_no IS NOT NULL) AS n_slots_without_user",
    )
    restored_users = joined.filter("user_id IS NOT NULL")
    return RestoredCheckpoint(
        restored_users.select("user_id", "features", "grad_sq_sum", "complete"),
        quality_summary,
    )
