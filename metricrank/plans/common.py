"""Input readers, output projections and SQL fragments shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricrank.operators.interactions import select_interactions
from metricrank.settings import Settings
from metricrank.sources.tables import STORED_RANK, read_table

SETTINGS = Settings(rank=STORED_RANK)
SEED = SETTINGS.seed
EXPLODE_FEATURES = "posexplode_outer(features) AS (dim, value)"


def read_train_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training interactions from ``usage_log``."""
    return select_interactions(read_table(spark, data_dir, "usage_log"))


def read_holdout_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the validation interactions from ``usage_holdout``."""
    return select_interactions(read_table(spark, data_dir, "usage_holdout"))


def read_train_and_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the training and validation interactions."""
    return read_train_interactions(spark, data_dir), read_holdout_interactions(
        spark, data_dir
    )


def unpack_usage_files(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Write the lines archived in ``usage_lines`` as text files and return their directory."""
    read_table(spark, data_dir, "usage_lines").select("line").write.text(
        f"{output_dir}/usage_files"
    )
    return f"{output_dir}/usage_files"


def unpack_checkpoint(
    spark: SparkSession, data_dir: str, output_dir: str, *subdirs: str
) -> str:
    """Write subdirectories archived in ``checkpoint_lines`` as text files and return their parent."""
    lines = read_table(spark, data_dir, "checkpoint_lines")
    for subdir in subdirs:
        lines.filter(f"folder = '{subdir}'").select("line").write.text(
            f"{output_dir}/checkpoint/{subdir}"
        )
    return f"{output_dir}/checkpoint"


def distance_sql(left: str, right: str) -> str:
    """Build SQL for the squared Euclidean distance between two DuckDB lists."""
    diffs = (f"({left}[{n}] - {right}[{n}])" for n in range(1, STORED_RANK + 1))
    return f"({' + '.join(f'{diff} * {diff}' for diff in diffs)})"


def sq_norm_sql(vector: str) -> str:
    """Build SQL for the squared L2 norm of a DuckDB list."""
    return f"({' + '.join(f'{vector}[{n}] * {vector}[{n}]' for n in range(1, STORED_RANK + 1))})"


DIMS_SQL = f"(SELECT range::INT AS dim FROM range({STORED_RANK})) dims"

LOG_SQL = (
    "log AS (SELECT * FROM usage_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"
)

HOLDOUT_SQL = "holdout AS (SELECT * FROM usage_holdout WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"

VECTORS_SQL = """vectors AS (
    SELECT 'user' AS side, user_id AS id, features, grad_sq_sum FROM user_factors
    UNION ALL
    SELECT 'item', item_id, features, grad_sq_sum FROM item_factors)"""

VALID_UPDATES_SQL = f"""SELECT * FROM factor_updates
    WHERE user_id IS NOT NULL AND len(features) = {STORED_RANK}
      AND len(list_filter(features, lambda x: isfinite(x))) = {STORED_RANK}
      AND isfinite(grad_sq_sum) AND grad_sq_sum >= 0"""

LATEST_UPDATES_SQL = f"""latest AS (
    {VALID_UPDATES_SQL}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY saved_at DESC, update_id DESC) = 1)"""


def parse_id_sql(string_expr: str) -> str:
    """Build DuckDB SQL that parses a string as a BIGINT id, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({string_expr}, '[+-]?[0-9]+') THEN try_cast({string_expr} AS BIGINT) END"


PARSED_LINES_SQL = f"""parsed AS (
    SELECT file_name, line_no, len(fields) AS n_fields,
           {parse_id_sql("fields[2]")} AS user_id, {parse_id_sql("fields[3]")} AS item_id
    FROM (SELECT *, string_split(line, '|') AS fields FROM usage_lines))"""

STORED_SETS_SQL = f"""sets AS (
    SELECT * FROM (
        SELECT line, {parse_id_sql("fields[1]")} AS user_id,
               list_transform(string_split(fields[2], ','), lambda x: {parse_id_sql("x")}) AS seen,
               list_transform(string_split(fields[3], ','), lambda x: {parse_id_sql("x")}) AS held_out
        FROM (SELECT DISTINCT line, string_split(line, '|') AS fields
              FROM checkpoint_lines WHERE folder = 'valid')
        WHERE len(fields) = 3)
    WHERE user_id IS NOT NULL
      AND list_count(seen) = len(seen) AND list_count(held_out) = len(held_out))"""
