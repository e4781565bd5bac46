"""Parse and validate raw usage files of ``time|user|item`` lines. Extra fields are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from metricrank.functions.text import parse_id
from metricrank.operators.columns import with_computed_columns
from metricrank.sources.versions import publish


def with_file_name(text_df: DataFrame) -> DataFrame:
    """Select ``(file_name, line)`` from a batch or streaming text source."""
    return text_df.selectExpr("_metadata.file_path AS file_name", "value AS line")


def parse_usage_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding ``user_id``, ``item_id`` and a validation ``verdict``.

    The verdict is the first match among 'short', 'bad_user', 'bad_item' and 'good'. The ids are
    only meaningful when the verdict is 'good'.
    """
    first_two_fields, first_three_fields = (
        f"substring_index(line, '|', {n})" for n in (2, 3)
    )
    parsed = with_computed_columns(
        lines.selectExpr(
            "*",
            f"substring_index({first_two_fields}, '|', -1) AS _user",
            f"substring_index({first_three_fields}, '|', -1) AS _item",
        ),
        _is_short=f"{first_two_fields} = line",
        user_id=parse_id("_user"),
        item_id=parse_id("_item"),
    )
    return parsed.selectExpr(
        *lines.columns,
        "user_id",
        "item_id",
        """CASE WHEN _is_short THEN 'short' WHEN user_id IS NULL THEN 'bad_user'
           WHEN item_id IS NULL THEN 'bad_item' ELSE 'good' END AS verdict""",
    )


def compact_parsed_lines(parsed: DataFrame) -> DataFrame:
    """Null out ``file_name`` and ``line`` on valid rows to reduce storage size."""
    source_exprs = (
        f"IF(verdict = 'good', NULL, {name}) AS {name}"
        for name in ("file_name", "line")
    )
    return parsed.selectExpr("user_id", "item_id", *source_exprs, "verdict")


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return ``(user_id, item_id)`` for each valid line."""
    return parsed.filter("verdict = 'good'").select("user_id", "item_id")


def select_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return ``(file_name, line, verdict)`` for each invalid line."""
    return parsed.filter("verdict != 'good'").select("file_name", "line", "verdict")


def read_usage_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse the text files at ``path``."""
    return parse_usage_lines(with_file_name(spark.read.text(path)))


def read_interactions(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Read ``(user_id, item_id)`` from the valid lines at ``path``, keeping duplicates.

    If a ``quarantine`` folder is given, invalid lines are published there unchanged, as
    ``(file_name, line, verdict)``. Otherwise the read is strict: any invalid line fails the job.
    """
    parsed = read_usage_lines(spark, path)
    if quarantine is not None:
        publish(select_invalid_lines(parsed), quarantine)
        return select_valid_rows(parsed)
    error_message = (
        "concat('unreadable usage line (', verdict, ') in ', file_name, ': ', line)"
    )
    validated = parsed.filter(f"assert_true(verdict = 'good', {error_message}) IS NULL")
    return validated.select("user_id", "item_id")


def validate_usage_files(lines: DataFrame) -> DataFrame:
    """Count each file's lines by verdict, given ``(file_name, line_no, line)``.

    ``first_bad_line`` locates the first error, and ``loadable`` is true if a strict read would pass.
    """
    verdicts = ("good", "short", "bad_user", "bad_item")
    return (
        parse_usage_lines(lines)
        .groupBy("file_name")
        .agg(
            expr("count(*) AS n_lines"),
            *(
                expr(f"count_if(verdict = '{verdict}') AS n_{verdict}")
                for verdict in verdicts
            ),
            expr("min(line_no) FILTER (WHERE verdict != 'good') AS first_bad_line"),
        )
        .selectExpr("*", "n_good = n_lines AS loadable")
    )
