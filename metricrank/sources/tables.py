"""Schemas and readers for the input tables, each stored as ``NAME.parquet`` in one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricrank.factors import Factors

STORED_RANK = 10

SCHEMAS = {
    "usage_log": "user_id BIGINT, item_id BIGINT, used_at TIMESTAMP, arrived_at TIMESTAMP",
    "usage_holdout": "user_id BIGINT, item_id BIGINT, used_at TIMESTAMP",
    "usage_lines": "file_name STRING, line_no BIGINT, line STRING",
    "user_factors": "user_id BIGINT, features ARRAY<DOUBLE>, grad_sq_sum DOUBLE",
    "item_factors": "item_id BIGINT, features ARRAY<DOUBLE>, grad_sq_sum DOUBLE",
    "factor_updates": (
        "update_id BIGINT, user_id BIGINT, features ARRAY<DOUBLE>, grad_sq_sum DOUBLE, "
        "saved_at TIMESTAMP"
    ),
    "batch_samples": (
        "sample_id BIGINT, batch_no INT, user_id BIGINT, item_id BIGINT, dropped ARRAY<INT>"
    ),
    "batch_candidates": "sample_id BIGINT, draw_no INT, neg_id BIGINT, dropped ARRAY<INT>",
    "score_requests": "request_id BIGINT, user_id BIGINT, item_id BIGINT, requested_at TIMESTAMP",
    "checkpoint_lines": "folder STRING, line STRING",
    "run_configs": "config_id BIGINT, body STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_factors(spark: SparkSession, data_dir: str) -> Factors:
    """Read the model from the ``user_factors`` and ``item_factors`` tables."""
    return Factors(
        read_table(spark, data_dir, "user_factors"),
        read_table(spark, data_dir, "item_factors"),
        STORED_RANK,
    )
