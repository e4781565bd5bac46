"""DataFrame helpers and column expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    translate,
)

_FRACTION_BITS = 52
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows. With full documents it uses on the order of a hundred
    megabytes of off-heap executor memory per task. Operators never change this setting implicitly.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def text_or_empty(text_col: str) -> Column:
    """Cast the text column to string, replacing nulls with the empty string."""
    return coalesce(col(text_col).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``(doc_id, text)``, so other input columns cannot collide with internal ones."""
    return docs.select(
        col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text")
    )


def wrap_rows(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``extra_columns`` alongside it."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in the open interval (0, 1)."""
    return (
        shiftrightunsigned(hash_value, 64 - _FRACTION_BITS) + 0.5
    ) * 2.0**-_FRACTION_BITS
