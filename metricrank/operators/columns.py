"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_computed_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns, evaluating each once per row regardless of downstream operations.

    Predicate pushdown inlines a projection's expressions into the filter. Across several layers of
    vector arithmetic or parsing, the duplication inflates both planning and execution time. Filters
    on a generator's output are not pushed down, so a single-row generator emits the columns.
    """
    passthrough_cols = [name for name in df.columns if name not in expressions]
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return df.selectExpr(
        *(f"`{name}`" for name in passthrough_cols), f"inline(array(struct({fields})))"
    )
