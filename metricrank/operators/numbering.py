"""Skew-aware row numbering for groups of any size.

Regular groups are numbered with a window function. Whole tables and hot groups are range
partitioned instead, so that no single task processes all of their rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from metricrank.functions.vectors import array
from metricrank.operators.skew import HotKeys, lookup_join, is_small_source, repeat_rows
from metricrank.runtime import cut_lineage, repartition_by_row_count, get_parallelism

# monotonically_increasing_id is the partition id times this, plus the row index in the partition.
_IDS_PER_PARTITION = 2**33


def add_global_index(
    df: DataFrame, index_col: str, order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add a zero-based global row index, and return the DataFrame with its row count.

    The ``order`` columns sort ascending with nulls last, and must uniquely identify each row.
    """
    spark = df.sparkSession
    n_partitions = (
        spark.sparkContext.defaultParallelism
        if is_small_source(df)
        else get_parallelism(spark)
    )
    sort_cols = [asc_nulls_last(column) for column in order]
    # Range bounds are sampled, so materialise once to keep partition sizes and output consistent.
    partitioned = cut_lineage(
        df.repartitionByRange(n_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    partition_sizes = dict(partitioned.groupBy("_range").count().collect())
    partition_ids = range(max(partition_sizes, default=0) + 1)
    *offsets, n_rows = accumulate(
        (partition_sizes.get(n, 0) for n in partition_ids), initial=0
    )
    index_expr = f"{array(f'{offset}L' for offset in offsets)}[_range] + _id % {_IDS_PER_PARTITION}"
    return partitioned.selectExpr(*df.columns, f"{index_expr} AS {index_col}"), n_rows


def add_group_index(
    df: DataFrame, index_col: str, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based index within its group.

    The ``order`` columns sort ascending with nulls last, and must be unique within a group.
    """
    return _add_index_skew_aware(
        df,
        index_col,
        by,
        order,
        lambda hot_df: _index_hot_groups(hot_df, index_col, by, order),
    )


def add_group_index_with_duplicates(
    df: DataFrame,
    index_col: str,
    by: Sequence[str],
    order: Sequence[str],
    n_rows: int = 0,
) -> DataFrame:
    """Like ``add_group_index``, but allows duplicates. ``df`` has only ``by`` and ``order`` columns.

    Pass the row count as ``n_rows``, if known, to bound the size of each task.
    """

    def index_hot_rows(hot_df: DataFrame) -> DataFrame:
        expanded = repeat_rows(
            cut_lineage(hot_df.groupBy(*by, *order).count()), "count"
        )
        return _index_hot_groups(expanded, index_col, by, [*order, "copy_no"]).drop(
            "copy_no"
        )

    return _add_index_skew_aware(df, index_col, by, order, index_hot_rows, n_rows)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a one-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so hot groups stay small.
    """
    return df.selectExpr("*", f"{_row_number_expr(by, order)} AS place").filter(
        f"place <= {k}"
    )


def _row_number_expr(by: Sequence[str], order: Sequence[str]) -> str:
    ordering = ", ".join(f"{column} NULLS LAST" for column in order)
    return f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY {ordering})"


def _add_index_skew_aware(
    df: DataFrame,
    index_col: str,
    by: Sequence[str],
    order: Sequence[str],
    index_hot_rows: Callable[[DataFrame], DataFrame],
    n_rows: int = 0,
) -> DataFrame:
    index_expr = f"{_row_number_expr(by, order)} - 1L AS {index_col}"
    hot_keys = HotKeys.of(df, by)
    if hot_keys is None:
        return repartition_by_row_count(df, n_rows, *by).selectExpr("*", index_expr)
    regular_df, hot_df = hot_keys.split(df)
    indexed = repartition_by_row_count(regular_df, n_rows, *by).selectExpr(
        "*", index_expr
    )
    return indexed.unionByName(index_hot_rows(hot_df))


def _index_hot_groups(
    hot_df: DataFrame, index_col: str, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    indexed, _ = add_global_index(hot_df, "_overall", [*by, *order])
    keyed = indexed.selectExpr("*", f"struct({', '.join(by)}) AS _group")
    group_offsets = keyed.groupBy("_group").agg(expr("min(_overall) AS _first"))
    return lookup_join(keyed, group_offsets, ["_group"]).selectExpr(
        *hot_df.columns, f"_overall - _first AS {index_col}"
    )
