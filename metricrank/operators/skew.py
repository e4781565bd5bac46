"""Skew-resistant joins and row expansions for data where one key holds a large share of the rows.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which is not the case when one of them is an aggregate. These helpers do not rely on it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from metricrank.runtime import (
    get_broadcast_threshold,
    cut_lineage,
    get_hot_key_threshold,
    repartition_by_row_count,
    get_parallelism,
    scratch_table,
    materialize_with_count,
    materialize_with_metrics,
    get_max_task_rows,
    num_partitions_for,
)

ExpandFn = Callable[[DataFrame], DataFrame]

_SAMPLED_ROWS_PER_HOT_KEY = 100
_ROW_OVERHEAD_BYTES = 16


def is_small_source(df: DataFrame) -> bool:
    """Return whether every source of the DataFrame is small on disk, without running a job.

    Compressed size indicates the cost of re-reading the data, but not its row count.
    """
    spark = df.sparkSession
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    threshold = min(
        spark._jconf.autoBroadcastJoinThreshold(), get_broadcast_threshold(spark)
    )
    return all(
        sources.apply(i).stats().sizeInBytes() <= threshold
        for i in range(sources.size())
    )


def settle(df: DataFrame) -> DataFrame:
    """Materialize a result that will be read repeatedly, unless it is cheaper to recompute."""
    return df if is_small_source(df) else scratch_table(df)


def estimate_row_bytes(n_fields: int) -> int:
    """Estimate the in-memory size of a row with ``n_fields`` numeric fields."""
    return _ROW_OVERHEAD_BYTES + 8 * n_fields


def _row_bytes_expr(schema: StructType, prefix: str = "") -> str:
    terms = [f"{estimate_row_bytes(len(schema))}L"]
    for field in schema:
        name = f"{prefix}`{field.name}`"
        type_name = field.dataType.typeName()
        if type_name == "array":
            terms.append(f"8L * coalesce(array_size({name}), 0)")
        elif type_name in ("string", "binary"):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif type_name == "struct":
            terms.append(_row_bytes_expr(field.dataType, f"{name}."))
    return " + ".join(terms)


def measure_table_bytes(table: DataFrame) -> int:
    """Return the uncompressed size of a table of numbers, strings, numeric arrays and structs."""
    return table.selectExpr(f"sum({_row_bytes_expr(table.schema)})").first()[0] or 0


@dataclass(frozen=True)
class HotKeys:
    """The keys with too many rows for one task, materialized as ``(_fingerprint, _n_salts)``."""

    fingerprint: str
    table: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
        """Detect the hot keys of a DataFrame, or return None if there are none.

        They are estimated from a sample. Estimation errors affect load balance, never results.
        """
        spark = df.sparkSession
        fingerprint = _key_hash_expr(df, keys)
        sample_threshold = min(get_hot_key_threshold(spark), _SAMPLED_ROWS_PER_HOT_KEY)
        hot_keys_df = (
            df.selectExpr(f"{fingerprint} AS _fingerprint")
            .sample(sample_threshold / get_hot_key_threshold(spark), seed=0)
            .groupBy("_fingerprint")
            .count()
            .filter(f"count > {sample_threshold}")
            .selectExpr("_fingerprint", _n_salts(df, f"count / {sample_threshold}"))
        )
        return (
            None
            if hot_keys_df.isEmpty()
            else cls(fingerprint, *materialize_with_count(hot_keys_df, scratch_table))
        )

    @classmethod
    def of_counts(
        cls, counts: DataFrame, keys: Sequence[str], size: int
    ) -> HotKeys | None:
        """Like ``of``, but use materialized ``n_rows`` per key instead of running a job.

        ``size`` is the number of hot keys in ``counts``.
        """
        fingerprint = _key_hash_expr(counts, keys)
        threshold = get_hot_key_threshold(counts.sparkSession)
        hot_keys_df = counts.filter(f"n_rows > {threshold}").selectExpr(
            f"{fingerprint} AS _fingerprint", _n_salts(counts, f"n_rows / {threshold}")
        )
        return cls(fingerprint, hot_keys_df, size) if size else None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a DataFrame into its non-hot-key rows and its hot-key rows, in that order."""
        marked = self.mark(df)
        predicates = ("_n_salts IS NULL", "_n_salts IS NOT NULL")
        return tuple(
            marked.filter(predicate).select(*df.columns) for predicate in predicates
        )

    def mark(self, df: DataFrame) -> DataFrame:
        """Add ``_n_salts``: the number of tasks that a hot key needs, or null for other keys."""
        hashed = df.selectExpr("*", f"{self.fingerprint} AS _fingerprint")
        if self.size * estimate_row_bytes(2) <= get_broadcast_threshold(
            df.sparkSession
        ):
            joined = hashed.join(broadcast(self.table), "_fingerprint", "left")
        else:
            n_salts = str(get_parallelism(df.sparkSession))
            joined = _join_with_salt(
                hashed, self.table.hint("merge"), ["_fingerprint"], "left", n_salts
            )
        return joined.drop("_fingerprint")


def _key_hash_expr(df: DataFrame, keys: Sequence[str]) -> str:
    dtypes = dict(df.dtypes)
    return f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)})"


def _n_salts(df: DataFrame, n_tasks: str) -> str:
    return (
        f"int(least(ceil({n_tasks}), {get_parallelism(df.sparkSession)})) AS _n_salts"
    )


def apply_per_key(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    local_transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``transform``, which must process each key independently and tolerate hot keys.

    For large inputs, non-hot keys are first repartitioned into tasks of bounded size. Grouping
    within a key then needs no further shuffle, and a key's rows are output together, which
    compresses far better. ``local_transform`` is an optional cheaper equivalent for those rows.
    """
    n_rows = df.count()
    if n_rows <= get_max_task_rows(df.sparkSession):
        return transform(df)
    hot_keys = HotKeys.of(df, [key])
    non_hot_df, hot_df = (df, None) if hot_keys is None else hot_keys.split(df)
    result = (local_transform or transform)(
        repartition_by_row_count(non_hot_df, n_rows, key)
    )
    return result if hot_keys is None else result.unionByName(transform(hot_df))


def _repartition_and_expand(
    table: DataFrame, keys: Sequence[str], n_rows: int, widen: ExpandFn | None
) -> DataFrame:
    if widen is None:
        return table
    # Set the partition count explicitly, or Spark would coalesce by the size before expansion.
    return widen(
        table.repartition(num_partitions_for(table.sparkSession, n_rows), *keys)
    ).hint("merge")


def _join_with_salt(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    n_salts: str,
    n_rows: int = 0,
    widen: ExpandFn | None = None,
) -> DataFrame:
    salted = df.selectExpr("*", f"spark_partition_id() % {n_salts} AS _salt")
    replicated = table.selectExpr("*", f"explode(sequence(0, {n_salts} - 1)) AS _salt")
    salted, replicated = (
        repartition_by_row_count(side, n_rows, *keys, "_salt")
        for side in (salted, replicated)
    )
    replicated = _repartition_and_expand(replicated, [*keys, "_salt"], n_rows, widen)
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    widen: ExpandFn | None = None,
) -> DataFrame:
    """Join ``df`` to a table with one row per key, spreading each hot key over many tasks.

    Hot-key rows are salted by their source partition id. This separates even exact duplicates and
    is deterministic across task retries. The table's hot-key rows are replicated for every salt.
    ``how`` is inner, left, semi or anti. ``widen`` is applied to the table between its shuffle and
    the join, so the data that it adds is never shuffled.
    """
    return join_with_hot_keys(HotKeys.of(df, keys), df, table, keys, how, widen=widen)


def join_with_hot_keys(
    hot_keys: HotKeys | None,
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    n_rows: int = 0,
    widen: ExpandFn | None = None,
) -> DataFrame:
    """Like ``salted_join``, but with precomputed hot keys for ``df``.

    If the row count is also known, pass ``n_rows`` to get tasks of bounded size.
    """
    # The hint keeps Spark from broadcasting a table that only looks small because it is compressed.
    if hot_keys is None:
        df, table = (
            repartition_by_row_count(side, n_rows, *keys) for side in (df, table)
        )
        return df.join(
            _repartition_and_expand(table.hint("merge"), keys, n_rows, widen),
            list(keys),
            how,
        )
    marked_table = hot_keys.mark(table).hint("merge")
    n_salts = "coalesce(_n_salts, 1)"
    return _join_with_salt(
        hot_keys.mark(df), marked_table, keys, how, n_salts, n_rows, widen
    ).drop("_n_salts")


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to a table with one row per key: a broadcast join if it fits, else a salted join.

    If the table's size is known, pass ``table_bytes`` to skip the job that measures it.
    """
    if table_bytes is None:
        table_bytes = measure_table_bytes(table)
    if table_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(table), list(keys), how)
    return salted_join(df, table, keys, how)


def materialize_and_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``lookup_join``, but first materialize and measure an expensive table in one pass."""
    materialized, metrics = materialize_with_metrics(
        table, cut_lineage, n_bytes=f"sum({_row_bytes_expr(table.schema)})"
    )
    return lookup_join(df, materialized, keys, how, metrics["n_bytes"] or 0)


def split_into_runs(df: DataFrame, count_col: str, max_length: int) -> DataFrame:
    """Replace ``count_col`` with runs ``(first_copy, n_copies)`` of up to ``max_length`` copies."""
    return (
        df.selectExpr(
            "*", f"explode(sequence(1L, {count_col}, {max_length}L)) AS first_copy"
        )
        .selectExpr(
            "*", f"least({max_length}L, {count_col} - first_copy + 1) AS n_copies"
        )
        .drop(count_col)
    )


def expand_runs(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per copy, numbered in ``copy_no``."""
    copy_no_expr = "explode(sequence(first_copy, first_copy + n_copies - 1)) AS copy_no"
    return runs.selectExpr("* EXCEPT (first_copy, n_copies)", copy_no_expr)


def repeat_rows(
    df: DataFrame, count_col: str, may_have_hot_keys: bool = True
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``copy_no``.

    Large counts are split into runs that are expanded by different tasks. This reads ``df`` twice,
    so the redistribution is skipped when ``may_have_hot_keys`` is false.
    """
    spark = df.sparkSession
    runs = split_into_runs(df, count_col, get_hot_key_threshold(spark))
    if may_have_hot_keys:
        overflow_runs = runs.filter("first_copy > 1").repartition(
            get_parallelism(spark), *runs.columns
        )
        runs = runs.filter("first_copy = 1").union(overflow_runs)
    return expand_runs(runs)
