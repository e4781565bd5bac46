"""Spark session helpers for size thresholds, partitioning, checkpointing and scratch storage."""

from __future__ import annotations

import math
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricrank.sources.files import HadoopFiles

BROADCAST_BYTES_KEY = "spark.metricrank.broadcastBytes"
GROUP_ROWS_KEY = "spark.metricrank.groupRows"
TASK_ROWS_KEY = "spark.metricrank.taskRows"

_SECONDS_TO_AWAIT_FIGURES = 10
_scoped_tables: ContextVar[list[str]] = ContextVar("scoped_tables")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, of data that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(GROUP_ROWS_KEY, "250000"))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use when Spark cannot infer it from the input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of narrow rows that one task should sort or group."""
    return int(spark.conf.get(TASK_ROWS_KEY, "500000"))


def num_partitions_for(spark: SparkSession, n_rows: int) -> int:
    """Return ``get_parallelism``, raised if needed to keep tasks within ``get_max_task_rows``."""
    return max(get_parallelism(spark), math.ceil(n_rows / get_max_task_rows(spark)))


def repartition_by_row_count(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition large inputs by ``keys``, scaling the partition count with ``n_rows``.

    This limits partition size. Spark itself only coalesces the partitions of a window or an
    aggregate, based on their compressed size.
    """
    spark = rows.sparkSession
    return (
        rows.repartition(num_partitions_for(spark, n_rows), *keys)
        if n_rows > get_max_task_rows(spark)
        else rows
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a folder that goes when it ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="metricrank-")
    HadoopFiles(spark, temp_dir).remove_at_exit(temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique path under the checkpoint directory for one run of a job."""
    return f"{get_checkpoint_dir(spark)}/metricrank/{job}-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, so that it survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


class RollingCheckpointer:
    """Checkpoints successive DataFrames, keeping only the latest checkpoint on disk."""

    def __init__(self) -> None:
        self._newest: DataFrame | None = None

    def cut(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` and delete the previous checkpoint, which can no longer be read."""
        checkpointed_df = cut_lineage(rows)
        self.discard()
        self._newest = checkpointed_df
        return checkpointed_df

    def discard(self) -> None:
        """Delete the latest checkpoint, if any."""
        if self._newest is not None:
            path = (
                self._newest._jdf.queryExecution()
                .logical()
                .rdd()
                .getCheckpointFile()
                .get()
            )
            HadoopFiles(self._newest.sparkSession, path).remove(path)
            self._newest = None


def scratch_table(
    rows: DataFrame, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Materialize the DataFrame as a temporary Parquet table.

    Prefer this to ``cut_lineage`` for large inputs: it is slower to start, but compressed and
    columnar. The table is deleted when its ``scratch_scope`` exits, or else on application exit.
    ``options`` are passed to the Parquet writer.
    """
    with scratch_folder(rows.sparkSession) as path:
        rows.write.options(**options).parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique output path whose contents have the same lifetime as a scratch table."""
    path = run_folder(spark, "scratch")
    yield path
    HadoopFiles(spark, path).remove_at_exit(path)
    _scoped_tables.get([]).append(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables that this thread creates in the block when it exits.

    The block must write out its result before exiting.
    """
    scratch_paths: list[str] = []
    token = _scoped_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in scratch_paths:
            HadoopFiles(spark, path).remove(path)


def materialize_with_metrics(
    rows: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame],
    **metric_exprs: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the result of ``materialize_fn`` and aggregate metrics observed in the same pass.

    This avoids a second job to scan the materialized data. Observed metrics arrive as a listener
    event, which a busy driver may drop. Only then are they recomputed from the materialized data.
    """
    observation = Observation()
    aggregates = [expr(sql).alias(name) for name, sql in metric_exprs.items()]
    materialized_df = materialize_fn(rows.observe(observation, *aggregates))
    metrics_future = observation._jo.future()
    deadline = time.monotonic() + _SECONDS_TO_AWAIT_FIGURES
    while not metrics_future.isCompleted() and time.monotonic() < deadline:
        time.sleep(0.002)
    if metrics_future.isCompleted() and observation._jo.getRow().size():
        return materialized_df, observation.get
    return materialized_df, materialized_df.select(aggregates).first().asDict()


def materialize_with_count(
    rows: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = cut_lineage
) -> tuple[DataFrame, int]:
    """Return the result of ``materialize_fn`` and its row count, observed in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        rows, materialize_fn, n_rows="count(*)"
    )
    return materialized_df, metrics["n_rows"]


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], columns: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python workers."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
