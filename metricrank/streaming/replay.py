"""Replay an archived table through a streaming job, for backfills and testing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame

from metricrank.streaming.ingest import read_landing_stream
from metricrank.streaming.jobs import StreamJob

Job = TypeVar("Job", bound=StreamJob)


def split_by_hash(df: DataFrame, key_col: str, n_batches: int = 2) -> list[DataFrame]:
    """Split rows into batches by a hash of ``key_col``, regardless of time order."""
    return [
        df.filter(f"pmod(xxhash64({key_col}), {n_batches}) = {n}")
        for n in range(n_batches)
    ]


def split_by_time(df: DataFrame, time_col: str, n_batches: int = 2) -> list[DataFrame]:
    """Split rows into consecutive, equal-length time ranges. ``time_col`` must not be null."""
    micros_expr = f"unix_micros({time_col})"
    min_micros, max_micros = df.selectExpr(
        f"min({micros_expr})", f"max({micros_expr})"
    ).first()
    if min_micros is None:
        return [df]
    interval = (max_micros - min_micros) // n_batches + 1
    return [
        df.filter(f"({micros_expr} - {min_micros}) DIV {interval} = {n}")
        for n in range(n_batches)
    ]


def replay(batches: Sequence[DataFrame], landing_dir: str, job: Job) -> Job:
    """Append each batch to ``landing_dir`` as Parquet, then run the job from its checkpoint."""
    return _replay(
        batches,
        lambda df: df.write.parquet(landing_dir, mode="append"),
        lambda: job.spark.readStream.schema(batches[0].schema).parquet(landing_dir),
        job,
    )


def replay_lines(batches: Sequence[DataFrame], landing_dir: str, job: Job) -> Job:
    """Like ``replay``, but write each batch's ``line`` column as text files."""
    return _replay(
        batches,
        lambda df: df.select("line").write.mode("append").text(landing_dir),
        lambda: read_landing_stream(job.spark, landing_dir),
        job,
    )


def _replay(
    batches: Sequence[DataFrame],
    write_batch: Callable[[DataFrame], None],
    read_stream: Callable[[], DataFrame],
    job: Job,
) -> Job:
    for batch_df in batches:
        write_batch(batch_df)
        job.start(read_stream()).awaitTermination()
    return job
