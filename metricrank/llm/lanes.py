"""Bucketed shard storage that supports joins without shuffling the stored shards.

Shards are assigned round-robin to *lanes*. A lane is one bucket of a stored table and is processed
by one task. A join on lane therefore shuffles only the other side, and no data has to pass through
the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, pmod

from metricrank.functions.vectors import array
from metricrank.runtime import scratch_folder
from metricrank.sources.versions import BucketSpec, Version

_NAME_CANDIDATES_PER_BUCKET = 32
# Probe rows come from all lanes. Each task receives roughly the output of this many lanes.
_LANES_PER_CONVOY = 24
# By default Parquet would put many large values in one page, which a reader must load in full.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "parquet.block.size": str(16 * 2**20),
}

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class CogroupedRows:
    """One group per partition of ``rows``: a lane's stored rows followed by its probe rows."""

    rows: DataFrame

    def applyInArrow(
        self, func: Callable[[Batches], Batches], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the batches of each group, like ``GroupedData.applyInArrow``."""
        return self.rows.mapInArrow(
            lambda batches: func(_require_stored_rows_first(batches)), schema
        )


def _require_stored_rows_first(batches: Batches) -> Batches:
    """Yield the batches unchanged, raising if a stored row follows a probe row.

    Joins do not guarantee row order, so fail instead of silently missing matches.
    """
    seen_probe = False
    for batch in batches:
        probe_flags = [seen_probe, *batch["visits"].to_pylist()]
        if probe_flags != sorted(probe_flags):
            raise RuntimeError("a lane's stored rows came after its visitors")
        seen_probe = probe_flags[-1]
        yield batch


class Lanes:
    """Assigns rows to ``count`` lanes by their zero-based ``shard`` number."""

    def __init__(self, spark: SparkSession, count: int):
        self._n_buckets = min(
            count, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        # Sequential lane ids would cause hash collisions and leave a third of the buckets empty.
        candidate_ids = spark.range(
            _NAME_CANDIDATES_PER_BUCKET * self._n_buckets, numPartitions=1
        )
        bucket_min_ids = (
            candidate_ids.groupBy(pmod(F.hash("id"), self._n_buckets))
            .min("id")
            .collect()
        )
        self._count = len(bucket_min_ids)
        self._names = array(f"{lane_id}L" for _, lane_id in sorted(bucket_min_ids))

    def store(self, df: DataFrame) -> DataFrame:
        """Add a ``lane`` column and write a scratch table bucketed by it, without a shuffle."""
        buckets = BucketSpec(("lane",), ("shard",), self._n_buckets, shuffle=False)
        with_lane = df.selectExpr(f"{self._names}[shard % {self._count}] AS lane", "*")
        with scratch_folder(df.sparkSession) as path:
            version = Version(df.sparkSession, path)
            return version.write(
                "rows", with_lane, buckets=buckets, **LARGE_ROW_WRITE_OPTIONS
            )

    def attach(self, stored: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
        """Left join ``column`` onto stored rows from a lookup with at most one row per shard."""
        by_lane = (
            lookup.groupBy(expr(f"shard % {self._count} AS number"))
            .agg(
                expr(
                    f"map_from_entries(collect_list(struct(shard, {column}))) AS by_shard"
                )
            )
            .selectExpr(f"{self._names}[number] AS lane", "by_shard")
        )
        return stored.join(by_lane.hint("shuffle_hash"), "lane", "left").selectExpr(
            *stored.columns, f"try_element_at(by_shard, shard) AS {column}"
        )

    def visited(
        self, stored: DataFrame, probes: DataFrame, sort_cols: Sequence[str]
    ) -> CogroupedRows:
        """Cogroup every lane with every partition (*convoy*) of ``probes``.

        Each group holds stored rows followed by probe rows, both sorted by ``sort_cols``. Probe
        rows have the same columns as stored rows, except for ``lane``, and are partitioned by the
        first sort column. Each probe partition is written once and read by one task per lane. The
        Cartesian join only pairs partitions: its condition emits each row once per task.
        """
        n_probe_partitions = math.ceil(self._count / _LANES_PER_CONVOY)
        # Prepend a copy of each partition's first row as a sentinel that joins to the stored rows.
        is_first = f"monotonically_increasing_id() % {2**33} = 0"
        probe_side = (
            probes.repartition(self._count, sort_cols[0])
            .coalesce(n_probe_partitions)
            .sortWithinPartitions(*sort_cols)
            .selectExpr(
                "*", f"IF({is_first}, array(false, true), array(true)) AS visits"
            )
            .withColumn("visits", explode("visits"))
        )
        row_number = F.row_number().over(Window.partitionBy("lane").orderBy(*sort_cols))
        stored_side = (
            stored.withColumn("receives", row_number == 1)
            .alias("own")
            .hint("shuffle_replicate_nl")
        )
        merged_cols = (
            f"IF(visits, sent.{name}, own.{name}) AS {name}" for name in probes.columns
        )
        joined = probe_side.alias("sent").join(
            stored_side, expr("NOT visits OR receives")
        )
        return CogroupedRows(joined.selectExpr(*merged_cols, "visits"))
