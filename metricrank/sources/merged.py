"""A stored table with incremental upserts whose cost scales with the size of the load."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from metricrank.runtime import (
    RollingCheckpointer,
    get_parallelism,
    create_small_df,
    materialize_with_count,
    materialize_with_metrics,
)
from metricrank.sources.files import HadoopFiles
from metricrank.sources.versions import (
    BucketSpec,
    Version,
    VersionedFolder,
    union_bucketed,
)

# Default compaction threshold: rewrite at most this many stored rows per new row.
_STORED_PER_NEW_ROW = 32
# Matches Spark's bucket file names and captures the bucket id.
_BUCKET_FILE_PATTERN = re.compile(r"part-.*_(\d+)\..*parquet")


class _Segment(NamedTuple):
    """The live bucket files written by one merge, with their approximate row count."""

    version: str
    files: list[str]
    n_rows: float

    def split(self, buckets: Collection[int]) -> list[_Segment]:
        """Split into two segments: the files in ``buckets`` and the remaining files."""
        matched_files = {
            name
            for name in self.files
            if int(_BUCKET_FILE_PATTERN.fullmatch(name)[1]) in buckets
        }
        parts = sorted(matched_files), sorted(set(self.files) - matched_files)
        rows_per_file = self.n_rows / len(self.files)
        return [
            _Segment(self.version, files, rows_per_file * len(files)) for files in parts
        ]


class MergedTable:
    """A table bucketed by ``keys`` and updated by incremental upserts.

    ``combine`` reduces the stored and new rows for a set of keys to the rows to store, usually one
    per key. Its result must not depend on how the rows are batched. A merge shuffles only the
    incoming load and rewrites only the affected buckets.

    A load that is small relative to those buckets is written as a delta segment, and deltas
    accumulate until compaction is worthwhile. Until then, reads combine the segments within each
    bucket (merge-on-read). Compaction runs once there is one new row per ``stored_per_new_row``
    stored rows: a high value favours reads, and a low value favours frequent large loads.

    The caller's progress is committed atomically with the rows, so a failure can neither lose nor
    duplicate a load. The first merge fixes ``n_buckets``, which defaults to one per task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        n_buckets: int | None = None,
        stored_per_new_row: int = _STORED_PER_NEW_ROW,
    ):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._empty = create_small_df(spark, [], schema)
        self._keys, self._combine = tuple(keys), combine
        self._n_buckets = n_buckets or get_parallelism(spark)
        self._stored_per_new_row = stored_per_new_row

    def progress(self) -> dict[str, Any]:
        """Return the progress committed by the last merge, or an empty dict for a new table."""
        return self._facts()["progress"]

    def done_loads(self) -> list[str]:
        """Return the names of the loads committed by ``merge_once``."""
        return self.progress().get("loads", [])

    def read(self) -> DataFrame:
        """Return the current rows of the table."""
        segments = list(map(_Segment._make, self._facts()["segments"]))
        file_names = [name for segment in segments for name in segment.files]
        if len({_BUCKET_FILE_PATTERN.fullmatch(name)[1] for name in file_names}) < len(
            file_names
        ):
            return self._combined(list(map(self._bucketed, segments)))
        root = self._folder.path
        paths = [
            f"{root}/{segment.version}/rows/{name}"
            for segment in segments
            for name in segment.files
        ]
        return (
            self._spark.read.schema(self._empty.schema).parquet(*paths)
            if paths
            else self._empty
        )

    def merge(self, df: DataFrame, **progress: Any) -> None:
        """Upsert ``df`` and commit ``progress`` with it."""
        metadata = self._facts()
        checkpointer = RollingCheckpointer()
        segments = list(map(_Segment._make, metadata["segments"]))
        n_buckets = metadata["n_buckets"]
        updates, metrics = materialize_with_metrics(
            df.to(self._empty.schema),
            checkpointer.cut,
            n_rows="count(*)",
            buckets=f"collect_set(pmod(hash({', '.join(self._keys)}), {n_buckets}))",
        )
        to_compact, retained = _select_segments_to_compact(
            segments, self._stored_per_new_row, **metrics
        )
        bucketed_updates = updates.repartition(n_buckets, *self._keys)
        merged = self._combined([*map(self._bucketed, to_compact), bucketed_updates])
        # Retain replaced buckets until the next merge so that in-flight reads can finish.
        live_versions = [segment.version for segment in segments]
        with self._folder.replace(
            metadata | {"progress": progress}, live_versions
        ) as version:
            bucket_spec = BucketSpec(self._keys, self._keys, n_buckets)
            _, n_rows = materialize_with_count(
                merged, partial(version.write, "rows", buckets=bucket_spec)
            )
            file_names = HadoopFiles(self._spark, version.path).names(
                f"{version.path}/rows"
            )
            new_segment = _Segment(
                version.name,
                sorted(filter(_BUCKET_FILE_PATTERN.fullmatch, file_names)),
                n_rows,
            )
            version.facts["segments"] = [
                segment for segment in (*retained, new_segment) if segment.files
            ]
        checkpointer.discard()

    def merge_once(self, name: str, df: DataFrame) -> bool:
        """Merge a load idempotently by name. Return False if it was already merged."""
        merged_loads = self.done_loads()
        if name not in merged_loads:
            self.merge(df, loads=[*merged_loads, name])
        return name not in merged_loads

    def _facts(self) -> dict[str, Any]:
        version = self._folder.latest()
        defaults = {"n_buckets": self._n_buckets, "segments": [], "progress": {}}
        return version.facts if version else defaults

    def _bucketed(self, segment: _Segment) -> DataFrame:
        df = Version.at(self._spark, f"{self._folder.path}/{segment.version}").read()
        return df.filter(col("_metadata.file_name").isin(segment.files))

    def _combined(self, dfs: list[DataFrame]) -> DataFrame:
        return self._combine(union_bucketed(dfs)).select(self._empty.columns)


def _select_segments_to_compact(
    segments: list[_Segment], stored_per_new_row: int, n_rows: int, buckets: list[int]
) -> tuple[list[_Segment], list[_Segment]]:
    """Return the segments to compact and to retain for a load of ``n_rows`` in ``buckets``.

    A segment is compacted once enough newer rows have accumulated, together with all of those rows.
    """
    splits = [segment.split(set(buckets)) for segment in segments]
    compact_from, n_newer = len(segments), n_rows
    for i, (affected, _) in reversed(list(enumerate(splits))):
        if affected.files and affected.n_rows <= stored_per_new_row * n_newer:
            compact_from = i
        n_newer += affected.n_rows
    to_compact = [
        affected for affected, _ in reversed(splits[compact_from:]) if affected.files
    ]
    return to_compact, [
        *segments[:compact_from],
        *(unaffected for _, unaffected in splits[compact_from:]),
    ]
