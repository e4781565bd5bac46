"""Atomic table replacement using versioned folders.

Overwriting a folder deletes the old data before the new data exists, which loses both if the job
fails or was reading that folder. Instead, every write goes to a new subfolder and is committed by
writing a manifest last. Readers only see the latest committed version.

Only data written by the current run is ever deleted, and only after its replacement is complete.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metricrank.runtime import get_parallelism
from metricrank.sources.files import HadoopFiles

_MANIFEST_FILE = "_manifest.json"
_VERSION_NAME_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]{8}")
_DEFAULT_TABLE = "rows"

# Track this run's output: version names per versioned folder, and file names per unversioned one.
_versions_written_by_run: defaultdict[str, set[str]] = defaultdict(set)
_files_written_by_run: dict[str, set[str]] = {}


@dataclass(frozen=True)
class BucketSpec:
    """A bucketing layout that lets a table be joined on ``keys`` without a shuffle.

    There are ``count`` buckets, by default one per task, each sorted by ``order``. If ``shuffle``
    is False, every task writes its own files, which works best when each task has few keys.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    count: int | None = None
    shuffle: bool = True


def union_bucketed(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union identically bucketed tables by column name, preserving their bucketing.

    Columns are renamed to strip table qualifiers, which would stop Spark from preserving it.
    """
    columns = dfs[0].columns
    renamed_dfs = (
        df.select(columns).toDF(*(f"_{name}" for name in columns)) for df in dfs
    )
    return reduce(DataFrame.union, renamed_dfs).toDF(*columns)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through the catalog. Dropping an external table keeps its files.
    """
    name = f"metricrank_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass
class Version:
    """Named Parquet tables and JSON metadata (``facts``), committed and replaced as a unit."""

    spark: SparkSession
    path: str
    facts: dict[str, Any] = field(default_factory=dict)
    schemas: dict[str, Any] = field(default_factory=dict)
    clustering: dict[str, str] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Version:
        """Load the committed version in the subfolder ``path``, whether or not it is current."""
        manifest = json.loads(HadoopFiles(spark, path).read(f"{path}/{_MANIFEST_FILE}"))
        return cls(spark, path, **manifest)

    @property
    def name(self) -> str:
        """The name of this version's subfolder."""
        return self.path.rpartition("/")[2]

    def write(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        buckets: BucketSpec | None = None,
        **options: str,
    ) -> DataFrame:
        """Write a table, optionally partitioned or bucketed, and return the stored copy.

        ``options`` are passed to the Parquet writer.
        """
        path = f"{self.path}/{table}"
        if buckets is None:
            rows.write.options(**options).parquet(path, partitionBy=partition_by)
        else:
            n_buckets = buckets.count or get_parallelism(self.spark)
            keys = buckets.keys
            output_df = rows.repartition(n_buckets, *keys) if buckets.shuffle else rows
            writer = (
                output_df.write.options(**options)
                .bucketBy(n_buckets, *keys)
                .sortBy(*buckets.order)
            )
            with _temp_table_name(self.spark) as temp_table:
                writer.saveAsTable(
                    temp_table,
                    "parquet",
                    path=HadoopFiles(self.spark, path).qualified(path),
                )
            self.clustering[table] = (
                f"CLUSTERED BY ({', '.join(keys)}) INTO {n_buckets} BUCKETS"
            )
        self.schemas[table] = rows.schema.jsonValue()
        return self.read(table)

    def read(self, table: str = _DEFAULT_TABLE) -> DataFrame:
        """Read a table from this version."""
        path = f"{self.path}/{table}"
        schema = StructType.fromJson(self.schemas[table])
        if table not in self.clustering:
            return self.spark.read.schema(schema).parquet(path)
        table_ddl = (
            f"({schema.toNullable().toDDL()}) USING parquet {self.clustering[table]}"
        )
        sql_args = {"path": HadoopFiles(self.spark, path).qualified(path)}
        with _temp_table_name(self.spark) as temp_table:
            self.spark.sql(
                f"CREATE TABLE {temp_table} {table_ddl} LOCATION :path", sql_args
            )
            return self.spark.table(temp_table)

    def partitions(self, table: str) -> list[str]:
        """List a table's partition values as they appear in its partition folder names."""
        names = HadoopFiles(self.spark, self.path).names(f"{self.path}/{table}")
        return [name.partition("=")[2] for name in names if "=" in name]


class VersionedFolder:
    """A folder whose contents are replaced atomically. Supports one writer at a time.

    A superseded version is deleted only if this run wrote it. Versions from other runs may still
    have active readers, so they are left to the folder's retention policy.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = HadoopFiles(spark, path)
        self._own = _versions_written_by_run[self._files.qualified(self.path)]

    def latest(self) -> Version | None:
        """Return the latest committed version, or None. Incomplete versions are skipped."""
        for name in reversed(self._names()):
            if self._files.exists(f"{self.path}/{name}/{_MANIFEST_FILE}"):
                return Version.at(self.spark, f"{self.path}/{name}")
        return None

    def current(self) -> Version:
        """Return the latest committed version. Raises ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(
                f"nothing has been stored completely in {self.path}"
            )
        return version

    @contextmanager
    def replace(
        self, metadata: dict | None = None, keep: Collection[str] = ()
    ) -> Iterator[Version]:
        """Yield a new version and commit it if the block exits without an error.

        ``keep`` lists earlier versions to retain because the new one depends on them.
        """
        names = self._names()
        version_number = (
            int(_VERSION_NAME_PATTERN.fullmatch(names[-1])[1]) + 1 if names else 0
        )
        path = f"{self.path}/v{version_number:08d}-{uuid.uuid4().hex[:8]}"
        version = Version(self.spark, path, dict(metadata or {}))
        yield version
        manifest = {
            name: getattr(version, name) for name in ("facts", "schemas", "clustering")
        }
        self._files.create(
            f"{version.path}/{_MANIFEST_FILE}", json.dumps(manifest).encode()
        )
        self.discard_own(keep)
        self._own.add(version.name)

    def publish(
        self,
        rows: DataFrame,
        metadata: dict | None = None,
        partition_by: str | None = None,
        buckets: BucketSpec | None = None,
        **options: str,
    ) -> DataFrame:
        """Commit a new version containing a single table, and return the stored copy."""
        with self.replace(metadata) as version:
            return version.write(_DEFAULT_TABLE, rows, partition_by, buckets, **options)

    def discard_own(self, keep: Collection[str] = ()) -> None:
        """Delete the versions written by this run, except those listed in ``keep``."""
        for name in self._own.difference(keep):
            self._files.remove(f"{self.path}/{name}")
            self._own.remove(name)

    def _names(self) -> list[str]:
        return sorted(
            filter(_VERSION_NAME_PATTERN.fullmatch, self._files.names(self.path))
        )


@contextmanager
def replace_subfolders(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging folder whose subfolders then replace those of the same name in ``parent``.

    Use this for formats with fixed folder names. Existing data is untouched until the block exits
    without an error. An existing folder is then deleted if it contains exactly the files this run
    wrote. Otherwise it is kept intact and renamed to ``_superseded-...``, which readers ignore.
    """
    fs = HadoopFiles(spark, parent)
    write_id = uuid.uuid4().hex[:8]
    staging_dir = f"{parent}/_staging-{write_id}"
    yield staging_dir
    for name in fs.names(staging_dir):
        target = fs.qualified(f"{parent}/{name}")
        if _files_written_by_run.pop(target, None) == set(fs.names(target)):
            fs.remove(target)
        elif fs.exists(target):
            fs.rename(target, f"{parent}/_superseded-{write_id}-{name}")
        fs.rename(f"{staging_dir}/{name}", target)
        _files_written_by_run[target] = set(fs.names(target))
    fs.remove(staging_dir)


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Atomically create or replace the table at ``path``, and return the stored copy."""
    return VersionedFolder(rows.sparkSession, path).publish(rows)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest table published at ``path``."""
    return VersionedFolder(spark, path).current().read()
