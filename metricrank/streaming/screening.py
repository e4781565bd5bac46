"""Validate and deduplicate the collector's stream ``(user_id, item_id, used_at, arrived_at)``.

A usage event is identified by its user, item and usage time. The collector may deliver an event
more than once, so the job keeps the keys it has seen in state. A key can be evicted once any
further duplicate would be rejected as late anyway, which is determined by a watermark on arrival
time. Device clocks never advance the watermark, so a clock that runs ahead cannot make other rows
late, and its own events stay in state for as long as needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from metricrank.functions.dates import MICROS_PER_HOUR, MICROS_PER_MINUTE
from metricrank.sources.tables import SCHEMAS
from metricrank.sources.versions import VersionedFolder
from metricrank.streaming.jobs import StreamJob

_DEDUP_KEYS = ["user_id", "item_id", "used"]
# Pass timestamps to Python as epoch microseconds to avoid time zones and limits on the year.
_DELIVERY_SCHEMA = "user_id BIGINT, item_id BIGINT, used BIGINT, arrived BIGINT"


@dataclass(frozen=True)
class DeduplicationConfig:
    """Lateness thresholds and state partitioning. The values are fixed when a job first starts.

    Attributes:
        late_after_hours: A row is late if it arrives more than this long after its usage time.
        disorder_minutes: The watermark delay, or how far out of arrival order rows may be.
        slot_minutes: The length of a slot, a usage-time window whose events are stored and
            evicted together.
        n_shards: The number of hash shards per slot, by default one per core. A shard takes 24
            bytes per event and is rewritten whenever it grows, so keep it on the order of ten
            thousand events.
    """

    late_after_hours: int = 24
    disorder_minutes: int = 60
    slot_minutes: int = 180
    n_shards: int | None = None

    def __post_init__(self) -> None:
        has_negative_delay = min(self.late_after_hours, self.disorder_minutes) < 0
        if (
            has_negative_delay
            or self.slot_minutes < 1
            or self.n_shards is not None
            and self.n_shards < 1
        ):
            raise ValueError(
                "delays must not be negative, and slots and shards must be positive"
            )


class UsageDeduplicator(StreamJob):
    """Keeps the first on-time record of each usage event and quarantines rejected rows.

    A row is 'incomplete' if it contains a null. Whether it is 'late' depends only on its own two
    timestamps. If the stream is further out of order than allowed, an on-time row may arrive after
    its slot's state has been evicted. It is then quarantined as 'unchecked' rather than kept or
    dropped. The outcomes are partitions of a single file sink, so one commit covers both the
    output table and the quarantine.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        screening: DeduplicationConfig = DeduplicationConfig(),
    ):
        super().__init__(spark, folder)
        config_store = VersionedFolder(spark, f"{folder}/screening")
        if config_store.latest() is None:
            n_shards = screening.n_shards or spark.sparkContext.defaultParallelism
            with config_store.replace() as version:
                version.facts = asdict(replace(screening, n_shards=n_shards))
        self._screening = saved_config = DeduplicationConfig(
            **config_store.current().facts
        )
        if (
            replace(screening, n_shards=screening.n_shards or saved_config.n_shards)
            != saved_config
        ):
            raise ValueError(f"the state in {folder} was built for {saved_config}")

    def result(self) -> DataFrame:
        """Return ``(user_id, item_id, used_at, arrived_at)``, with one row per usage event."""
        return self.outcomes().where("outcome = 'kept'").drop("outcome")

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows, including duplicates, with their ``outcome``."""
        return self.outcomes().where("outcome != 'kept'")

    def outcomes(self) -> DataFrame:
        """Return both the kept and the quarantined rows."""
        schema = f"{SCHEMAS['usage_log']}, outcome STRING"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/table")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        max_delay_micros = self._screening.late_after_hours * MICROS_PER_HOUR
        events_df = stream_df.selectExpr(
            "bigint(user_id) AS user_id",
            "bigint(item_id) AS item_id",
            "unix_micros(used_at) AS used",
            "unix_micros(arrived_at) AS arrived",
        )
        has_null = " OR ".join(f"{name} IS NULL" for name in events_df.columns)
        reject_reason = f"""CASE WHEN {has_null} THEN 'incomplete'
                    WHEN arrived - used > {max_delay_micros} THEN 'late' END"""
        rejected_df = events_df.selectExpr("*", f"{reject_reason} AS outcome").where(
            "outcome IS NOT NULL"
        )
        output_df = self._first_deliveries(
            events_df.where(f"{reject_reason} IS NULL")
        ).union(rejected_df)
        writer = output_df.selectExpr(
            "user_id",
            "item_id",
            "timestamp_micros(used) AS used_at",
            "timestamp_micros(arrived) AS arrived_at",
            "outcome",
        ).writeStream.format("parquet")
        return writer.partitionBy("outcome").option("path", f"{self.folder}/table")

    def _first_deliveries(self, on_time_df: DataFrame) -> DataFrame:
        screening = self._screening
        # Spark drops rows older than the watermark, so emit each row twice: once with its arrival
        # time to advance the watermark, and once with a null event time, which is never dropped.
        return (
            on_time_df.mapInArrow(_deduplicate_batches, _DELIVERY_SCHEMA)
            .selectExpr(
                "*",
                f"used - pmod(used, {screening.slot_minutes * MICROS_PER_MINUTE}) AS slot",
                f"pmod(xxhash64({', '.join(_DEDUP_KEYS)}), {screening.n_shards}) AS shard",
                "explode(array(timestamp_micros(arrived), NULL)) AS clock",
            )
            .withWatermark("clock", f"{screening.disorder_minutes} minutes")
            .where("clock IS NULL")
            .groupBy("slot", "shard")
            .applyInPandasWithState(
                partial(_deduplicate_slot, screening=screening),
                f"{_DELIVERY_SCHEMA}, outcome STRING",
                "uses BINARY",
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
        )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep each event's earliest arrival per Arrow batch, so duplicates do not skew one task."""
    for batch in batches:
        deduplicated = (
            pa.table(batch)
            .group_by(_DEDUP_KEYS, use_threads=False)
            .aggregate([("arrived", "min")])
        )
        yield from deduplicated.rename_columns({"arrived_min": "arrived"}).to_batches()


def _deduplicate_slot(
    key: tuple[int, int],
    frames: Iterator[pd.DataFrame],
    state: GroupState,
    screening: DeduplicationConfig,
) -> Iterator[pd.DataFrame]:
    """Yield the earliest arrival of each event not yet in the state of this slot and shard."""
    if state.hasTimedOut:
        state.remove()
        return
    columns = [*_DEDUP_KEYS, "arrived"]
    rows = np.concatenate(
        [np.column_stack([frame[name] for name in columns]) for frame in frames]
    )
    rows = rows[np.argsort(rows[:, -1], kind="stable")]
    seen_keys = np.frombuffer(state.get[0] if state.exists else b"", "<i8").reshape(
        -1, len(_DEDUP_KEYS)
    )
    all_keys = np.concatenate([seen_keys, rows[:, :-1]])
    # The sort is stable, so among equal keys the one from state comes first, then the earliest row.
    order = np.lexsort(all_keys.T)
    unique_idx = order[
        np.append(True, (all_keys[order[1:]] != all_keys[order[:-1]]).any(axis=1))
    ]

    ttl_micros = (
        screening.slot_minutes * MICROS_PER_MINUTE
        + screening.late_after_hours * MICROS_PER_HOUR
    )
    expiry_ms = (int(key[0]) + ttl_micros) // 1000
    watermark_ms = state.getCurrentWatermarkMs()
    # A watermark of 0 means that none has been set yet, and timeout timestamps must be positive.
    is_expired = not state.exists and watermark_ms > max(expiry_ms, 1)
    if not is_expired:
        state.update((all_keys[unique_idx].astype("<i8").tobytes(),))
        state.setTimeoutTimestamp(max(expiry_ms, watermark_ms, 1))
    new_events = dict(
        zip(columns, rows[unique_idx[unique_idx >= len(seen_keys)] - len(seen_keys)].T)
    )
    yield pd.DataFrame(new_events | {"outcome": "unchecked" if is_expired else "kept"})
