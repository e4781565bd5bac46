"""Streaming deduplication keeps each event once, expires state, and survives restarts and clock skew."""

import glob
import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from metricrank.runtime import create_small_df
from metricrank.sources.tables import SCHEMAS
from metricrank.streaming.screening import DeduplicationConfig, UsageDeduplicator

START = datetime(2024, 3, 1, tzinfo=timezone.utc)
DEDUP_CONFIG = DeduplicationConfig(slot_minutes=360, n_shards=2)


def at(hour):
    return None if hour is None else START + timedelta(hours=hour)


def deliver(spark, folder, rows):
    """Append ``(user, item, event hour, arrival hour)`` rows and restart the query to process them."""
    events = [
        (user, item, at(event_hour), at(arrival_hour))
        for user, item, event_hour, arrival_hour in rows
    ]
    landing_dir = f"{folder}/landing"
    schema = SCHEMAS["usage_log"]
    create_small_df(spark, events, schema).coalesce(2).write.parquet(
        landing_dir, mode="append"
    )
    stream_df = spark.readStream.schema(schema).parquet(landing_dir)
    query = UsageDeduplicator(spark, folder, DEDUP_CONFIG).start(stream_df)
    query.awaitTermination()
    return query


def outcomes(spark, folder):
    def to_hours(value):
        return (
            (value - START) / timedelta(hours=1)
            if isinstance(value, datetime)
            else value
        )

    rows = (
        UsageDeduplicator(spark, folder, DEDUP_CONFIG).outcomes().toArrow().to_pylist()
    )
    return Counter(tuple(map(to_hours, row.values())) for row in rows)


def test_deduplicates_across_restarts_and_tolerates_future_timestamps(spark, folder):
    deliver(
        spark,
        folder,
        [(1, 1, 5, 7), *[(1, 1, 5, 6)] * 2, (2, 2, 500, 7), (3, 3, 4, 29)],
    )
    deliver(
        spark, folder, [(1, 1, 5, 29), (1, 1, 6, 29), (None, 1, 5, 29), (3, 3, 4, 29)]
    )
    # Simulate a crash between writing a micro-batch and committing it, so Spark replays the batch.
    last_commit = max(glob.glob(f"{folder}/checkpoint/commits/*"))
    os.remove(last_commit)
    os.remove(f"{os.path.dirname(last_commit)}/.{os.path.basename(last_commit)}.crc")
    deliver(spark, folder, [(1, 1, 5, 30), (4, 4, None, 31), (4, 4, 400, 400)])
    deliver(spark, folder, [(2, 2, 500, 501), (5, 5, 10, 11)])
    assert outcomes(spark, folder) == {
        (1, 1, 5, 6, "kept"): 1,
        (1, 1, 6, 29, "kept"): 1,
        (1, 1, 5, 30, "late"): 1,
        (2, 2, 500, 7, "kept"): 1,
        (3, 3, 4, 29, "late"): 2,
        (4, 4, 400, 400, "kept"): 1,
        (None, 1, 5, 29, "incomplete"): 1,
        (4, 4, None, 31, "incomplete"): 1,
        (5, 5, 10, 11, "unchecked"): 1,
    }
    deduplicator = UsageDeduplicator(spark, folder, DEDUP_CONFIG)
    assert (deduplicator.result().count(), deduplicator.quarantine().count()) == (4, 6)


def test_state_stays_bounded_to_about_one_day(spark, folder):
    for week in range(2):
        hours = range(168 * week, 168 * (week + 1))
        query = deliver(
            spark,
            folder,
            [(user, 1, hour, hour) for hour in hours for user in range(3)],
        )
        # Each week adds 28 time slots, of which only five have not yet expired.
        assert (
            query.lastProgress["stateOperators"][0]["numRowsTotal"]
            == 5 * DEDUP_CONFIG.n_shards
        )
    assert outcomes(spark, folder).total() == 2 * 168 * 3


def test_restart_with_incompatible_config_is_rejected(spark, folder):
    UsageDeduplicator(spark, folder, DeduplicationConfig(n_shards=3))
    UsageDeduplicator(spark, folder)
    with pytest.raises(ValueError, match="n_shards=3"):
        UsageDeduplicator(spark, folder, DeduplicationConfig(n_shards=4))
