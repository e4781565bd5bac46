"""Tests for ``Lanes``: one partition per task, with stored rows never shuffled or broadcast."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from metricrank.llm.lanes import Lanes, CogroupedRows
from tests.llm.corpus import get_exchange_columns


@pytest.fixture(scope="module")
def lanes(spark):
    return Lanes(spark, 5)


@pytest.fixture(scope="module")
def stored(spark, lanes):
    return lanes.store(spark.range(40).selectExpr("id % 10 AS shard", "id AS bulk"))


def test_attach_joins_shard_values_without_shuffling_stored_rows(spark, lanes, stored):
    lookup_df = spark.range(1, 8).selectExpr("id AS shard", "-id AS value")
    joined_df = lanes.attach(stored, lookup_df, "value").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    actual = sorted((row.bulk, row.value, row.task) for row in joined_df.collect())
    assert actual == [
        (n, -(n % 10) if 0 < n % 10 < 8 else None, n % 5) for n in range(40)
    ]
    assert all("bulk" not in columns for columns in get_exchange_columns(joined_df))


def test_each_partition_receives_its_stored_rows_then_all_probe_rows(
    spark, lanes, stored
):
    def collect_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"seen": [[n for batch in batches for n in batch["bulk"].to_pylist()]]}
        )

    probe_df = spark.range(3).selectExpr("-1 - id AS bulk")
    groups = lanes.visited(stored.drop("shard"), probe_df, ["bulk"])
    result_df = groups.applyInArrow(collect_values, "seen ARRAY<BIGINT>")
    expected = [[*range(n, 40, 5), -3, -2, -1] for n in range(5)]
    assert sorted(row.seen for row in result_df.collect()) == expected
    assert len(get_exchange_columns(result_df)) == 1


def test_probe_rows_are_shuffled_once_and_reach_every_partition_in_chunks(
    spark, lanes, stored, monkeypatch
):
    def collect_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"seen": [[n for batch in batches for n in batch["bulk"].to_pylist()]]}
        )

    monkeypatch.setattr("metricrank.llm.lanes._LANES_PER_CONVOY", 2, raising=False)
    probe_df = spark.range(30).selectExpr("-1 - id AS bulk")
    groups = lanes.visited(stored.drop("shard"), probe_df, ["bulk"])
    result_df = groups.applyInArrow(collect_values, "seen ARRAY<BIGINT>")
    assert get_exchange_columns(result_df) == [{"bulk"}]
    task_values = [row.seen for row in result_df.collect()]
    assert len(task_values) == 5 * 3
    pairs = sorted(
        (stored_id, probe_id)
        for values in task_values
        for stored_id in values[:8]
        for probe_id in values[8:]
    )
    assert pairs == [
        (stored_id, probe_id) for stored_id in range(40) for probe_id in range(-30, 0)
    ]


def test_stored_row_after_probe_row_raises(spark):
    groups = CogroupedRows(
        spark.range(3, numPartitions=1).selectExpr("id = 1 AS visits")
    )
    with pytest.raises(PythonException, match="after its visitors"):
        groups.applyInArrow(lambda batches: batches, "visits BOOLEAN").collect()
