"""Tests for weighted rendezvous sharding against a pure-Python reference."""

import math
import re
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col

from metricrank.llm.sharding import (
    assign_shards,
    rendezvous_shard,
    shard_moves,
    write_shards,
)
from tests import brute_force
from tests.helpers import sorted_rows
from tests.llm.corpus import make_docs_df, get_executed_plan

WEIGHTS = {0: 1, 1: 3, 2: 0, 7: 4}


def reference_shard(key, weights):
    def score(shard):
        key_hash = brute_force.spark_hash(0, *([] if key is None else [str(key)]))
        shard_hash = xxhash.xxh64_intdigest(struct.pack("<i", shard), seed=key_hash)
        return weights[shard] / -math.log(((shard_hash >> 12) + 0.5) / 2**52)

    return max(weights, key=score)


def test_assigns_highest_scoring_shard_with_contiguous_slots(spark, folder):
    rows = (
        [(n, "t") for n in range(-2000, 2000)]
        + [(5, "again")] * 2000
        + [(None, None)] * 3
    )
    assigned_df = assign_shards(make_docs_df(spark, rows), WEIGHTS, tie_cols=["text"])
    actual = assigned_df.collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (*row, reference_shard(row[0], WEIGHTS)) for row in rows
    )
    sizes = Counter(row.shard for row in actual)
    expected_slots = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted(row[2:] for row in actual) == expected_slots
    key_counts = Counter(row.shard for row in actual if row.text == "t")
    assert [key_counts[s] for s in WEIGHTS] == pytest.approx(
        [500, 1500, 0, 2000], rel=0.12
    )
    assert not re.search("Python|Arrow|Pandas|RDD", get_executed_plan(assigned_df))
    write_shards(assigned_df, f"{folder}/shards")
    written_df = spark.read.parquet(f"{folder}/shards").select(*assigned_df.columns)
    assert sorted_rows(written_df) == sorted_rows(assigned_df)


def test_hot_key_slots_are_assigned_across_multiple_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assigned_df = assign_shards(
        session.range(4000, numPartitions=8).selectExpr("7 AS doc_id"), 3
    )
    assert len(assigned_df.inputFiles()) >= 4
    assert sorted(row.slot for row in assigned_df.collect()) == list(range(4000))


def test_resharding_minimizes_data_movement(spark):
    df = spark.range(25_000).toDF("doc_id")
    scale_out_counts = Counter(
        row.to_shard for row in shard_moves(df, 24, 25).collect()
    )
    assert scale_out_counts == {24: pytest.approx(1000, rel=0.12)}
    scale_in_moves_df = shard_moves(df, WEIGHTS, WEIGHTS | {1: 0})
    assert sorted_rows(scale_in_moves_df.select("from_shard").distinct()) == [(1,)]


@pytest.mark.parametrize("shards", [0, {0: 0}, {0: 1, 1: -1}])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(col("doc_id"), shards)
