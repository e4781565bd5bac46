"""Sharding by weighted rendezvous hashing, using only Spark SQL functions.

Each shard gets the score ``weight / -ln(u)`` for a record, where ``u`` is a hash of the record key
and the shard ID, and the record goes to the highest-scoring shard. Keys are therefore distributed
in proportion to shard weight. Scores are independent of the other shards: adding a shard only moves
records into it, and removing one only moves the records it held.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    count,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from metricrank.llm.frames import hash_to_uniform, wrap_rows
from metricrank.runtime import scratch_table

Shards = int | Mapping[int, float]


def rendezvous_shard(key: Column, shards: Shards, seed: int = 0) -> Column:
    """Return a key's shard ID. ``shards`` is a count of equal shards or a map of ID to weight.

    Keys are hashed as strings, so widening an ID column's type does not change assignments. Null is
    a valid key. A shard with weight 0 gets no records, and ties go to the higher shard ID.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError("shard weights must be finite, not negative, and not all zero")
    candidates_sql = ", ".join(
        f"struct({int(shard)} AS shard, {float(weight)!r}D AS weight)"
        for shard, weight in weights.items()
        if weight
    )

    def score_shard(candidate: Column) -> Column:
        uniform = hash_to_uniform(
            xxhash64(lit(seed).cast("long"), key.cast("string"), candidate.shard)
        )
        return struct(
            (candidate.weight / -log(uniform)).alias("bid"),
            candidate.shard.alias("shard"),
        )

    return array_max(transform(expr(f"array({candidates_sql})"), score_shard)).shard


def assign_shards(
    records: DataFrame,
    shards: Shards,
    *,
    key_col: str = "doc_id",
    tie_cols: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, a gapless zero-based index within the shard.

    Slots are ordered by key hash, so reading a shard in slot order gives a pseudorandom order. Rows
    with the same key, including null, share a shard and get consecutive slots ordered by
    ``tie_cols``. Existing ``shard`` or ``slot`` columns are replaced. Slots are numbered per range
    partition, so neither a shard nor a skewed key has to fit in a single task.
    """
    key = col(key_col)
    key_hash = xxhash64(lit(seed).cast("long"), key.cast("string"))
    keyed_df = wrap_rows(
        records,
        shard=rendezvous_shard(key, shards, seed),
        place=struct(key_hash, key, *tie_cols),
        origin=spark_partition_id(),
    )
    sort_cols = ["shard", "place", "origin"]
    # Range boundaries are sampled, so materialize once to keep the counts and the result consistent.
    partitioned_df = scratch_table(
        keyed_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("row", "shard")
        .withColumns(
            {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy("shard").orderBy("part")
    # The data is sorted by shard, so there are fewer (shard, part) pairs than shards plus
    # partitions, which is small enough to broadcast.
    slot_offsets_df = (
        partitioned_df.groupBy("shard", "part")
        .agg(count("*").alias("n"), F.max("serial").alias("last"))
        .select(
            "shard",
            "part",
            (F.sum("n").over(cumulative_window) - 1 - col("last")).alias("shift"),
        )
    )
    passthrough_cols = [
        name for name in records.columns if name.lower() not in ("shard", "slot")
    ]
    return partitioned_df.join(broadcast(slot_offsets_df), ["shard", "part"]).select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "shard",
        (col("serial") + col("shift")).alias("slot"),
    )


def shard_moves(
    records: DataFrame,
    before: Shards,
    after: Shards,
    *,
    key_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return ``(key, from_shard, to_shard)`` for the records that move when resharding."""
    key = col(key_col)
    return records.select(
        key.alias("key"),
        rendezvous_shard(key, before, seed).alias("from_shard"),
        rendezvous_shard(key, after, seed).alias("to_shard"),
    ).filter("from_shard != to_shard")


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write records to a new directory, partitioned by ``shard`` with each file sorted by slot."""
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
