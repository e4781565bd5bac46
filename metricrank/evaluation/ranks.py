"""Rank each held-out item against the items its user has not interacted with.

The input is *entries* ``(user_id, item_id, n_seen, n_held_out)``, as built by ``splits``. At most
one entry per pair has held-out rows. A pair is ranked if it is held out and not seen, both vectors
exist, and its user has at least one seen item. Its *competitors* are the catalog items that appear
in none of the user's entries and are at least as close to the user as the held-out item. The rank
is the number of competitors, so it starts at 0 and ties count against the item.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from metricrank.factors import Factors
from metricrank.functions.draws import keyed_hash, uniform_index
from metricrank.operators.numbering import add_global_index
from metricrank.operators.skew import lookup_join, settle, materialize_and_join
from metricrank.search.rivals import (
    COMPETITOR_SCHEMA,
    BallCatalog,
    CompetitorOptions,
    count_rivals,
)
from metricrank.search.tiles import (
    Tiles,
    columns_ddl,
    attach_excluded_ids,
    tile_capacity,
)

COUNTS_ONLY = CompetitorOptions(with_nearest=False)

_MAX_TARGETS_PER_LIST = 4096
_TARGET_STRUCT = "struct(id, bigint(n_held_out) AS n_rows)"
_TARGET_STRUCT_WITH_VECTOR = "struct(id, bigint(n_held_out) AS n_rows, features)"
_PROBE_AGGREGATES = "collect_list(target) AS targets", "max(n_seen) > 0 AS has_seen"
_IS_RANKABLE = "has_seen AND size(targets) > 0"


def heldout_ranks(
    entries: DataFrame,
    factors: Factors,
    key: str = "user_id",
    catalog: BallCatalog | None = None,
    rank_seen: bool = False,
    rivalry: CompetitorOptions = CompetitorOptions(),
) -> DataFrame:
    """Return ``(key, item_id, n_rows, distance, item_rank, nearest_rival)`` with exact ranks.

    ``nearest_rival`` is the distance to the nearest competitor, or null at rank 0. ``key`` is the
    join key between the entries and ``factors.users``. Calls that rank against the same items can
    share a ``catalog``. With ``rank_seen``, a held-out pair is ranked even if it is also seen.
    ``entries`` may also be the output of ``group_entries_by_user``.
    """
    catalog = catalog or BallCatalog.of(factors)
    is_grouped = "targets" in entries.columns
    if catalog.is_shared:
        if is_grouped:
            vectors = factors.users.select(key, "features").hint("merge")
            probes = entries.join(vectors, key).withColumnRenamed(key, "key")
        else:
            probes = _build_broadcast_probes(
                *_select_keyed_inputs(entries, factors, key),
                catalog,
                with_vectors=False,
            )
        competitor_counts = _count_competitors(
            catalog, probes, rivalry, skip_excluded=not rank_seen
        )
    else:
        queries, pairs = _select_keyed_inputs(
            _explode_entries(entries) if is_grouped else entries, factors, key
        )
        pairs = settle(pairs)
        probes = queries.join(
            _build_target_lists(pairs, catalog, rank_seen).hint("merge"), "key"
        )
        competitor_counts = catalog.count_across_regions(
            probes, pairs.select("key", "id"), rivalry
        )
    return competitor_counts.toDF(
        key, "item_id", "n_rows", "distance", "item_rank", "nearest_rival"
    )


def training_ranks(
    counts: DataFrame,
    factors: Factors,
    catalog: BallCatalog | None = None,
    rivalry: CompetitorOptions = CompetitorOptions(),
) -> DataFrame:
    """Rank every pair in ``pair_counts`` against its user's unused items, as in ``heldout_ranks``.

    ``counts`` may also be the output of ``group_counts_by_user``.
    """
    entries = counts
    if "targets" not in counts.columns:
        entries = counts.selectExpr("*", "n_rows AS n_seen", "n_rows AS n_held_out")
    return heldout_ranks(
        entries, factors, catalog=catalog, rank_seen=True, rivalry=rivalry
    )


def group_entries_by_user(entries: DataFrame, item_ids: DataFrame) -> DataFrame:
    """Group entries into ``(user_id, excluded, targets)`` for reuse across several models.

    Every model must have exactly the items in ``item_ids.id``, which must fit in a broadcast.
    """
    pairs = entries.selectExpr(
        "user_id AS key", "bigint(item_id) AS id", "n_seen", "n_held_out"
    )
    tiled_pairs = lookup_join(
        pairs, item_ids.selectExpr("id", "0L AS tile"), ["id"], "left"
    )
    return (
        _select_probe_columns(tiled_pairs, _TARGET_STRUCT)
        .groupBy(col("key").alias("user_id"))
        .agg(expr("collect_set(id) AS excluded"), *map(expr, _PROBE_AGGREGATES))
        .filter(_IS_RANKABLE)
        .drop("has_seen")
    )


def group_counts_by_user(counts: DataFrame) -> DataFrame:
    """Group ``pair_counts`` like ``group_entries_by_user``. The models must contain every item."""
    return (
        counts.groupBy("user_id")
        .agg(expr("collect_list(struct(bigint(item_id) AS id, n_rows)) AS targets"))
        .selectExpr("user_id", "CAST(array() AS ARRAY<BIGINT>) AS excluded", "targets")
    )


def _explode_entries(grouped_entries: DataFrame) -> DataFrame:
    """Flatten grouped entries. Every user gets at least one seen row, possibly with a null item."""
    seen = grouped_entries.selectExpr(
        "user_id",
        "explode_outer(excluded) AS item_id",
        "0L AS n_held_out",
        "1L AS n_seen",
    )
    return seen.union(grouped_entries.selectExpr("user_id", "inline(targets)", "0L"))


def sampled_heldout_ranks(
    entries: DataFrame, factors: Factors, sample_size: int = 200, seed: int = 42
) -> DataFrame:
    """Return ``(user_id, item_id, est_rank)``, estimated from at most ``sample_size`` items each.

    The catalog is shuffled and split into buckets of that size, and each user is assigned a random
    bucket. The competitor count in that bucket is scaled up to the full catalog, so the cost per
    user does not grow with the catalog, and a true rank of 0 stays 0.
    """
    shuffled = factors.items.selectExpr(
        "bigint(item_id) AS id",
        "features",
        f"{keyed_hash(seed, 'deal', 'item_id')} AS draw",
    )
    indexed_items, n_items = add_global_index(shuffled, "position", ["draw", "id"])
    n_buckets = max(1, math.ceil(n_items / sample_size))
    buckets = Tiles(
        indexed_items.selectExpr("*", f"position % {n_buckets} AS tile"),
        factors.rank,
        n_items,
    )

    user_bucket = uniform_index(keyed_hash(seed, "panel", "key"), n_buckets)
    queries, pairs = _select_keyed_inputs(entries, factors, "user_id")
    if buckets.is_shared:
        probes = _build_broadcast_probes(queries, pairs, buckets, with_vectors=True)
        probes = probes.withColumn("tile", expr(user_bucket))
        competitor_counts = _count_competitors(
            buckets, probes, COUNTS_ONLY, skip_excluded=True
        )
    else:
        pairs = settle(pairs)
        probes = attach_excluded_ids(
            queries.selectExpr("*", f"{user_bucket} AS tile"),
            buckets.locate(pairs.select("key", "id")).filter(f"tile = {user_bucket}"),
        )
        probes = probes.join(_build_target_lists(pairs, buckets), "key")
        competitor_counts = _count_competitors(buckets, probes, COUNTS_ONLY)
    bucket_size = f"({n_items + n_buckets - 1} - {user_bucket}) DIV {n_buckets}"
    return competitor_counts.selectExpr(
        "key AS user_id",
        "id AS item_id",
        f"bigint(rint(n_rivals * {n_items} / ({bucket_size}))) AS est_rank",
    )


def _select_keyed_inputs(
    entries: DataFrame, factors: Factors, key: str
) -> tuple[DataFrame, DataFrame]:
    return (
        factors.users.selectExpr(f"{key} AS key", "features"),
        entries.selectExpr(
            f"{key} AS key", "bigint(item_id) AS id", "n_seen", "n_held_out"
        ),
    )


def _count_competitors(
    tiles: Tiles,
    probes: DataFrame,
    rivalry: CompetitorOptions,
    skip_excluded: bool = False,
) -> DataFrame:
    kernel = partial(count_rivals, rivalry=rivalry, skip_excluded=skip_excluded)
    return tiles.scan(
        probes, kernel, f"{columns_ddl(probes, 'key')}, {COMPETITOR_SCHEMA}"
    )


def _build_broadcast_probes(
    queries: DataFrame, pairs: DataFrame, broadcast_tiles: Tiles, with_vectors: bool
) -> DataFrame:
    """Build one probe per key, listing its excluded (seen) items and its targets, in one shuffle.

    Both lists are bounded, as they hold distinct items from a catalog small enough to broadcast.
    """
    target_expr = _TARGET_STRUCT_WITH_VECTOR if with_vectors else _TARGET_STRUCT
    tiled_pairs = _select_probe_columns(
        broadcast_tiles.locate(pairs, "left", with_vectors), target_expr
    )
    return (
        attach_excluded_ids(queries, tiled_pairs, *_PROBE_AGGREGATES)
        .filter(_IS_RANKABLE)
        .drop("has_seen")
    )


def _select_probe_columns(tiled_pairs: DataFrame, target_expr: str) -> DataFrame:
    # Null out items without a vector, but keep their rows so they still count toward has_seen.
    return tiled_pairs.selectExpr(
        "key",
        "n_seen",
        "IF(tile IS NOT NULL AND n_seen > 0, id, NULL) AS id",
        f"IF(tile IS NOT NULL AND n_held_out > 0, {target_expr}, NULL) AS target",
    )


def _build_target_lists(
    pairs: DataFrame, tiles: Tiles, rank_seen: bool = False
) -> DataFrame:
    """Return ``(key, targets)`` including the target vectors, for ranking against any tile.

    A key with many targets has them hash-partitioned into several lists. Other keys get one list.
    """
    seen = pairs.filter("n_seen > 0")
    targets = pairs.filter("n_held_out > 0")
    if not rank_seen:
        targets = settle(
            targets.join(seen.select("key", "id").distinct(), ["key", "id"], "anti")
        )
    list_size = min(_MAX_TARGETS_PER_LIST, tile_capacity(pairs, tiles.rank))
    n_lists = f"IF(max(n_seen) > 0, ceil(count_if(n_held_out > 0) / {list_size}), 0) AS n_lists"
    list_counts = pairs.groupBy("key").agg(expr(n_lists)).filter("n_lists > 0")
    return (
        tiles.locate(
            materialize_and_join(targets, list_counts, ["key"]), with_vectors=True
        )
        .groupBy("key", expr("pmod(xxhash64(id), n_lists)"))
        .agg(expr(f"collect_list({_TARGET_STRUCT_WITH_VECTOR}) AS targets"))
        .select("key", "targets")
    )
