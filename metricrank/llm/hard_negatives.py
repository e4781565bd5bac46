"""Hard negative mining: find rows with a different label that score almost as high as a positive.

Vectors are quantized to integers, so scores and ties are exact. They are stored as bit planes and
scored with ``four_russians``. The search has two passes: the first finds positives within the
anchor's label, and the second finds vectors with other labels that score just below each positive.
Both passes cogroup size-bounded anchor blocks with size-bounded vector shards, and each task emits
only the top k candidates per shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr

from metricrank.llm.four_russians import (
    inner_products,
    pack_planes,
    read_planes,
    unpack_planes,
)
from metricrank.operators.numbering import top_k_per_group
from metricrank.operators.skew import lookup_join, measure_table_bytes
from metricrank.runtime import cut_lineage, get_parallelism, scratch_table

# If two vectors have squared norms below this bound, their inner product is below it too.
_SCORE_BOUND = 2**62
_ANCHORS_PER_TABLE = 128
_MIN_SHARD_VECTORS = 512
_CANDIDATE_COLUMNS = ("anchor_id", "positive_id", "positive_score", "id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Selection and partitioning settings for hard negative mining.

    Each component ``x`` is quantized to ``floor(scale * x)``. A negative must score between
    ``least_percent`` and ``most_percent`` (inclusive) of its positive's score: lower scores give
    little training signal, and higher ones are likely to be mislabelled. A task holds
    ``shard_vectors`` vectors and ``block_anchors`` anchors; these sizes do not affect the result.
    """

    n_positives: int = 5
    n_negatives: int = 5
    least_percent: int = 80
    most_percent: int = 100
    scale: int = 256
    shard_vectors: int = 2**16
    block_anchors: int = 2**14

    def __post_init__(self) -> None:
        counts = (
            self.n_positives,
            self.n_negatives,
            self.shard_vectors,
            self.block_anchors,
        )
        if min(self.scale, *counts) < 1:
            raise ValueError("the scale and all counts must be positive")
        if not 0 <= self.least_percent <= self.most_percent < 200:
            raise ValueError("the percentages must ascend, from 0 to less than 200")


def mine_hard_negatives(
    anchors: DataFrame,
    vectors: DataFrame,
    config: MiningConfig = MiningConfig(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    An anchor's positives are the top-scoring vectors with the same label and a different id. Each
    positive's negatives are the top-scoring vectors with other labels within its score band, ranked
    from 1. Candidates are ordered by descending inner product, with ties broken by the smaller id.
    Fewer rows are returned if there are too few candidates, and none for a positive whose band is
    empty, such as one with a negative score.

    Rows with a null id, label or vector are ignored, as are vectors with a null or non-finite
    component or a quantized norm of 2^31 or more. Only vectors of the same dimension are compared.
    Rows are deduplicated by id, keeping the first when ordered by label (as a string) and vector.
    """
    packed_anchors, packed_vectors = (
        _quantize_and_pack(
            df.select(col(id_col).cast("long"), label_col, vector_col), config.scale
        )
        for df in (anchors, vectors)
    )
    vectors_per_task = math.ceil(
        packed_vectors.count() / get_parallelism(vectors.sparkSession)
    )
    shard_size = min(config.shard_vectors, max(vectors_per_task, _MIN_SHARD_VECTORS))

    def search_top_k(queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        candidates = _search(
            queries, packed_vectors, k, same_label, shard_size, config.block_anchors
        )
        return top_k_per_group(
            candidates, ["anchor_id", "positive_id"], ["score DESC", "id"], k
        )

    unbounded_band = (
        f"struct(id, 0L AS score, {-_SCORE_BOUND}L AS low, {_SCORE_BOUND}L AS high)"
    )
    positive_queries = packed_anchors.selectExpr(
        "*", f"array({unbounded_band}) AS bands"
    )
    low = f"bigint(ceil(CAST(score AS DECIMAL(19)) * {config.least_percent} / 100)) AS low"
    high = f"bigint(floor(CAST(score AS DECIMAL(19)) * {config.most_percent} / 100)) AS high"
    bands = (
        search_top_k(positive_queries, config.n_positives, same_label=True)
        .groupBy("anchor_id")
        .agg(expr(f"collect_list(struct(id, score, {low}, {high}))"))
        .toDF("id", "bands")
    )
    negative_queries = cut_lineage(packed_anchors.join(bands.hint("merge"), "id"))
    return search_top_k(
        negative_queries, config.n_negatives, same_label=False
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "place AS rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantize_and_pack(df: DataFrame, scale: int) -> DataFrame:
    """Deduplicate and pack valid ``(id, label, vector)`` rows as ``(id, label, dims, planes)``."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["dims"].to_numpy()
            for dims in np.unique(lengths):
                group = batch.filter(lengths == dims)
                values = np.asarray(group["vector"].flatten(), float).reshape(
                    len(group), dims
                )
                planes = pack_planes(np.floor(scale * values).astype(np.int64))
                yield group.drop_columns("vector").append_column("planes", planes)

    # The norm check also filters out vectors with a null, NaN or infinite component.
    squared_norm = (
        f"aggregate(vector, 0D, (total, x) -> total + pow({scale}D * abs(x) + 1, 2))"
    )
    valid_rows = (
        df.toDF("id", "label", "vector")
        .filter(
            f"id IS NOT NULL AND label IS NOT NULL AND {squared_norm} < {_SCORE_BOUND}D"
        )
        .selectExpr("id", "string(label) AS label", "size(vector) AS dims", "vector")
    )
    deduped = top_k_per_group(valid_rows, ["id"], ["label", "vector"], 1).drop("place")
    schema = "id BIGINT, label STRING, dims INT, planes BINARY"
    return scratch_table(deduped.mapInArrow(pack_batches, schema))


def _search(
    anchors: DataFrame,
    vectors: DataFrame,
    k: int,
    same_label: bool,
    shard_size: int,
    block_size: int,
) -> DataFrame:
    """Return the top ``k`` vectors per shard for each score band in the anchors' ``bands``.

    Shards and blocks are assigned by id hash, so a skewed label is split like any other.
    """
    keys = ["dims", "label"] if same_label else ["dims"]
    shard_counts = vectors.groupBy(keys).agg(
        expr(f"ceil(count(*) / {shard_size}) AS n_shards")
    )
    block_counts = anchors.groupBy(keys).agg(
        expr(f"ceil(count(*) / {block_size}) AS n_blocks")
    )
    grid = cut_lineage(shard_counts.join(block_counts.hint("merge"), keys))
    grid_bytes = measure_table_bytes(grid)
    cell_keys = [*keys, "shard", "block"]
    n_tasks = get_parallelism(vectors.sparkSession)

    def group_by_cell(
        df: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        replicated = lookup_join(df, grid, keys, table_bytes=grid_bytes).selectExpr(
            *df.columns,
            f"pmod(xxhash64(id), n_{hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0L, n_{replicate_axis}s - 1)) AS {replicate_axis}",
        )
        return replicated.repartition(n_tasks, *cell_keys).groupBy(cell_keys)

    def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        candidates = [np.empty((len(_CANDIDATE_COLUMNS), 0), np.int64)]
        if len(block) and len(shard):
            candidates += _search_shard(block, shard.sort_by("id"), k, same_label)
        return pa.table(dict(zip(_CANDIDATE_COLUMNS, np.hstack(candidates))))

    cogrouped = group_by_cell(anchors, "block", "shard").cogroup(
        group_by_cell(vectors, "shard", "block")
    )
    return cogrouped.applyInArrow(
        search_cell, ", ".join(f"{name} BIGINT" for name in _CANDIDATE_COLUMNS)
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, same_label: bool
) -> Iterator[np.ndarray]:
    """Yield ``_CANDIDATE_COLUMNS`` for each batch of anchors. The shard must be sorted by id."""
    dims = shard["dims"][0].as_py()
    ids = shard["id"].to_numpy()
    planes = read_planes(shard["planes"], dims)
    all_labels = pa.chunked_array(
        shard["label"].chunks + block["label"].chunks
    ).combine_chunks()
    shard_labels, anchor_labels = np.split(
        all_labels.dictionary_encode().indices.to_numpy(), [len(shard)]
    )
    for start in range(0, len(block), _ANCHORS_PER_TABLE):
        anchors = block.slice(start, _ANCHORS_PER_TABLE)
        candidates = []
        all_scores = inner_products(
            unpack_planes(read_planes(anchors["planes"], dims)), planes
        )
        anchor_rows = anchors.select(["id", "bands"]).to_pylist()
        for anchor, label, scores in zip(
            anchor_rows, anchor_labels[start:], all_scores
        ):
            is_eligible = (ids != anchor["id"]) & (
                (shard_labels == label) == same_label
            )
            for band in anchor["bands"]:
                is_in_band = (scores >= band["low"]) & (scores <= band["high"])
                indices = np.flatnonzero(is_eligible & is_in_band)
                for row in indices[_top_k_indices(scores[indices], k)]:
                    candidates.append(
                        (anchor["id"], band["id"], band["score"], ids[row], scores[row])
                    )
        yield np.array(candidates, np.int64).reshape(-1, len(_CANDIDATE_COLUMNS)).T


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    top_indices = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return top_indices[np.argsort(-scores[top_indices], kind="stable")[:k]]
