"""Pack related documents into the same training sequences.

Each document first fills as many full context windows as it can. The rest is packed in rounds:

1. Seeds are sampled from the unpacked documents. Each queries every shard of a BM25 index with all
   of its terms.
2. A document retrieved by several seeds is assigned to the one that matches best (see ``bm25``).
3. Each seed starts a window, which its neighbours fill in score order. The document that overflows
   is split. Its remainder and any later neighbours stay unpacked. If a seed cannot fill its window,
   it stays unpacked along with all of its neighbours.

In the last round each seed keeps all of its neighbours, and the groups are concatenated and chunked
to minimise padding. Rounds shuffle only keys, lengths and seed terms. Tokens and postings are
stored once, partitioned by lane, and are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricrank.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    slice_batches,
    is_run_start,
)
from metricrank.llm.bm25 import CorpusStats, Postings, TermCounts, serialize_arrays
from metricrank.llm.frames import select_id_and_text
from metricrank.llm.lanes import Lanes
from metricrank.llm.text_index import TextIndex
from metricrank.llm.tokenizing import TextEncoder
from metricrank.operators.numbering import add_global_index, add_group_index
from metricrank.runtime import cut_lineage, materialize_with_metrics

# Caps the texts per shard: each text counts as at least 1 / _TEXTS_PER_SHARD of the shard size.
_TEXTS_PER_SHARD = 2**14
_TASK_BYTES = 128 * 2**20
# Before the last round, sample one seed per this many windows so that each has spare candidates.
_WINDOWS_PER_SEED = 2
# Rows are concatenated in groups (strips) of this size. Only a strip's last window can be partial.
_STRIP_ROWS = 2**16
# Each row of the stored corpus holds either a document or the postings of a shard.
_STORED_DOCS_SCHEMA = (
    "shard BIGINT, slot BIGINT, doc_id BIGINT, digest BIGINT, n_words BIGINT, doc_tokens BIGINT, "
    "ids BINARY, postings ARRAY<BINARY>"
)
_PIECES_SCHEMA = (
    "doc_id BIGINT, copy BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, "
    "sequence_id BIGINT, offset BIGINT, ids BINARY"
)
_DOCUMENT_COLUMNS = ("key", "copy", "shard", "slot")
_FILL_ORDER_COLUMNS = ("follows", "remoteness", "key")
# ``sequence_id % len(_WAYS)`` identifies the packing phase that produced the sequence.
_ALONE, _FILLED, _LAST_ROUND = _WAYS = range(3)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. ``tokenizer_file`` is read once and sent to the executors.

    ``end_id`` is appended to every document. More ``rounds`` leave less for the last round, whose
    windows may not start with their seed. Each shard indexes about ``shard_bytes`` of text and is
    queried in blocks of about ``block_terms`` seed terms. These two settings limit memory use and
    do not affect the results.
    """

    tokenizer_file: str
    end_id: int
    window: int = 4096
    rounds: int = 4
    shard_bytes: int = 16 * 2**20
    block_terms: int = 2**21

    def __post_init__(self) -> None:
        if min(self.window, self.rounds, self.shard_bytes, self.block_terms) < 1:
            raise ValueError(
                "window, rounds, shard_bytes and block_terms must be positive"
            )


class _UnpackedDocuments(NamedTuple):
    """Documents with ``n_left`` tokens still to pack from ``start``, and their total counts."""

    rows: DataFrame
    n_docs: int
    n_tokens: int


def pack_by_retrieval(
    docs: DataFrame,
    config: PackingConfig,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    Every token is in exactly one piece. A piece covers ``length`` of its document's ``doc_tokens``
    tokens, beginning at ``start``, and is placed in ``sequence_id`` at ``offset``. ``ids`` holds
    the token ids as little-endian uint32. An empty text produces only the end id, and long texts
    are indexed without truncation. Every row is packed, including those with a null id.

    Rows with the same id and text are numbered in ``copy``. A seed retrieves only rows with its own
    copy number, so a document is never its own neighbour. Ties are broken by hash, so the result
    does not depend on input order. Sequence ids are unique but not consecutive. The search is
    exact, so its cost is proportional to seeds times documents.
    """
    texts_df, n_tasks = _partition_for_tokenizing(
        select_id_and_text(docs, id_col, text_col), config.shard_bytes
    )
    lanes = Lanes(docs.sparkSession, n_tasks)
    stored_df = lanes.store(_tokenize_and_index(texts_df, n_tasks, config))
    metadata_df, metrics = materialize_with_metrics(
        stored_df.where("slot >= 0").drop("lane", "ids", "postings"),
        cut_lineage,
        n_docs="count(*)",
        n_words="coalesce(sum(n_words), 0)",
        n_shards="count_if(slot = 0)",
    )
    shards_df = stored_df.where("slot IS NULL").select("lane", "shard", "postings")
    corpus_stats = CorpusStats(metrics["n_docs"], metrics["n_words"])
    index = TextIndex(shards_df, metrics["n_shards"], lanes, corpus_stats)
    plans_df = (
        reduce(
            DataFrame.unionByName,
            _plan_pieces(_add_document_keys(metadata_df), index, config),
        )
        .groupBy("shard", "slot", "copy")
        .agg(
            expr(
                "sort_array(collect_list(struct(start, length, sequence_id, offset))) AS cuts"
            )
        )
        .groupBy("shard")
        .agg(expr("sort_array(collect_list(struct(slot, copy, cuts))) AS by_slot"))
    )
    return (
        lanes.attach(stored_df.where("slot >= 0"), plans_df, "by_slot")
        .selectExpr("doc_id", "doc_tokens", "ids", "by_slot[slot] AS own")
        .select("doc_id", "doc_tokens", "ids", "own.copy", "own.cuts")
        .mapInArrow(_slice_pieces, _PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, n_tokens, doc_offsets, ids)``, padded to ``window``."""
    padding = lit(pad_id.to_bytes(4, "little"))
    concatenated_ids = expr(
        "unhex(array_join(transform(parts, part -> hex(part.ids)), ''))"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "ids"))).alias("parts"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            col("parts.offset").alias("doc_offsets"),
            rpad(concatenated_ids, 4 * window, padding).alias("ids"),
        )
    )


def _partition_for_tokenizing(
    texts_df: DataFrame, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Return the repartitioned texts and the task count.

    Aims for full waves of tasks that are large enough to benefit from the tokenizer cache.
    """
    sizes_df = texts_df.groupBy(spark_partition_id()).agg(
        expr("sum(octet_length(text) + 1L) AS n")
    )
    n_bytes, max_bytes = sizes_df.selectExpr(
        "coalesce(sum(n), 1)", "coalesce(max(n), 1)"
    ).first()
    n_cores = texts_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil(n_bytes / (_TASK_BYTES * n_cores))
    n_tasks = min(n_tasks, math.ceil(n_cores * n_bytes / shard_bytes))
    is_balanced = max_bytes * n_tasks <= n_bytes
    return (
        texts_df.coalesce(n_tasks) if is_balanced else texts_df.repartition(n_tasks)
    ), n_tasks


def _tokenize_and_index(
    texts_df: DataFrame, n_tasks: int, config: PackingConfig
) -> DataFrame:
    """Build ``_STORED_DOCS_SCHEMA`` rows, storing token ids in the smallest dtype that fits."""
    tokenizer_json = Path(config.tokenizer_file).read_text(encoding="utf-8")
    schema = to_arrow_schema(StructType.fromDDL(_STORED_DOCS_SCHEMA))

    def build_batch(
        shard: int, n_rows: int, **columns: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        nulls = {field.name: pa.nulls(n_rows, field.type) for field in schema}
        return pa.record_batch(
            nulls | columns | {"shard": np.full(n_rows, shard)}, schema
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for local_shard, group in groupby(
            _assign_batches_to_shards(batches, config.shard_bytes), lambda x: x[0]
        ):
            encoder = encoder or TextEncoder(tokenizer_json)
            # Assign a task's shards to lanes round-robin to even out skew between tasks.
            shard = (
                local_shard * n_tasks
                + (TaskContext.get().partitionId() + local_shard) % n_tasks
            )
            term_counts, n_texts = [], 0
            for _, batch in group:
                ids, offsets = encoder.encode(batch["text"])
                ids = np.insert(ids, offsets[1:], config.end_id)
                n_tokens = np.diff(offsets) + 1
                downcast_ids = ids.astype(np.min_scalar_type(ids.max()))
                term_counts.append(TermCounts.of(batch["text"]))
                yield build_batch(
                    shard,
                    len(batch),
                    slot=n_texts + np.arange(len(batch)),
                    doc_id=batch["doc_id"],
                    digest=batch["digest"],
                    n_words=term_counts[-1].n_words,
                    doc_tokens=n_tokens,
                    ids=to_binary_array(downcast_ids, lengths_to_offsets(n_tokens)),
                )
                n_texts += len(batch)
            yield build_batch(
                shard, 1, postings=serialize_arrays(Postings.of(term_counts))
            )

    hashed_df = texts_df.selectExpr(
        "doc_id", "xxhash64(doc_id, text) AS digest", "binary(text) AS text"
    )
    return hashed_df.mapInArrow(encode_partition, _STORED_DOCS_SCHEMA)


def _assign_batches_to_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a task's texts into small batches and yield each with its task-local shard number."""
    bytes_seen = 0
    for batch in slice_batches(batches):
        sizes = pc.binary_length(batch["text"]).to_numpy()
        offsets = bytes_seen + lengths_to_offsets(
            np.maximum(sizes, shard_bytes // _TEXTS_PER_SHARD + 1)
        )
        local_shards = offsets[:-1] // shard_bytes
        bytes_seen = offsets[-1]
        boundaries = [*np.flatnonzero(is_run_start(local_shards)), len(batch)]
        for start, end in zip(boundaries, boundaries[1:]):
            yield int(local_shards[start]), batch.slice(start, end - start)


def _add_document_keys(metadata_df: DataFrame) -> DataFrame:
    """Add ``copy``, which numbers duplicates, and ``key``, a global index in hash order."""
    docs_df = metadata_df.drop("n_words")
    numbered_df = add_group_index(
        docs_df, "copy", ["digest", "doc_id"], ["shard", "slot"]
    )
    return add_global_index(numbered_df, "key", ["copy", "digest", "doc_id"])[0]


def _plan_pieces(
    docs_df: DataFrame, index: TextIndex, config: PackingConfig
) -> Iterator[DataFrame]:
    """Yield piece placements without token ids: single-document windows, then each round's."""
    window = config.window
    last_round = config.rounds - 1
    full_windows_expr = f"doc_tokens - doc_tokens % {window} AS length"
    placed_df, unpacked = _split_placed_and_remaining(
        docs_df.selectExpr(
            *_DOCUMENT_COLUMNS, "0L AS start", "doc_tokens AS n_left", full_windows_expr
        )
    )
    yield _concat_and_chunk(placed_df, "key", window, _ALONE)
    for round_index in range(last_round):
        if unpacked.n_tokens <= window:
            break
        assigned_df = _assign_to_seeds(
            unpacked, index, round_index, _WINDOWS_PER_SEED * window, config.block_terms
        )
        placed_df, unpacked = _split_placed_and_remaining(
            _fill_windows(assigned_df, window)
        )
        sequence_id_expr = f"seed * {len(_WAYS)} + {_FILLED} AS sequence_id"
        yield placed_df.selectExpr(
            "shard", "slot", "copy", "start", "length", sequence_id_expr, "offset"
        )
    if unpacked.n_tokens:
        assigned_df = _assign_to_seeds(
            unpacked, index, last_round, window, config.block_terms
        )
        ordered_df, _ = add_global_index(
            assigned_df, "place", ["seed", *_FILL_ORDER_COLUMNS]
        )
        yield _concat_and_chunk(
            ordered_df.withColumnRenamed("n_left", "length"),
            "place",
            window,
            _LAST_ROUND,
        )


def _assign_to_seeds(
    unpacked: _UnpackedDocuments,
    index: TextIndex,
    round_index: int,
    tokens_per_seed: int,
    block_terms: int,
) -> DataFrame:
    """Sample seeds and materialize each unpacked row with its assigned ``seed``.

    Seeds and unmatched rows use their own key as ``seed`` and have ``follows`` set to false.
    """
    stride = max(2, -(-tokens_per_seed * unpacked.n_docs // unpacked.n_tokens))
    is_seed = expr(f"(key + {round_index}) % {stride} = 0")
    docs_df = unpacked.rows
    search_df = unpacked.rows.withColumnRenamed("copy", "grp")
    matches_df = index.claims(
        search_df.where(is_seed), search_df.where(~is_seed), block_terms
    )
    return cut_lineage(
        docs_df.join(matches_df.hint("merge"), "key", "left").selectExpr(
            *docs_df.columns,
            "coalesce(seed, key) AS seed",
            "seed IS NOT NULL AS follows",
            "-score AS remoteness",
        )
    )


def _split_placed_and_remaining(df: DataFrame) -> tuple[DataFrame, _UnpackedDocuments]:
    """Materialize the rows and split each into ``length`` placed tokens and the rest of ``n_left``."""
    materialized_df, metrics = materialize_with_metrics(
        df,
        cut_lineage,
        n_docs="count_if(n_left > length)",
        n_tokens="coalesce(sum(n_left - length), 0)",
    )
    remaining_df = materialized_df.where("n_left > length").selectExpr(
        *_DOCUMENT_COLUMNS, "start + length AS start", "n_left - length AS n_left"
    )
    return materialized_df.where("length > 0"), _UnpackedDocuments(
        remaining_df, **metrics
    )


def _fill_windows(assigned_df: DataFrame, window: int) -> DataFrame:
    """Add each row's ``offset`` and ``length`` in its seed's window (length 0 unless it fills).

    Rows that share no term with their seed are not neighbours. Every row has at least one token, so
    only a seed's first ``window`` rows can contribute. Later rows are summed in separate partitions
    to avoid skew from a hot seed.
    """
    partition_clause = f"PARTITION BY seed, place DIV {window}"
    length_expr = f"greatest(0, least(offered, {window} - offset))"
    return (
        add_group_index(assigned_df, "place", ["seed"], _FILL_ORDER_COLUMNS)
        .selectExpr(
            "*", f"IF(place >= {window} OR remoteness <=> 0, 0, n_left) AS offered"
        )
        .selectExpr(
            "*",
            f"sum(offered) OVER ({partition_clause} ORDER BY place) - offered AS offset",
            f"sum(offered) OVER ({partition_clause}) >= {window} AS fills",
        )
        .selectExpr(
            *_DOCUMENT_COLUMNS,
            "start",
            "n_left",
            "seed",
            "offset",
            f"IF(fills, {length_expr}, 0) AS length",
        )
    )


def _concat_and_chunk(
    df: DataFrame, order_col: str, window: int, phase: int
) -> DataFrame:
    """Concatenate each row's ``length`` tokens by ``order_col`` and split at window boundaries."""
    start_expr = f"greatest(origin, n * {window})"
    end_expr = f"least(origin + length, (n + 1) * {window})"
    running_total_expr = f"sum(length) OVER (PARTITION BY strip ORDER BY {order_col})"
    windows_expr = f"sequence(origin DIV {window}, (origin + length - 1) DIV {window})"
    return (
        df.selectExpr("*", f"{order_col} DIV {_STRIP_ROWS} AS strip")
        .selectExpr("*", f"{running_total_expr} - length AS origin")
        .selectExpr("*", f"explode({windows_expr}) AS n")
        .selectExpr(
            "shard",
            "slot",
            "copy",
            f"start + {start_expr} - origin AS start",
            f"{end_expr} - {start_expr} AS length",
            f"(shiftleft(strip, 32) + n) * {len(_WAYS)} + {phase} AS sequence_id",
            f"{start_expr} % {window} AS offset",
        )
    )


def _slice_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice each document into pieces. Its ``cuts`` must cover all of its token ids in order."""
    for batch in slice_batches(batches, "ids"):
        encoded_docs = zip(batch["ids"].to_pylist(), batch["doc_tokens"].to_pylist())
        ids = np.concatenate(
            [
                np.frombuffer(buffer, f"u{len(buffer) // n}")
                for buffer, n in encoded_docs
            ]
        )
        start, length, sequence_id, offset = batch["cuts"].flatten().flatten()
        documents = batch.select(["doc_id", "copy", "doc_tokens"])
        doc_id, copy, doc_tokens = documents.take(
            pc.list_parent_indices(batch["cuts"])
        ).columns
        yield pa.record_batch(
            {
                "doc_id": doc_id,
                "copy": copy,
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens,
                "sequence_id": sequence_id,
                "offset": offset,
                "ids": to_binary_array(
                    ids.astype("<u4"), lengths_to_offsets(length.to_numpy())
                ),
            }
        )
