"""Stupid-backoff language-model scores (Brants et al., 2007), computed with distributed joins.

Each word scores ``count(n-gram) / count(context)`` for the longest observed n-gram ending at that
word, multiplied by ``discount`` for every context word dropped.

The model is never collected to a single node. Documents are exploded into n-grams, which are
aggregated into a hash-partitioned count table. The table is joined back to the exploded n-grams,
and the log scores are summed per document. A corpus has several n-grams per word, so one Spark row
per n-gram would be mostly overhead. Instead, each row holds a *run*: the sorted n-grams of one
block of documents in one partition, delta-encoded as varints.
``NgramCounts.rows`` and ``explode_ngrams`` expose both sides as plain rows for custom joins.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from metricrank.functions.bits import mix64
from metricrank.llm.arrays import (
    find,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_batches,
    is_run_start,
)
from metricrank.llm.frames import select_id_and_text
from metricrank.llm.varints import pack, pack_sorted, unpack, unpack_sorted
from metricrank.llm.words import (
    NON_ALPHANUMERIC,
    extend_ngram_hashes,
    hash_words,
    split_words,
)
from metricrank.runtime import scratch_table

_log = logging.getLogger(__name__)

BLOCK_WORDS = 1_000_000
KEY_BITS = 62
_MAX_COLLISION_RATE = 1e-4
_RUNS_SCHEMA = "part INT, block INT, grams BINARY, counts BINARY"
_SCORES_SCHEMA = "doc_id BIGINT, n_words BIGINT, n_unknown BIGINT, n_backoffs BIGINT, log10_score DOUBLE"


@dataclass(frozen=True)
class NgramLayout:
    """Key and partitioning scheme for the n-grams of a corpus of ``n_words`` words."""

    order: int
    key_bits: int
    n_words: int
    n_parts: int

    def order_of(self, gram_col: str) -> Column:
        """Extract the n-gram order (number of words) encoded in the key."""
        return (col(gram_col) % self.order + 1).cast("int").alias("order")


@dataclass(frozen=True)
class NgramCounts:
    """A language model stored as a ``(part, grams, counts)`` table, one run per hash partition."""

    table: DataFrame
    layout: NgramLayout

    def rows(self) -> DataFrame:
        """Return one ``(order, gram, count)`` row per n-gram."""

        def unpack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for runs in slice_batches(batches, "grams"):
                grams = unpack_sorted(runs["grams"])[0]
                counts = unpack(runs["counts"])[0]
                yield pa.record_batch({"gram": grams, "count": counts})

        unpacked = self.table.mapInArrow(unpack_runs, "gram BIGINT, count BIGINT")
        return unpacked.select(self.layout.order_of("gram"), "gram", "count")


def count_ngrams(
    corpus: DataFrame,
    order: int = 3,
    *,
    key_bits: int = KEY_BITS,
    block_words: int = BLOCK_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> NgramCounts:
    """Count all n-grams of up to ``order`` words in a corpus. Rows are not deduplicated.

    Text is split on non-alphanumeric ASCII characters, and ASCII letters are lowercased.
    ``block_words`` bounds the work per group of rows and does not affect scores. N-grams are keyed
    by a ``key_bits``-bit hash; fewer bits reduce shuffle size but cause more collisions.
    """
    blocks, layout = _blocks(
        select_id_and_text(corpus, id_col, text_col), order, key_bits, block_words
    )
    return NgramCounts(
        scratch_table(
            _aggregate_counts(_partition_ngrams(blocks, layout), min_count=1)
        ),
        layout,
    )


def backoff_scores(
    docs: DataFrame,
    model: NgramCounts,
    *,
    discount: float = 0.4,
    block_words: int = BLOCK_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each row with a model trained on another corpus, such as a trusted reference corpus.

    Returns ``doc_id``, ``n_words``, ``n_unknown`` (out-of-vocabulary words), ``n_backoffs``,
    ``log10_score`` (summed over the words) and ``perplexity``. The first words of a document use
    whatever context is available. A unigram scores ``count / (corpus words + 1)``, and an unknown
    word is treated as having a count of 1. A document with no words scores 0 and has a null
    perplexity. Ids are only passed through, so they may be null or duplicated.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    layout = model.layout
    blocks, _ = _blocks(texts, layout.order, layout.key_bits, block_words)
    return _score(
        blocks, _partition_ngrams(blocks, layout), model, discount, leave_out=False
    )


def leave_one_out_scores(
    docs: DataFrame,
    order: int = 3,
    *,
    discount: float = 0.4,
    key_bits: int = KEY_BITS,
    block_words: int = BLOCK_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each row like ``backoff_scores``, using the n-gram counts of all other rows.

    If a document's own n-grams were counted, it would never back off and junk would score highest.
    """
    blocks, layout = _blocks(
        select_id_and_text(docs, id_col, text_col), order, key_bits, block_words
    )
    runs = _partition_ngrams(blocks, layout)
    # Prune singleton n-grams: their leave-one-out count is 0 for the only row that contains them.
    model = NgramCounts(_aggregate_counts(runs, min_count=2), layout)
    return _score(blocks, runs, model, discount, leave_out=True)


def explode_ngrams(
    docs: DataFrame,
    layout: NgramLayout,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, position, order, gram)`` for n-grams ending at each 0-based word position."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            offsets, keys = _ngram_keys(batch, layout)
            columns = {"doc_id": batch["doc_id"].take(offsets_to_row_indices(offsets))}
            columns["position"] = _word_positions(offsets)
            yield from (
                pa.record_batch(columns | {"gram": key}).filter(key >= 0)
                for key in keys
            )

    texts = select_id_and_text(docs, id_col, text_col)
    exploded = texts.mapInArrow(
        explode_batches, "doc_id BIGINT, position BIGINT, gram BIGINT"
    )
    return exploded.select("doc_id", "position", layout.order_of("gram"), "gram")


def _blocks(
    texts: DataFrame, order: int, key_bits: int, block_words: int
) -> tuple[DataFrame, NgramLayout]:
    """Assign documents to blocks of about ``block_words`` words, consistently across retries."""
    if order < 1 or not 32 <= key_bits <= KEY_BITS:
        raise ValueError(
            f"order must be at least 1, and key_bits from 32 to {KEY_BITS}"
        )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            n_words = split_words(batch["text"], NON_ALPHANUMERIC).counts
            yield pa.record_batch({"draw": batch["draw"], "n_words": n_words})

    row_hash = xxhash64("doc_id", "text")
    totals = (
        texts.select(row_hash.alias("draw"), "text")
        .mapInArrow(count_words, "draw BIGINT, n_words BIGINT")
        .groupBy("draw", "n_words")
        .count()
        .selectExpr(
            "sum(count * n_words)", "sum(count)", "max((count - 1) * (n_words + 1))"
        )
    )
    n_words, n_rows, max_duplicate_words = (total or 0 for total in totals.first())
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil((n_words + n_rows) / block_words), n_cores)

    def assign_blocks(hash_col: Column) -> DataFrame:
        return texts.withColumn("block", pmod(hash_col, lit(n_blocks)).cast("int"))

    if order * n_words > _MAX_COLLISION_RATE * 2**key_bits:
        _log.warning(
            "key_bits=%d merges many n-grams of %d words; raise it", key_bits, n_words
        )
    layout = NgramLayout(order, key_bits, n_words, n_blocks)
    if max_duplicate_words <= block_words:
        return assign_blocks(row_hash), layout
    # Duplicate rows differ only by position, which is nondeterministic, so materialize the result.
    return scratch_table(assign_blocks(xxhash64(monotonically_increasing_id()))), layout


def _ngram_keys(
    texts: pa.Table, layout: NgramLayout
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the documents' word offsets and, per order, the key of the n-gram ending at each word.

    The key is -1 where the document has too few preceding words.
    """
    word_hashes, offsets = hash_words(texts["text"])
    positions = _word_positions(offsets)
    gram_hashes, keys = mix64(word_hashes), []
    for context_length in range(layout.order):
        if context_length:
            gram_hashes = extend_ngram_hashes(np.roll(gram_hashes, 1), word_hashes)
        key = (gram_hashes >> np.uint64(64 - layout.key_bits)).view(
            np.int64
        ) // layout.order
        key *= layout.order
        key += context_length
        key[positions < context_length] = -1
        keys.append(key)
    return offsets, keys


def _word_positions(offsets: np.ndarray) -> np.ndarray:
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def _count_distinct_ngrams(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = np.unique(np.concatenate(keys), return_counts=True)
    first_valid = np.searchsorted(grams, 0)
    return grams[first_valid:], counts[first_valid:]


def _partition_ngrams(blocks: DataFrame, layout: NgramLayout) -> DataFrame:
    """Count the n-grams within each block and emit one run per block and hash partition."""

    def build_runs(texts: pa.Table) -> pa.Table:
        grams, counts = _count_distinct_ngrams(_ngram_keys(texts, layout)[1])
        partition_ids = grams // math.ceil(2**layout.key_bits / layout.n_parts)
        run_starts = np.flatnonzero(is_run_start(partition_ids))
        offsets = np.append(run_starts, len(grams))
        return pa.table(
            {
                "part": partition_ids[run_starts].astype(np.int32),
                "block": pa.repeat(texts["block"][0], len(run_starts)),
                "grams": pack_sorted(grams, offsets),
                "counts": pack(counts, offsets),
            }
        )

    return blocks.groupBy("block").applyInArrow(build_runs, _RUNS_SCHEMA)


def _aggregate_counts(runs: DataFrame, min_count: int) -> DataFrame:
    """Build the count table. Runs are pre-aggregated, so even a hot key is shuffled once per block."""

    def sum_counts(partition: pa.Table) -> pa.Table:
        grams = unpack_sorted(partition["grams"])[0]
        counts = unpack(partition["counts"])[0]
        sort_order = np.argsort(grams)
        group_starts = np.flatnonzero(is_run_start(grams[sort_order]))
        totals = np.add.reduceat(counts[sort_order], group_starts)
        is_frequent = totals >= min_count
        offsets = np.array([0, is_frequent.sum()])
        return pa.table(
            {
                "part": partition["part"][:1],
                "grams": pack_sorted(
                    grams[sort_order[group_starts[is_frequent]]], offsets
                ),
                "counts": pack(totals[is_frequent], offsets),
            }
        )

    return runs.groupBy("part").applyInArrow(
        sum_counts, "part INT, grams BINARY, counts BINARY"
    )


def _join_counts(runs: DataFrame, count_table: DataFrame) -> DataFrame:
    """Left-join the runs to the count table, using a count of 0 for unmatched n-grams."""

    def join_partition(query_runs: pa.Table, model_runs: pa.Table) -> pa.Table:
        grams, offsets = unpack_sorted(query_runs["grams"])
        counts = np.append(unpack(model_runs["counts"])[0], 0)
        joined_counts = counts[find(unpack_sorted(model_runs["grams"])[0], grams)]
        return query_runs.select(["part", "block"]).append_column(
            "counts", pack(joined_counts, offsets)
        )

    cogrouped = runs.groupBy("part").cogroup(count_table.groupBy("part"))
    return cogrouped.applyInArrow(join_partition, "part INT, block INT, counts BINARY")


def _score(
    blocks: DataFrame,
    runs: DataFrame,
    model: NgramCounts,
    discount: float,
    leave_out: bool,
) -> DataFrame:
    if not 0 < discount <= 1:
        raise ValueError("discount must be above 0 and at most 1")
    layout = model.layout

    def score_block(texts: pa.Table, joined: pa.Table) -> pa.Table:
        offsets, keys = _ngram_keys(texts, layout)
        grams = _count_distinct_ngrams(keys)[0]
        doc_indices = offsets_to_row_indices(offsets)
        totals = np.append(unpack(joined.sort_by("part")["counts"])[0], 0)
        counts = (
            _lookup_counts(key, grams, totals, doc_indices if leave_out else None)
            for key in keys
        )
        corpus_words = layout.n_words - leave_out * np.diff(offsets)
        doc_scores = _sum_scores(counts, corpus_words, offsets, discount)
        return pa.table({"doc_id": texts["doc_id"], **doc_scores})

    cogrouped = blocks.groupBy("block").cogroup(
        _join_counts(runs, model.table).groupBy("block")
    )
    return cogrouped.applyInArrow(score_block, _SCORES_SCHEMA).selectExpr(
        "*", "pow(10, -try_divide(log10_score, n_words)) AS perplexity"
    )


def _lookup_counts(
    keys: np.ndarray,
    grams: np.ndarray,
    totals: np.ndarray,
    doc_indices: np.ndarray | None,
) -> np.ndarray:
    """Look up each n-gram's count, excluding its own document if ``doc_indices`` is given."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    counts = totals[find(grams, unique_keys)][inverse]
    if doc_indices is not None:
        seen_indices = np.flatnonzero(counts)
        sorted_pairs = np.sort(inverse[seen_indices] << 32 | seen_indices)
        word_indices = sorted_pairs & 0xFFFFFFFF
        group_starts = np.flatnonzero(
            is_run_start(sorted_pairs >> 32, doc_indices[word_indices])
        )
        in_doc_counts = np.diff(group_starts, append=len(word_indices))
        counts[word_indices] -= np.repeat(in_doc_counts, in_doc_counts)
    return counts


def _sum_scores(
    counts: Iterator[np.ndarray],
    corpus_words: np.ndarray,
    offsets: np.ndarray,
    discount: float,
) -> dict[str, np.ndarray]:
    """Aggregate scores per document, given the per-word n-gram counts for orders 1, 2, ..."""
    doc_indices = offsets_to_row_indices(offsets)
    positions = _word_positions(offsets)
    lower_order_count = next(counts)
    is_unknown = lower_order_count == 0
    ratio = np.maximum(lower_order_count, 1) / (corpus_words[doc_indices] + 1)
    matched = ~is_unknown
    backoffs = np.zeros(len(doc_indices), np.int64)
    for context_length, count in enumerate(counts, start=1):
        context_count = np.roll(lower_order_count, 1)
        # An n-gram's count can exceed its context's count only through a hash collision.
        matched &= (count > 0) & (count <= context_count)
        np.divide(count, context_count, out=ratio, where=matched)
        backoffs += ~matched & (positions >= context_length)
        lower_order_count = count
    n_backoffs = np.diff(lengths_to_offsets(backoffs)[offsets])
    log_ratios = np.bincount(doc_indices, np.log10(ratio), len(corpus_words))
    return {
        "n_words": np.diff(offsets),
        "n_unknown": np.diff(lengths_to_offsets(is_unknown)[offsets]),
        "n_backoffs": n_backoffs,
        "log10_score": log_ratios + n_backoffs * math.log10(discount),
    }
