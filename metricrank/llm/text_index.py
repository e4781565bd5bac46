"""A sharded BM25 index over a corpus, where each seed document is a query against every shard.

Each shard's inverted index is built where its texts are read and stores raw term frequencies.
Document frequencies are exact: shard vocabularies are aggregated by ranges of their 64-bit term
hashes, and each shard receives the corpus-wide document frequency of each of its terms, along with
a sequential term ID that compresses far better than the hash. During a search, each task loads the
shards of one lane and streams one subset of the query blocks against them. A final aggregation
across subsets selects the best-matching seed for each text.
"""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from metricrank.llm import varints
from metricrank.llm.arrays import to_binary_array, flatten_bytes, is_run_start
from metricrank.llm.bm25 import (
    BestSeedTracker,
    CorpusStats,
    Postings,
    SeedQueries,
    deserialize_arrays,
    serialize_arrays,
)
from metricrank.llm.lanes import LARGE_ROW_WRITE_OPTIONS, Lanes
from metricrank.llm.panels import build_panels
from metricrank.runtime import get_parallelism, scratch_table

_HASH_BYTES = 8
# Each term hash range holds about as many entries as the vocabularies of this many shards.
_SHARDS_PER_RANGE = 2


class TextIndex:
    """A searchable index over about ``n_shards`` shards, stored as ``(lane, shard, postings)``."""

    def __init__(
        self, shards: DataFrame, n_shards: int, lanes: Lanes, corpus_stats: CorpusStats
    ):
        n_ranges = max(
            get_parallelism(shards.sparkSession), n_shards // _SHARDS_PER_RANGE
        )
        lexicon = scratch_table(
            _build_lexicon(shards, n_ranges), **LARGE_ROW_WRITE_OPTIONS
        )
        self._shards = lanes.attach(shards, lexicon, "lexicon")
        self._lanes, self._corpus = lanes, corpus_stats

    def claims(self, seeds: DataFrame, texts: DataFrame, block_terms: int) -> DataFrame:
        """Return ``(key, seed, score)`` with the best-matching seed in each text's group.

        ``seeds`` and ``texts`` have columns ``(key, grp, shard, slot)``. Seeds are batched into
        blocks of about ``block_terms`` terms, which does not affect the result. Groups without a
        seed produce no rows.
        """
        corpus_stats = self._corpus

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            impacts_by_group = defaultdict(list)
            trackers_by_group = {}
            for row, stream in _reassemble_chunks(batches):
                if not row["visits"][0].as_py():
                    for group, keys, postings, doc_freqs in _read_shard_groups(
                        row, stream
                    ):
                        impacts_by_group[group].append(
                            (postings.impacts(doc_freqs, corpus_stats), keys)
                        )
                    continue
                group = row["grp"][0].as_py()
                if group in impacts_by_group:
                    trackers_by_group[group] = [
                        BestSeedTracker(*panel)
                        for panel in build_panels(impacts_by_group.pop(group))
                    ]
                if group in trackers_by_group:
                    queries = deserialize_arrays(SeedQueries, stream).unpacked()
                    for tracker in trackers_by_group[group]:
                        tracker.hear(queries)
            for tracker in chain.from_iterable(trackers_by_group.values()):
                yield pa.record_batch(tracker.winners())

        shards = self._listing(texts).selectExpr(
            "lane", "shard AS name", "bigint(NULL) AS grp", "own", "postings AS chunks"
        )
        null_metadata = lit(None).cast(shards.schema["own"].dataType)
        query_blocks = self._blocks(seeds, block_terms).withColumn("own", null_metadata)
        return (
            self._lanes.visited(
                _explode_chunks(shards), _explode_chunks(query_blocks), ["name", "n"]
            )
            .applyInArrow(
                search, "key BIGINT, seed BIGINT, score BIGINT, strength FLOAT"
            )
            .groupBy("key")
            .agg(expr("min(struct(-strength, seed ^ key, seed, score)) AS best"))
            .select("key", "best.seed", "best.score")
        )

    def _listing(self, texts: DataFrame) -> DataFrame:
        """Return the shards containing ``texts``, with those texts and the lexicon in ``own``."""
        texts_by_shard = texts.groupBy("shard").agg(
            expr("collect_list(struct(grp, slot, key)) AS texts")
        )
        return (
            self._lanes.attach(self._shards, texts_by_shard, "texts")
            .where("texts IS NOT NULL")
            .selectExpr("lane", "shard", "struct(texts, lexicon) AS own", "postings")
        )

    def _blocks(self, seeds: DataFrame, block_terms: int) -> DataFrame:
        """Build ``(name, grp, chunks)`` query blocks, reading each seed's terms from its shard."""
        corpus_stats = self._corpus

        def batch_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffers = defaultdict(list)
            for row, stream in _reassemble_chunks(batches):
                for group, keys, postings, doc_freqs in _read_shard_groups(row, stream):
                    terms, baseline_scores = postings.questions(doc_freqs, corpus_stats)
                    buffers[group].append(
                        pa.table(
                            {"key": keys, "terms": terms, "chance": baseline_scores}
                        )
                    )
                    if (
                        sum(table.nbytes for table in buffers[group])
                        >= _HASH_BYTES * block_terms
                    ):
                        yield _build_query_block(group, buffers.pop(group))
            for group, tables in buffers.items():
                yield _build_query_block(group, tables)

        shards = self._listing(seeds).selectExpr("own", "postings AS chunks")
        schema = "name BIGINT, grp BIGINT, chunks ARRAY<BINARY>"
        return _explode_chunks(shards).mapInArrow(batch_queries, schema)


def _build_query_block(group: int, query_tables: list[pa.Table]) -> pa.RecordBatch:
    """Serialize seed queries into a single row whose ``name`` is the first seed's key."""
    keys, terms, baseline_scores = pa.concat_tables(query_tables).columns
    queries = SeedQueries.of(
        keys.to_numpy(), terms, baseline_scores.to_numpy()
    ).packed()
    return pa.record_batch(
        {"name": queries.keys[:1], "grp": [group], "chunks": serialize_arrays(queries)}
    )


def _build_lexicon(shards: DataFrame, n_ranges: int) -> DataFrame:
    """Return ``(shard, lexicon)`` with each term's ID and corpus-wide document frequency.

    Term IDs increase in hash order. Each intermediate row holds one shard's terms for one hash
    range. A term has at most one entry per shard, no matter how many texts contain it.
    """

    def split_by_hash_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row, stream in _reassemble_chunks(batches):
            postings = deserialize_arrays(Postings, stream)
            range_ids = ((postings.terms >> 32) + 2**31) * n_ranges >> 32
            offsets = np.append(np.flatnonzero(is_run_start(range_ids)), len(range_ids))
            yield pa.record_batch(
                {
                    "shard": pa.repeat(row["shard"][0], len(offsets) - 1),
                    "part": range_ids[offsets[:-1]],
                    "terms": to_binary_array(postings.terms, offsets),
                    "here": varints.pack(postings.sizes, offsets),
                }
            )

    def aggregate_doc_freqs(rows: pa.Table) -> pa.Table:
        term_indices, _ = pd.factorize(
            flatten_bytes(rows["terms"])[0].view(np.int64), sort=True
        )
        shard_doc_freqs, offsets = varints.unpack(rows["here"])
        doc_freqs = np.bincount(term_indices, shard_doc_freqs).astype(np.int64)[
            term_indices
        ]
        term_ids = rows["part"][0].as_py() << 32 | term_indices
        return (
            rows.select(["shard", "part"])
            .append_column("serials", varints.pack_sorted(term_ids, offsets))
            .append_column("holders", varints.pack(doc_freqs, offsets))
        )

    return (
        _explode_chunks(shards.selectExpr("shard", "postings AS chunks"))
        .mapInArrow(
            split_by_hash_range, "shard BIGINT, part BIGINT, terms BINARY, here BINARY"
        )
        .groupBy("part")
        .applyInArrow(
            aggregate_doc_freqs,
            "shard BIGINT, part BIGINT, serials BINARY, holders BINARY",
        )
        .groupBy("shard")
        .agg(
            expr("sort_array(collect_list(struct(part, serials, holders))) AS lexicon")
        )
    )


def _explode_chunks(df: DataFrame) -> DataFrame:
    """Explode ``chunks`` into ``(n, chunk, is_last)`` rows, with the other columns on the last one.

    Passing a row to Python takes several times its size in off-heap memory, which would be too much
    for a whole shard. BIGINT columns are repeated on every row so that they can serve as sort keys.
    """
    column_types = {name: dtype for name, dtype in df.dtypes if name != "chunks"}
    passthrough_exprs = (
        name if dtype == "bigint" else f"IF(is_last, {name}, NULL) AS {name}"
        for name, dtype in column_types.items()
    )
    return (
        df.selectExpr("*", "size(chunks) AS n_chunks")
        .selectExpr(*column_types, "n_chunks", "posexplode(chunks) AS (n, chunk)")
        .withColumn("is_last", expr("n + 1 = n_chunks"))
        .selectExpr("n", "chunk", "is_last", *passthrough_exprs)
    )


def _reassemble_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, io.BytesIO]]:
    """Yield each row split by ``_explode_chunks``, with a stream of its concatenated chunks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    stream = io.BytesIO()
    for batch in batches:
        for i, is_last in enumerate(batch["is_last"].to_pylist()):
            stream.write(batch["chunk"][i].as_buffer())
            if is_last:
                stream.seek(0)
                yield batch.slice(i, 1), stream
                stream = io.BytesIO()


def _read_shard_groups(
    row: pa.RecordBatch, stream: io.BytesIO
) -> Iterator[tuple[int, np.ndarray, Postings, np.ndarray]]:
    """Yield ``(group, keys, postings, doc_freqs)`` for each group of a shard's selected texts."""
    texts, lexicon = (column.flatten() for column in row["own"].flatten())
    term_ids, _ = varints.unpack_sorted(lexicon.field("serials"))
    doc_freqs, _ = varints.unpack(lexicon.field("holders"))
    postings = deserialize_arrays(Postings, stream)._replace(terms=term_ids)
    groups, slots, keys = (column.to_numpy() for column in texts.flatten())
    order = np.lexsort((slots, groups))
    for indices in np.split(order, np.flatnonzero(is_run_start(groups[order]))[1:]):
        yield int(groups[indices[0]]), keys[indices], postings.only(
            slots[indices]
        ), doc_freqs
