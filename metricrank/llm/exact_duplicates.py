"""Exact deduplication using Patricia tries to select the id to keep for each distinct text.

The key for a text is its hash, its length and its full bytes. Each map task pre-aggregates
duplicates in a trie and spills the largest subtrees to the shuffle when the trie is full, so a text
with billions of duplicates is shuffled about once per task. The shuffle partitions by hash and
length, and a second trie merges the partial aggregates. Rows are then joined to their group on the
text's SHA-256, which avoids shuffling the text a second time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, struct, substring, unhex, xxhash64

from metricrank.llm.arrays import iter_rows
from metricrank.llm.frames import text_or_empty, wrap_rows
from metricrank.llm.radix_trie import RadixTrie
from metricrank.operators.skew import (
    lookup_join,
    repeat_rows,
    estimate_row_bytes,
    salted_join,
)
from metricrank.runtime import scratch_table, materialize_with_metrics

Normalizer = Callable[[Column], Column]
Entry = tuple[bytes, int | None, int]

TRIE_BYTES = 32 * 2**20
_KEEP_STRATEGIES = {"smallest": min, "largest": max}
_PREFIX_BYTES = 12
_OUTPUT_BYTES = 4 * 2**20
_ENTRIES_SCHEMA = "key BINARY, keep_id BIGINT, group_size BIGINT"
_ENTRY_ARROW_TYPE = pa.struct(
    {"key": pa.binary(), "keep_id": pa.int64(), "group_size": pa.int64()}
)


def exact_duplicate_groups(
    docs: DataFrame,
    *,
    keep: str = "smallest",
    normalize: Normalizer | None = None,
    trie_bytes: int = TRIE_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every input row.

    Texts are compared byte for byte after applying ``normalize``. Each group keeps its
    ``"smallest"`` or ``"largest"`` id; a null id is kept only if the group has no non-null id. Null
    and empty texts form one group. Repeated rows are all counted and returned, and exactly one row
    per group is marked ``kept``. ``trie_bytes`` limits per-task memory and does not affect the
    result.
    """
    content = _normalized_bytes(text_col, normalize)
    doc_id = col(id_col).cast("long")
    groups = _aggregate_duplicates(docs, doc_id, content, keep, trie_bytes)
    row_counts = docs.groupBy(
        doc_id.alias("doc_id"), _digest(content).alias("key")
    ).count()
    rows = repeat_rows(scratch_table(row_counts), "count")
    return salted_join(rows, groups, ["key"]).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AND copy_no = 1 AS kept",
        "lower(hex(key)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    keep: str = "smallest",
    normalize: Normalizer | None = None,
    trie_bytes: int = TRIE_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``exact_duplicate_groups`` marks as kept, with all input columns.

    Among rows with the same id and text, an arbitrary one is kept. Rows to drop are identified by
    their id and text hash. If those keys are small enough to broadcast, the remaining rows are not
    shuffled.
    """
    content = _normalized_bytes(text_col, normalize)
    doc_id = col(id_col).cast("long")
    row_key = struct(
        doc_id.alias("id"), xxhash64(text_or_empty(text_col)).alias("hash")
    )
    keep_key = struct(_digest(content).alias("key"), doc_id.alias("keep_id"))
    keys_to_keep = _aggregate_duplicates(
        docs, doc_id, content, keep, trie_bytes
    ).selectExpr("struct(key, keep_id) AS claim", "true AS owns")
    duplicates, metrics = materialize_with_metrics(
        docs.groupBy(keep_key.alias("claim"), row_key.alias("name"))
        .count()
        .join(keys_to_keep.hint("merge"), "claim", "left")
        .selectExpr(
            "name", "claim", "owns", "sum(count) OVER (PARTITION BY claim) AS n_claims"
        )
        .filter("owns IS NULL OR n_claims > 1"),
        scratch_table,
        n_names="count(*)",
        n_repeated="count(owns)",
    )
    rows = wrap_rows(docs, name=row_key)
    drop_keys = duplicates.select("name")
    deduped = lookup_join(
        rows, drop_keys, ["name"], "anti", metrics["n_names"] * estimate_row_bytes(4)
    ).select("row")
    if metrics["n_repeated"]:
        repeated = lookup_join(
            rows, duplicates.filter("owns").select("name", "claim"), ["name"]
        )
        deduped = deduped.union(repeated.dropDuplicates(["claim"]).select("row"))
    return deduped.select("row.*")


def _normalized_bytes(text_col: str, normalize: Normalizer | None) -> Column:
    text = text_or_empty(text_col)
    return (normalize(text) if normalize else text).cast("binary")


def _digest(content: Column) -> Column:
    return unhex(sha2(content, 256))


def _aggregate_duplicates(
    docs: DataFrame, doc_id: Column, content: Column, keep: str, trie_bytes: int
) -> DataFrame:
    """Materialize ``(key, keep_id, group_size)`` per distinct text, where ``key`` is its SHA-256."""
    if keep not in _KEEP_STRATEGIES:
        raise ValueError(
            f"keep must be one of {sorted(_KEEP_STRATEGIES)}, not {keep!r}"
        )
    choose_id = _KEEP_STRATEGIES[keep]

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[Entry]:
        trie = RadixTrie(choose_id)
        for key, row_id in iter_rows(batches, "key"):
            trie.insert(key, row_id)
            if trie.held_bytes > trie_bytes:
                yield from trie.spill(trie_bytes // 2)
        yield from trie.spill()

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[Entry]:
        trie, last_prefix = RadixTrie(choose_id), b""
        for key, keep_id, count in iter_rows(batches, "key"):
            # Keys are sorted by prefix, so all buffered subtrees are final once the prefix changes.
            if trie.held_bytes > trie_bytes and not key.startswith(last_prefix):
                yield from trie.spill()
            trie.insert(key, keep_id, count)
            last_prefix = key[:_PREFIX_BYTES]
        yield from trie.spill()

    def hash_keys(entries: Iterable[Entry]) -> Iterator[Entry]:
        for key, keep_id, count in entries:
            yield hashlib.sha256(key[_PREFIX_BYTES:]).digest(), keep_id, count

    hash_and_length = (
        "unhex(format_string('%016x%08x', xxhash64(content), length(content)))"
    )
    prefix = substring("key", 1, _PREFIX_BYTES)
    return scratch_table(
        docs.select(content.alias("content"), doc_id.alias("doc_id"))
        .selectExpr(f"concat({hash_and_length}, content) AS key", "doc_id")
        .mapInArrow(
            lambda batches: _to_batches(pre_aggregate(batches)), _ENTRIES_SCHEMA
        )
        .repartition(prefix)
        .sortWithinPartitions(prefix)
        .mapInArrow(
            lambda batches: _to_batches(hash_keys(merge_partials(batches))),
            _ENTRIES_SCHEMA,
        )
    )


def _to_batches(entries: Iterable[Entry]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for entry in entries:
        buffer.append(entry)
        buffer_bytes += len(entry[0])
        if buffer_bytes >= _OUTPUT_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, _ENTRY_ARROW_TYPE))
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, _ENTRY_ARROW_TYPE))
