"""Read and write a tokenized corpus as compressed files sorted by document ID.

The corpus is range-partitioned by ID, and each task writes one partition as a file of blocks. A
block holds whole documents, resets the compression model and has its own checksums (see
``token_blocks``), so blocks can be read in parallel and corruption is isolated to a single block.
The files are Parquet with one row per block, which lets Spark commit them on any file system and
skip blocks by ID range.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    length,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricrank.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    slice_batches,
    is_run_start,
)
from metricrank.llm.frames import select_id_and_text
from metricrank.llm.token_blocks import (
    CorruptBlockError,
    DocumentBatch,
    decode_block,
    encode_block,
)
from metricrank.llm.tokenizing import TextEncoder
from metricrank.operators.skew import lookup_join, estimate_row_bytes
from metricrank.sources.versions import VersionedFolder

_BLOCKS_SCHEMA = (
    "file_no INT, offset BIGINT, n_docs BIGINT, n_tokens BIGINT, least_id BIGINT, "
    "greatest_id BIGINT, block BINARY"
)
_BLOCK_METADATA_COLUMNS = ("start", "n_docs", "n_tokens", "least_id", "greatest_id")
# Rows are megabytes in size and already compressed. Keep row groups small, as readers buffer them.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 * 2**20),
}


@dataclass(frozen=True)
class TokenFormat:
    """Write options for token files. ``tokenizer_file`` is read once and sent to the executors.

    ``end_id`` is appended to every document. A block holds about ``block_tokens`` tokens: larger
    blocks compress better, while smaller ones make single-document lookups faster. Each file covers
    about ``file_bytes`` of input text, or less if that would leave cores idle.
    """

    tokenizer_file: str
    end_id: int
    block_tokens: int = 2**21
    file_bytes: int = 128 * 2**20

    def __post_init__(self) -> None:
        if min(self.block_tokens, self.file_bytes) < 1:
            raise ValueError("block_tokens and file_bytes must be positive")


def write_token_files(
    docs: DataFrame,
    path: str,
    token_format: TokenFormat,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize every row and publish the files at ``path``, replacing any previous version.

    A null or empty text is encoded as just ``end_id``. Null IDs sort first, and rows with duplicate
    IDs are all written, ordered by text hash. Long texts are never split: the block grows to fit,
    using about 40 bytes of memory per token. Empty input produces no blocks.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs, id_col, text_col)
    tokenizer_json = Path(token_format.tokenizer_file).read_text(encoding="utf-8")
    schema = to_arrow_schema(StructType.fromDDL(_BLOCKS_SCHEMA))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = _tokenize(batches, tokenizer_json, token_format.end_id)
        offset = 0
        for documents in _regroup_into_blocks(tokenized, token_format.block_tokens):
            row = {
                "file_no": TaskContext.get().partitionId(),
                "offset": offset,
                "n_docs": len(documents.doc_ids),
                "n_tokens": len(documents.ids),
                "least_id": pc.min(documents.doc_ids).as_py(),
                "greatest_id": pc.max(documents.doc_ids).as_py(),
                "block": encode_block(documents),
            }
            offset += len(documents.ids)
            yield pa.RecordBatch.from_pylist([row], schema)

    # Use large tasks to amortize the tokenizer cache, and a task count divisible by the core count.
    n_bytes = texts.selectExpr("sum(octet_length(text) + 1L)").first()[0] or 1
    n_cores = spark.sparkContext.defaultParallelism
    n_files = n_cores * math.ceil(n_bytes / (token_format.file_bytes * n_cores))
    # The source partition ID acts as a salt, so even identical rows can be spread across files.
    sort_cols = ["doc_id", "tie", "origin"]
    blocks = (
        texts.withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(n_files, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", col("text").cast("binary"))
        .mapInArrow(encode_partition, _BLOCKS_SCHEMA)
    )
    metadata = {"tokenizer": Path(token_format.tokenizer_file).name, "n_files": n_files}
    with VersionedFolder(spark, path).replace(metadata) as version:
        blocks.write.options(**_PARQUET_OPTIONS).parquet(f"{version.path}/blocks")
        tokens_per_file = (
            _read_blocks(spark, version.path).groupBy("file_no").sum("n_tokens")
        )
        file_start_expr = "sum(size) OVER (ORDER BY file_no) - size AS file_start"
        version.write(
            "files",
            tokens_per_file.toDF("file_no", "size").selectExpr(
                "file_no", file_start_expr
            ),
        )


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for every document stored at ``path``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds its token IDs as
    little-endian uint32 values. With an inclusive ``id_range``, only the blocks that overlap the
    range are decoded. A corrupt block fails the job.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in zip(batch["start"].to_pylist(), batch["block"]):
                doc_ids, n_tokens, token_ids = decode_block(block.as_py())
                offsets = lengths_to_offsets(n_tokens)
                columns = [
                    doc_ids,
                    start + offsets[:-1],
                    n_tokens,
                    to_binary_array(token_ids, offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    blocks = _read_blocks_with_offsets(spark, path)
    if id_range:
        blocks = blocks.where(
            f"greatest_id >= {id_range[0]} AND least_id <= {id_range[1]}"
        )
    documents = blocks.select("start", "block").mapInArrow(
        decode_partition, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )
    return documents.where(col("doc_id").between(*id_range)) if id_range else documents


def inspect_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per block with its size (``n_bytes``) and integrity status (``intact``).

    ``start``, ``n_docs``, ``n_tokens``, ``least_id`` and ``greatest_id`` describe the expected
    contents, which identifies the documents to rewrite if the block is corrupt.
    """

    @arrow_udf("boolean")
    def is_intact_udf(blocks: pa.Array) -> pa.Array:
        return pa.array([_is_intact(block.as_py()) for block in blocks], pa.bool_())

    return _read_blocks_with_offsets(spark, path).select(
        *_BLOCK_METADATA_COLUMNS,
        length("block").alias("n_bytes"),
        is_intact_udf("block").alias("intact"),
    )


def _is_intact(block: bytes) -> bool:
    try:
        decode_block(block)
    except CorruptBlockError:
        return False
    return True


def _read_blocks(spark: SparkSession, version_path: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{version_path}/blocks")


def _read_blocks_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    version = VersionedFolder(spark, path).current()
    blocks = _read_blocks(spark, version.path)
    files = version.read("files")
    joined_df = lookup_join(
        blocks,
        files,
        ["file_no"],
        table_bytes=version.facts["n_files"] * estimate_row_bytes(2),
    )
    return joined_df.withColumn("start", expr("file_start + offset"))


def _tokenize(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[DocumentBatch]:
    encoder = None
    for batch in slice_batches(batches):
        encoder = encoder or TextEncoder(tokenizer_json)
        token_ids, offsets = encoder.encode(batch["text"])
        # Copy the column, since a reference to it would keep the batch's texts in memory.
        doc_ids = pa.concat_arrays([batch["doc_id"]])
        yield DocumentBatch(
            doc_ids, np.diff(offsets) + 1, np.insert(token_ids, offsets[1:], end_id)
        )


def _regroup_into_blocks(
    batches: Iterable[DocumentBatch], block_tokens: int
) -> Iterator[DocumentBatch]:
    """Regroup documents into blocks by their starting token offset ``// block_tokens``."""
    buffer, current_block, token_offset = [], 0, 0
    for doc_ids, n_tokens, token_ids in batches:
        offsets = lengths_to_offsets(n_tokens)
        block_indices = (token_offset + offsets[:-1]) // block_tokens
        boundaries = [*np.flatnonzero(is_run_start(block_indices)), len(block_indices)]
        for start, end in zip(boundaries, boundaries[1:]):
            if block_indices[start] != current_block:
                yield _concat_documents(buffer)
                buffer, current_block = [], block_indices[start]
            token_slice = token_ids[offsets[start] : offsets[end]]
            buffer.append(
                DocumentBatch(doc_ids[start:end], n_tokens[start:end], token_slice)
            )
        token_offset += len(token_ids)
    if buffer:
        yield _concat_documents(buffer)


def _concat_documents(batches: list[DocumentBatch]) -> DocumentBatch:
    doc_ids, n_tokens, token_ids = zip(*batches)
    return DocumentBatch(
        pa.concat_arrays(doc_ids), np.concatenate(n_tokens), np.concatenate(token_ids)
    )
