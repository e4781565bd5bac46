"""Binary format for a block of token IDs. Each block can be decoded independently.

All numbers are little-endian. A block contains, in order:

- the magic bytes ``TKB1``, document count, vocabulary size, lane count and CRC-32 of the token IDs;
- each document's ID, ID validity flag and token count;
- each lane's word count;
- the range coder's output words;
- the CRC-32 of all preceding bytes.
"""

from __future__ import annotations

import struct
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from metricrank.llm.context_mixing import compress, decompress

_MAGIC = b"TKB1"
_HEADER_FORMAT = "<4s4I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_CHECKSUM_BYTES = 4
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class DocumentBatch(NamedTuple):
    """The document IDs, token counts and concatenated token IDs of consecutive documents."""

    doc_ids: pa.Array
    n_tokens: np.ndarray
    ids: np.ndarray


def encode_block(documents: DocumentBatch) -> bytes:
    """Encode documents as a compressed block. The batch must contain at least one token."""
    token_ids = np.ascontiguousarray(documents.ids, "<u4")
    vocab_size = int(token_ids.max()) + 1
    words, word_counts = compress(token_ids, vocab_size)
    doc_table = np.empty(len(documents.n_tokens), _DOCUMENT_DTYPE)
    doc_table["doc_id"], doc_table["has_id"] = (
        documents.doc_ids.fill_null(0),
        documents.doc_ids.is_valid(),
    )
    doc_table["n_tokens"] = documents.n_tokens
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        len(doc_table),
        vocab_size,
        len(word_counts),
        zlib.crc32(token_ids),
    )
    sections = doc_table, word_counts.astype("<u2"), words.astype("<u4")
    body = header + b"".join(section.tobytes() for section in sections)
    return body + _checksum(body)


def decode_block(block: bytes) -> DocumentBatch:
    """Decode a block into its documents. Raises ``CorruptBlockError`` on a checksum mismatch."""
    body = block[:-_CHECKSUM_BYTES]
    trailer = block[-_CHECKSUM_BYTES:]
    if not body.startswith(_MAGIC) or _checksum(body) != trailer:
        raise CorruptBlockError(
            "the bytes of a token block do not match their checksum"
        )
    _, n_documents, vocab_size, n_lanes, ids_checksum = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    doc_table = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents, _HEADER_BYTES)
    word_counts = np.frombuffer(body, "<u2", n_lanes, _HEADER_BYTES + doc_table.nbytes)
    words = np.frombuffer(
        body, "<u4", offset=_HEADER_BYTES + doc_table.nbytes + word_counts.nbytes
    )
    n_tokens = doc_table["n_tokens"].astype(np.int64)
    token_ids = decompress(
        words, word_counts.astype(np.int64), vocab_size, int(n_tokens.sum())
    )
    if zlib.crc32(token_ids) != ids_checksum:
        raise CorruptBlockError(
            "the decoded ids of a token block do not match their checksum"
        )
    return DocumentBatch(
        pa.array(doc_table["doc_id"].copy(), mask=~doc_table["has_id"]),
        n_tokens,
        token_ids,
    )


def _checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(_CHECKSUM_BYTES, "little")
