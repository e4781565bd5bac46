"""Vectorised word tokenisation and hashing for text columns, with no per-word Python objects."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from metricrank.functions.bits import GOLDEN_GAMMA, mix64
from metricrank.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)

# Separator sets: ASCII whitespace, and all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SPACE = ord(" ")
_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array([2 ** (8 * n) - 1 for n in range(_CHUNK_BYTES + 1)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts. Text ``n`` spans words ``offsets[n]`` to ``offsets[n + 1]``.

    ``raw`` holds the UTF-8 bytes of the texts, each followed by a space. ``data`` is a copy with
    separators replaced by spaces and optional case folding. ``starts`` and ``ends`` index both.
    """

    raw: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed from all its bytes and nothing else."""
        lengths = self.ends - self.starts
        hashes = self.chunk_hashes(self.starts, lengths)
        hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
        long_words = np.flatnonzero(lengths > _CHUNK_BYTES)
        n_extra_chunks = (lengths[long_words] - 1) // _CHUNK_BYTES
        chunk_offsets = _CHUNK_BYTES * concat_ranges(
            np.ones_like(n_extra_chunks), n_extra_chunks
        )
        word_idx = np.repeat(long_words, n_extra_chunks)
        tail_hashes = self.chunk_hashes(
            self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        )
        tail_hashes = mix64(tail_hashes + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
        )
        return hashes

    def chunk_hashes(
        self, positions: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Hash ``lengths`` bytes, capped at eight, starting at each of ``positions``."""
        chunks = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return mix64(
            chunks[positions] & _CHUNK_MASKS[np.minimum(lengths, _CHUNK_BYTES)]
        )

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct word hashes, one occurrence of each, and each word's vocabulary index."""
        codes, hashes = pd.factorize(self.hashes())
        occurrences = np.empty(len(hashes), np.int64)
        occurrences[codes] = np.arange(len(codes))
        return hashes, occurrences, codes

    def code_points(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions to code point offsets within the texts at ``text_indices``."""
        continuation_bytes = np.flatnonzero((self.raw & 0xC0) == 0x80)
        text_starts = self.text_starts[text_indices]
        n_continuation = np.searchsorted(
            continuation_bytes, positions
        ) - np.searchsorted(continuation_bytes, text_starts)
        return positions - text_starts - n_continuation


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes, fold_case: bool = True
) -> Words:
    """Split texts on ASCII ``separators``, which include the space. Only A-Z are case folded."""
    empty, space = (pa.scalar(value, texts.type) for value in ("", " "))
    raw, text_offsets = flatten_bytes(pc.binary_join_element_wise(texts, empty, space))
    table = bytes.maketrans(separators, b" " * len(separators))
    normalized = raw.tobytes().translate(table.lower() if fold_case else table)
    data = np.frombuffer(normalized + b" " * _CHUNK_BYTES, np.uint8)
    boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        raw,
        data,
        text_offsets[:-1],
        starts,
        ends,
        np.searchsorted(starts, text_offsets),
    )


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hash alphanumeric words in batches, returning the hashes and per-text offsets."""
    hashes, counts = [], []
    for batch in slice_batches(pa.table({"text": texts}).to_batches()):
        words = split_words(batch["text"], NON_ALPHANUMERIC)
        hashes.append(words.hashes())
        counts.append(words.counts)
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(counts))


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the hash of each n-gram extended by one word."""
    return mix64(ngram_hashes * GOLDEN_GAMMA + word_hashes)
