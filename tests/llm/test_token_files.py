"""Tests for token files: lossless round trips, context modelling and corruption detection."""

import glob
import os
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metricrank.llm.context_mixing import MixingModel, compress, decompress
from metricrank.llm.range_coder import TOTAL_BITS, RangeDecoder, RangeEncoder
from metricrank.llm.token_blocks import (
    CorruptBlockError,
    DocumentBatch,
    decode_block,
    encode_block,
)
from tests.llm.corpus import random_text

TOTAL = 2**TOTAL_BITS
# Intervals at the range boundaries and midpoint, which keep a carry pending across many words.
EDGE_INTERVALS = [
    (0, 1),
    (TOTAL - 1, 1),
    (TOTAL // 2 - 1, 2),
    (TOTAL // 2, 1),
    (0, TOTAL),
    (1, TOTAL - 1),
]
fast_settings = settings(
    deadline=None, max_examples=60, derandomize=True, database=None
)


def reference_range_encode(intervals):
    """Range-encode a single lane, using arbitrary-precision integers to avoid carry handling."""
    low, width, n_words = 0, 2**64 - 1, 1
    for start, size in intervals:
        low = low + (width >> TOTAL_BITS) * start
        width = (width >> TOTAL_BITS) * size
        if width < 2**32:
            low = low << 32
            width = width << 32
            n_words = n_words + 1
    return np.frombuffer(
        (low + 2**32 - 1 >> 32).to_bytes(4 * n_words, "big"), ">u4"
    ).tolist()


@fast_settings
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_INTERVALS), min_size=3, max_size=3),
        min_size=1,
        max_size=40,
    )
)
def test_range_coder_lanes_match_reference_and_round_trip(steps):
    encoder = RangeEncoder(3, len(steps))
    columns = np.array(steps).transpose(0, 2, 1).copy()
    for starts, sizes in columns:
        encoder.encode(starts, sizes)
    words, counts = encoder.finish()
    assert words.tolist() == [
        word for lane in zip(*steps) for word in reference_range_encode(lane)
    ]
    decoder = RangeDecoder(words, counts)
    for starts, sizes in columns:
        assert (
            (starts <= decoder.targets()) & (decoder.targets() < starts + sizes)
        ).all()
        decoder.advance(starts, sizes)


def test_carry_propagates_through_saturated_words():
    expected = np.array([0x7000_0000, 0, 0, 0, 0x8000_0000, 0, 0], np.uint32)
    decoder = RangeDecoder(expected, np.array([7]))
    encoder = RangeEncoder(1, 20)
    for _ in range(20):
        interval = decoder.targets() // 3_000_001 * 3_000_001, np.array([3_000_001])
        decoder.advance(*interval)
        encoder.encode(*interval)
    assert encoder.finish()[0][:4].tolist() == expected[:4].tolist()


def test_mixing_model_intervals_cover_full_range_without_gaps():
    def train_model():
        model = MixingModel(n_ids=5, n_lanes=5)
        for token in [1, 2, 3, 1, 2, 4, 0, 2, 4] * 8 + [1, 2]:
            model.predict()
            model.observe(np.full(5, token, np.int32))
        model.predict()
        return model

    starts, sizes = train_model().observe(np.arange(5, dtype=np.int32))
    assert [*starts, TOTAL] == list(accumulate(sizes, initial=0)) and sizes.min() > 0
    for targets in (starts, starts + sizes - 1):
        assert train_model().locate(targets).tolist() == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("length", [1, 2, 511, 513, 5000])
@pytest.mark.parametrize("n_ids", [1, 3, 2**19])
def test_ids_round_trip(length, n_ids):
    ids = n_ids - 1 - np.random.default_rng(length).zipf(1.3, length) % n_ids
    assert decompress(*compress(ids, n_ids), n_ids, length).tolist() == ids.tolist()


def test_rejects_token_ids_above_format_limit():
    with pytest.raises(ValueError, match="token ids"):
        compress(np.array([2**19]), 2**19 + 1)


def test_each_context_order_improves_compression():
    def bits_per_id(*columns):
        ids = np.column_stack(columns).ravel()
        return 32 * len(compress(ids, 50_000)[0]) / len(ids)

    first, second = np.random.default_rng(0).integers(16, size=(2, 60_000))
    assert 4 < bits_per_id(first, second) < 4.3
    # Order 0 needs 5 bits per id. Predicting every second id from the previous one needs 2.5.
    assert bits_per_id(first, first + 100) < 3
    # Order 0 needs 5.6 and order 1 doesn't help. Predicting every third id from the previous two needs 3.7.
    assert bits_per_id(first, second + 100, (first + second) % 16 + 200) < 4.2


def test_detects_corruption_in_any_byte_of_block():
    block = encode_block(
        DocumentBatch(pa.array([None, 5]), np.array([1, 3]), np.array([2, 9, 9, 2]))
    )
    assert decode_block(block).doc_ids.to_pylist() == [None, 5]
    bit_flipped = (
        block[:n] + bytes([block[n] ^ 1]) + block[n + 1 :] for n in range(len(block))
    )
    for corrupted in (*bit_flipped, block[:-1], b""):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupted)


ROWS = [(n * 37 % 101, random_text(n, n * 3)) for n in range(101)]
ROWS += [(None, "no id"), (None, None), (-(2**63), ""), (200, "É😀 <|endoftext|>\0")]
ROWS += [(201, random_text(7, 20_000)), (202, "other")] + [(202, "again")] * 60
