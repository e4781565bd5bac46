"""Tests for lookup-table inner products and hard negative mining against brute force."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from metricrank.llm.four_russians import (
    inner_products,
    pack_planes,
    read_planes,
    unpack_planes,
)
from metricrank.llm.hard_negatives import MiningConfig, mine_hard_negatives
from metricrank.runtime import create_small_df
from tests.helpers import sorted_rows

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
NUMBERS = st.sampled_from([0, -1, 1, 127, 128, -128, -129, 40_000, -(2**28), 2**28])


@st.composite
def matrices(draw):
    dims = draw(st.sampled_from([0, 1, 7, 8, 9, 20]))
    rows = st.lists(
        st.lists(NUMBERS, min_size=dims, max_size=dims), min_size=1, max_size=4
    )
    return [np.array(draw(rows), np.int64) for _ in range(3)]


@settings(deadline=None, max_examples=150, derandomize=True, database=None)
@given(matrices())
def test_lookup_inner_products_are_exact_for_mixed_bit_plane_counts(arrays):
    anchors, *chunks = arrays
    candidates = np.vstack(chunks)
    dims = anchors.shape[1]
    planes = read_planes(pa.chunked_array(map(pack_planes, chunks)), dims)
    assert unpack_planes(planes)[:, :dims].tolist() == candidates.tolist()
    assert inner_products(anchors, planes).tolist() == (anchors @ candidates.T).tolist()


def reference_hard_negatives(rows, is_anchor, config=MiningConfig()):
    valid_vectors = {
        vec_id: (label, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = []
    for anchor in filter(is_anchor, valid_vectors):
        anchor_label, anchor_vector = valid_vectors[anchor]
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, (label, vector) in valid_vectors.items()
            if vec_id != anchor and len(vector) == len(anchor_vector)
        )
        positives = [
            (vec_id, -cost) for cost, vec_id, same_label in ranked if same_label
        ]
        for positive, positive_score in positives[: config.n_positives]:
            low, high = (
                config.least_percent * positive_score,
                config.most_percent * positive_score,
            )
            candidates = [
                (vec_id, -cost) for cost, vec_id, same_label in ranked if not same_label
            ]
            negatives = [
                (vec_id, score)
                for vec_id, score in candidates
                if low <= 100 * score <= high
            ]
            for rank, (negative, score) in enumerate(
                negatives[: config.n_negatives], start=1
            ):
                triplets.append(
                    (anchor, positive, rank, negative, positive_score, score)
                )
    return sorted(triplets)


def make_edge_case_rows():
    """Build edge-case rows with few distinct values, so scores tie and hit the band boundaries."""
    rng = random.Random(3)
    values = [n / 256 for n in (-2, -0.5, 0, 1, 1, 2)]
    labels = [0, 0, 0, 1, 2, None]
    rows = [(n, rng.choices(values, k=11), rng.choice(labels)) for n in range(-40, 260)]
    rows += [
        (300 + n, [x] * 11, 0)
        for n, x in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    rows += [
        (310, None, 0),
        (None, [1.0] * 11, 1),
        (320, [0.0] * 11, 1),
        (330, [0.5] * 11, 9),
    ]
    rows += [(340 + n, [], n % 2) for n in range(3)] + [
        (350 + n, [9e5], n % 2) for n in range(3)
    ]
    rows += [(360, [1.0, 1.0], 0), (361, [-1.0, -1.0], 0), (362, [-1.0, -1.0], 1)]
    return rows + rows[:50]


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(),
        MiningConfig(
            2, 3, least_percent=50, most_percent=120, shard_vectors=40, block_anchors=9
        ),
    ],
)
def test_mining_matches_brute_force(spark, mining):
    df = create_small_df(spark, make_edge_case_rows(), SCHEMA)
    df = df.withColumns(
        dict.fromkeys(("id", "vector", "dims", "score", "place"), lit(1))
    )
    expected = reference_hard_negatives(
        make_edge_case_rows(), lambda vec_id: vec_id % 10 == 0, mining
    )
    assert (
        sorted_rows(mine_hard_negatives(df.filter("vec_id % 10 = 0"), df, mining))
        == expected
    )
    anchors = {row[0] for row in expected}
    assert {320, 340, 350} <= anchors and not {300, 310, 330, 360} & anchors


def test_deduplicates_ids_and_excludes_vectors_with_excessive_norm(cramped):
    rows = [(0, [1.0], 0), (1, [1.0], 0), (2, [0.9], 1), (2, [1.0], 1), (3, [1e300], 0)]
    df = create_small_df(cramped, rows, SCHEMA)
    triplets_df = mine_hard_negatives(
        df.filter("vec_id = 0"), df, MiningConfig(scale=10)
    )
    assert sorted_rows(triplets_df) == [(0, 1, 1, 2, 100, 90)]


def test_empty_input_returns_no_rows(spark):
    df = create_small_df(spark, [], SCHEMA)
    assert mine_hard_negatives(df, df).collect() == []
