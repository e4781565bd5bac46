"""Executor-side kernels return exact results even when their matrix product loses precision."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metricrank import Settings
from metricrank.search import kernels
from metricrank.search.rivals import count_rivals
from metricrank.training import draws
from tests import brute_force

# Values that cause ties, near ties, cancellation in a matrix product, or overflow when squared.
COORDINATES = st.sampled_from(
    [0.0, 0.1, 0.1 + 2e-17, -0.3, 0.7, 1e8, 1e8 + 1e-8, 1e-170, 1e160]
)
VECTORS = st.lists(
    st.lists(COORDINATES, min_size=3, max_size=3), min_size=1, max_size=12
)
EXCLUDED = st.lists(st.sets(st.integers(-1, 13)), min_size=12, max_size=12)

fast_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


class KernelCase:
    def __init__(self, queries, members, excluded):
        self.excluded = excluded
        with np.errstate(over="ignore"):
            self.distances = brute_force.pairwise_distances(
                dict(enumerate(queries)), dict(enumerate(members))
            )
        self.tile = kernels.Tile.of(
            pa.table({"id": range(len(members)), "features": members}), 3
        )
        self.targets = [
            sorted(ids & set(range(len(members)))) for ids in excluded[: len(queries)]
        ]
        target_type = pa.struct([("id", pa.int64()), ("n_rows", pa.int64())])
        targets = [[(member, 1) for member in ids] for ids in self.targets]
        self.probes = pa.record_batch(
            {
                "key": range(len(queries)),
                "features": queries,
                "excluded": pa.array(
                    map(list, excluded[: len(queries)]), pa.list_(pa.int64())
                ),
                "targets": pa.array(targets, pa.list_(target_type)),
            }
        )

    def run(self, kernel, **options):
        batches = iter([self.probes.slice(0, 2), self.probes.slice(2)])
        with np.errstate(over="ignore"):
            output_batches = list(kernel(batches, self.tile, **options))
        return sorted(
            tuple(row.values()) for batch in output_batches for row in batch.to_pylist()
        )


@fast_settings
@given(VECTORS, VECTORS, EXCLUDED, st.integers(1, 5))
def test_nearest_members(queries, members, excluded, k):
    case = KernelCase(queries, members, excluded)
    expected = []
    for key, distances in case.distances.items():
        nearest = brute_force.nearest(distances, excluded[key], k)
        expected += [
            (key, rank, member, d) for rank, (d, member) in enumerate(nearest, start=1)
        ]
    assert case.run(kernels.nearest_members, k=k) == expected


@fast_settings
@given(VECTORS, VECTORS, EXCLUDED, st.integers(1, 3))
def test_nearest_probes(queries, members, excluded, k):
    case = KernelCase(queries, members, excluded)
    expected = []
    for member in range(len(members)):
        distances = {key: row[member] for key, row in case.distances.items()}
        excluded_keys = [key for key in distances if member in excluded[key]]
        expected += [
            (key, member, d)
            for d, key in brute_force.nearest(distances, excluded_keys, k)
        ]
    assert case.run(kernels.nearest_probes, k=k) == sorted(expected)


@fast_settings
@given(VECTORS, VECTORS, EXCLUDED)
def test_count_rivals(queries, members, excluded):
    case = KernelCase(queries, members, excluded)
    expected = []
    for key, distances in case.distances.items():
        candidate_distances = [
            d for member, d in distances.items() if member not in excluded[key]
        ]
        for target in case.targets[key]:
            competitors = [d for d in candidate_distances if d <= distances[target]]
            nearest = min(competitors, default=None)
            expected.append(
                (key, target, 1, distances[target], len(competitors), nearest)
            )
    assert case.run(count_rivals) == expected


@pytest.mark.parametrize("rate", [0, 0.0001, 0.05, 0.5, 1])
def test_dropout_matches_rate_independently_per_coordinate(rate):
    dropout_settings = Settings(drop_rate=rate)
    indices = np.arange(100_000)
    slot_bits = draws.generate_slot_bits(
        indices // 1000, indices % 1000, dropout_settings
    )
    dropped = ~np.array(
        list(draws.generate_keep_masks(slot_bits, dropout_settings))
    ).reshape(dropout_settings.rank, -1)
    is_first_item = draws.candidate_positions(slot_bits, 10).ravel() == 0
    events = [(row, rate) for row in dropped] + [
        (dropped[0] & is_first_item, rate / 10)
    ]
    events += [(dropped[0] & row, rate**2) for row in dropped[1:]]
    for observed, probability in events:
        expected = probability * slot_bits.size
        assert abs(observed.sum() - expected) <= 5 * np.sqrt(
            expected * (1 - probability)
        ) + (rate > 0)
