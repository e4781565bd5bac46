"""A ball tree over the members of one tile, for counting those within a given distance.

By the triangle inequality, the distance to any member of a ball differs from the distance to its
centre by at most the radius. A ball entirely within a limit contributes its size, one entirely
beyond it is pruned, and only balls that straddle the limit are traversed. Bounds are padded to
cover rounding error and near ties are recomputed in coordinate order, so counts match brute force.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

from metricrank.search.centres import nearest_centres, run_lloyd_iterations
from metricrank.search.kernels import (
    DistanceEstimator,
    block_size,
    nonzero_pairs,
    squared_distances,
)

_MOST_PARTS, _LEAST_MEMBERS_PER_PART = 32, 24
_MAX_DEPTH = 16
# The overhead of visiting a leaf, in distance computations. Nodes up to this size are not split.
_LEAF_MEMBERS = 96
# Up to this many vectors, brute force is faster than a tree.
_FLAT_MEMBERS = 4096
# A split is kept only if it reduces the cost to at most this fraction of the unsplit cost.
_SPLIT_COST_RATIO = 0.65
_LIMITS_PER_BATCH = 2**17
# Sorting a row of distances costs as much as comparing it with this many limits.
_LIMITS_PER_SORT = 10
_RELATIVE_ERROR = 1e-9
# The range of lengths whose squares neither underflow nor overflow.
_SHORTEST, _LONGEST = 1e-150, 1e150


class BallSet:
    """A set of balls, stored as arrays of centres (one per column), radii and ``sizes``."""

    def __init__(self, centres: np.ndarray, radii: np.ndarray, sizes: np.ndarray):
        self._centres = DistanceEstimator(centres)
        self.sizes = sizes
        self._radii = radii * (1 + _RELATIVE_ERROR) + _SHORTEST

    def bounds(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each vector's squared distance to a ball's members."""
        estimates, tolerance = self._centres.estimate(vectors)
        lower = np.sqrt(np.clip(estimates - tolerance[:, None], 0, _LONGEST**2)) * (
            1 - _RELATIVE_ERROR
        )
        upper = np.sqrt(estimates + tolerance[:, None]) * (1 + _RELATIVE_ERROR)
        return np.square(np.maximum(lower - self._radii, 0)), np.square(
            upper + self._radii
        )


@dataclass
class _Node:
    """A ball tree node. ``cost`` sums the work in its leaves, each weighted by its squared radius
    as a proxy for how often it is visited.
    """

    members: np.ndarray
    centre: np.ndarray
    radius: float
    cost: float
    children: list[_Node] = field(default_factory=list)
    parts: BallSet | None = None


def _build_subtree(
    coordinates: np.ndarray, members: np.ndarray, max_depth: int
) -> _Node:
    points = coordinates[:, members]
    centre = points.mean(axis=1)
    sq_distances = squared_distances(points, centre)
    radius = np.sqrt(sq_distances.max())
    leaf = _Node(
        members, centre, radius, (len(members) + _LEAF_MEMBERS) * sq_distances.max()
    )
    if (
        len(members) <= _LEAF_MEMBERS
        or not max_depth
        or not _SHORTEST < radius < _LONGEST
    ):
        return leaf
    labels = nearest_centres(
        points,
        run_lloyd_iterations(
            points, _farthest_point_sample(points, sq_distances), n_passes=2
        ),
    )
    clusters = [members[labels == label] for label in np.unique(labels)]
    children = [
        _build_subtree(coordinates, cluster, max_depth - 1) for cluster in clusters
    ]
    cost = sum(child.cost for child in children)
    if cost > _SPLIT_COST_RATIO * leaf.cost:
        return leaf
    centres, radii = zip(*((child.centre, child.radius) for child in children))
    child_balls = BallSet(
        np.transpose(centres), np.array(radii), np.array(list(map(len, clusters)))
    )
    return _Node(members, centre, radius, cost, children, child_balls)


def _farthest_point_sample(
    coordinates: np.ndarray, centre_sq_distances: np.ndarray
) -> np.ndarray:
    """Pick seeds by farthest-point sampling, stopping once all vectors are within half the radius.

    Outliers are picked first, so they get their own child nodes and do not inflate cluster radii.
    """
    selected = [centre_sq_distances.argmax()]
    min_sq_distances = np.inf
    while len(selected) < min(
        _MOST_PARTS, 2 + len(centre_sq_distances) // _LEAST_MEMBERS_PER_PART
    ):
        min_sq_distances = np.minimum(
            min_sq_distances,
            squared_distances(coordinates, coordinates[:, selected[-1]]),
        )
        if 4 * min_sq_distances.max() <= centre_sq_distances[selected[0]]:
            break
        selected.append(min_sq_distances.argmax())
    return coordinates[:, selected]


class BallTree:
    """A ball tree over one or more vectors. Unclustered data stays in a few large leaves.

    All probes in a batch traverse the tree together, so each node takes one matrix product.
    ``n_distances`` counts the distances computed so far, to both centres and members.
    """

    def __init__(self, coordinates: np.ndarray):
        members = np.arange(coordinates.shape[1])
        self._root = _build_subtree(
            coordinates, members, _MAX_DEPTH * (len(members) > _FLAT_MEMBERS)
        )
        # Leaves are keyed by the index of their first member.
        self._screens: dict[int, DistanceEstimator] = {}
        self._leaf_of = np.empty_like(members)
        stack = [self._root]
        while stack:
            node = stack.pop()
            stack += node.children
            if not node.children:
                self._leaf_of[node.members] = node.members[0]
                self._screens[node.members[0]] = DistanceEstimator(
                    coordinates[:, node.members]
                )
        self.n_distances = 0

    def count_within(
        self,
        vectors: np.ndarray,
        vector_indices: np.ndarray,
        limits: np.ndarray,
        boundary_members: np.ndarray,
    ) -> np.ndarray:
        """Count the members within each squared distance limit of the corresponding vector.

        ``vector_indices`` maps limits to vectors and must be sorted. ``boundary_members`` gives a
        member known to lie exactly on each limit, or -1, so that its tie need not be rechecked.
        """
        boundary_leaves = np.where(
            boundary_members >= 0, self._leaf_of[boundary_members], -1
        )
        counts = np.zeros(len(limits), np.int64)
        limit_indices = np.arange(len(limits))
        starts = limit_indices[::_LIMITS_PER_BATCH]
        stack = [
            (self._root, limit_indices[start : start + _LIMITS_PER_BATCH])
            for start in starts
        ]
        while stack:
            node, active = stack.pop()
            is_new_vector = np.diff(vector_indices[active], prepend=-1) > 0
            active_vectors = vectors[:, vector_indices[active[is_new_vector]]]
            rows = np.cumsum(is_new_vector) - 1
            if not node.children:
                n_known_ties = boundary_leaves[active] == node.members[0]
                counts[active] += self._count_in_leaf(
                    node, active_vectors, rows, limits[active], n_known_ties
                )
                continue
            lower, upper = self._bounds(node, active_vectors)
            is_inside = upper[rows] <= limits[active, None]
            straddles = ~(is_inside | (lower[rows] > limits[active, None]))
            counts[active] += is_inside @ node.parts.sizes
            stack += [
                (node.children[i], active[straddles[:, i]])
                for i in np.flatnonzero(straddles.any(0))
            ]
        return counts

    def nearest(
        self,
        vectors: np.ndarray,
        upper_bounds: np.ndarray,
        vector_indices: np.ndarray,
        excluded: np.ndarray,
    ) -> np.ndarray:
        """Return each vector's minimum squared distance to a member, capped at its upper bound.

        Each ``excluded`` member is ignored for the corresponding vector in ``vector_indices``,
        which must be sorted. Vectors with a NaN upper bound are skipped.
        """
        best = upper_bounds.copy()
        leaf_order = np.argsort(self._leaf_of[excluded], kind="stable")
        vector_indices, excluded = vector_indices[leaf_order], excluded[leaf_order]
        excluded_leaves = self._leaf_of[excluded]

        def visit(node: _Node, probes: np.ndarray) -> None:
            if not node.children:
                span = slice(
                    *np.searchsorted(
                        excluded_leaves, node.members[0] + np.array([0, 1])
                    )
                )
                leaf_best = self._nearest_in_leaf(
                    node, vectors, probes, vector_indices[span], excluded[span]
                )
                best[probes] = np.minimum(best[probes], leaf_best)
                return
            lower, upper = self._bounds(node, vectors[:, probes])
            # Visit each probe's most promising child first, as that usually prunes the others.
            is_best_child = upper.argmin(axis=1)[:, None] == np.arange(
                len(node.children)
            )
            for visit_mask in (is_best_child, ~is_best_child):
                for i in np.flatnonzero(
                    (visit_mask & ~(lower > best[probes, None])).any(axis=0)
                ):
                    child_probes = probes[
                        visit_mask[:, i] & ~(lower[:, i] > best[probes])
                    ]
                    if len(child_probes):
                        visit(node.children[i], child_probes)

        if not np.isnan(upper_bounds).all():
            visit(self._root, np.flatnonzero(~np.isnan(upper_bounds)))
        return best

    def _bounds(
        self, node: _Node, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        self.n_distances += vectors.shape[1] * len(node.children)
        return node.parts.bounds(vectors)

    def _blocks(
        self, leaf: _Node, vectors: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple]:
        """Yield ``(start, slice of rows, estimates, error bounds)`` for each block of vectors."""
        estimator = self._screens[leaf.members[0]]
        size = block_size(len(leaf.members))
        self.n_distances += vectors.shape[1] * len(leaf.members)
        for start in range(0, vectors.shape[1], size):
            span = slice(*np.searchsorted(rows, [start, start + size]))
            yield start, span, *estimator.estimate(vectors[:, start : start + size])

    def _count_in_leaf(
        self,
        leaf: _Node,
        vectors: np.ndarray,
        rows: np.ndarray,
        limits: np.ndarray,
        n_known_ties: np.ndarray,
    ) -> np.ndarray:
        """Count the leaf's members within each limit from estimates, then recheck near ties."""
        counts = np.empty(len(rows), np.int64)
        members = self._screens[leaf.members[0]].coordinates
        for start, span, estimates, tolerance in self._blocks(leaf, vectors, rows):
            block_rows, block_limits = rows[span] - start, limits[span]
            # Single precision halves the work. Rounding preserves order and only adds near ties.
            with np.errstate(over="ignore"):
                estimates, low, high = (
                    values.astype(np.float32)
                    for values in (
                        estimates,
                        block_limits - tolerance[block_rows],
                        block_limits + tolerance[block_rows],
                    )
                )
            low = np.nextafter(low, np.float32(-np.inf))
            min_counts, max_counts = _count_within_limits(
                estimates, block_rows, low, high
            )
            ambiguous = np.flatnonzero(max_counts - min_counts > n_known_ties[span])
            if len(ambiguous) > len(vectors) * len(estimates):
                # With more ambiguous limits per row than dimensions, recomputing rows is cheaper.
                exact = squared_distances(
                    vectors[:, start : start + len(estimates), None], members
                )
                max_counts = _searchsorted_by_row(
                    np.sort(exact, axis=1), block_rows, block_limits
                )
            elif len(ambiguous):
                ambiguous_estimates = estimates[block_rows[ambiguous]]
                is_near_tie = (ambiguous_estimates > low[ambiguous, None]) & (
                    ambiguous_estimates <= high[ambiguous, None]
                )
                tie_rows, tie_members = nonzero_pairs(is_near_tie)
                limit_indices = ambiguous[tie_rows]
                exact = squared_distances(
                    vectors[:, start + block_rows[limit_indices]],
                    members[:, tie_members],
                )
                np.subtract.at(
                    max_counts, limit_indices[exact > block_limits[limit_indices]], 1
                )
            counts[span] = max_counts
        return counts

    def _nearest_in_leaf(
        self,
        leaf: _Node,
        vectors: np.ndarray,
        probes: np.ndarray,
        vector_indices: np.ndarray,
        excluded: np.ndarray,
    ) -> np.ndarray:
        vectors = vectors[:, probes]
        members = self._screens[leaf.members[0]].coordinates
        rows = np.searchsorted(probes, vector_indices)
        is_active = probes.take(rows, mode="clip") == vector_indices
        rows = rows[is_active]
        columns = np.searchsorted(leaf.members, excluded[is_active])
        min_distances = np.full(len(probes), np.inf)
        for start, span, estimates, tolerance in self._blocks(leaf, vectors, rows):
            estimates[rows[span] - start, columns[span]] = np.nan
            threshold = np.fmin.reduce(estimates, axis=1) + 2 * tolerance
            candidate_rows, candidate_members = nonzero_pairs(
                estimates <= threshold[:, None]
            )
            exact = squared_distances(
                vectors[:, start + candidate_rows], members[:, candidate_members]
            )
            np.minimum.at(min_distances, start + candidate_rows, exact)
        return min_distances


def _count_within_limits(
    values: np.ndarray, rows: np.ndarray, *limit_arrays: np.ndarray
) -> list[np.ndarray]:
    """For each array of limits, count the values in the matching ``rows`` at or below each one."""
    if len(rows) > _LIMITS_PER_SORT * len(values):
        sorted_values = np.sort(values, axis=1)
        return [
            _searchsorted_by_row(sorted_values, rows, limits) for limits in limit_arrays
        ]
    row_values = values.take(rows, axis=0)
    bitmasks = (
        np.packbits(row_values <= limits[:, None], axis=1) for limits in limit_arrays
    )
    return [
        np.bitwise_count(bitmask).sum(axis=1, dtype=np.intp) for bitmask in bitmasks
    ]


def _searchsorted_by_row(
    sorted_values: np.ndarray, rows: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Count the values at or below each limit in its sorted row, by vectorized binary search."""
    width = sorted_values.shape[1]
    values = sorted_values.ravel()
    counts = np.zeros(len(rows), np.intp)
    row_offsets = rows * width - 1
    for bit in reversed(range(width.bit_length())):
        candidate_counts = np.minimum(counts + (1 << bit), width)
        counts = np.where(
            values.take(row_offsets + candidate_counts) <= limits,
            candidate_counts,
            counts,
        )
    return counts
