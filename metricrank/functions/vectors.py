"""Vector arithmetic on ``array<double>`` columns.

A *term* is a function from a coordinate's index, as SQL, to an expression. For short vectors the
terms are written out, which keeps them in generated code. For long ones that code would grow too
large, and they become a loop. Sums run in coordinate order either way, as they do in the NumPy
kernels, so all give the same bits and the same ties.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

Term = Callable[[str], str]

# Above this rank, the widest stage of a training step exceeds the JVM's JIT compilation size limit.
_MAX_UNROLLED_RANK = 10


def double_literal(value: float) -> str:
    """Format a SQL double literal. Without the suffix Spark would parse it as a decimal."""
    return f"{float(value)!r}D"


def array(elements: Iterable[str]) -> str:
    """Build an array from the given elements."""
    return f"array({', '.join(elements)})"


def build_vector(term: Term, rank: int) -> str:
    """Build a vector by evaluating ``term`` at each coordinate."""
    if rank > _MAX_UNROLLED_RANK:
        return f"transform(sequence(0, {rank - 1}), _dim -> {term('_dim')})"
    return array(term(str(dim)) for dim in range(rank))


def sum_coordinates(term: Term, rank: int) -> str:
    """Sum ``term`` over all coordinates."""
    if rank > _MAX_UNROLLED_RANK:
        return f"aggregate(sequence(0, {rank - 1}), 0D, (_sum, _dim) -> _sum + {term('_dim')})"
    return f"({' + '.join(term(str(dim)) for dim in range(rank))})"


def aggregate_elementwise(agg_func: str, vector: str, rank: int) -> str:
    """Apply an aggregate function element-wise to a group's vectors, returning a vector.

    Aggregating scalars instead of arrays lets Spark use hash aggregation and avoid a sort.
    """
    return array(f"{agg_func}({vector}[{dim}])" for dim in range(rank))


def require_rank(expr: str, rank: int, *vectors: str) -> str:
    """Wrap ``expr`` to raise an error if the size of any array column differs from ``rank``."""
    size_mismatch = " OR ".join(f"array_size({vector}) != {rank}" for vector in vectors)
    return f"IF({size_mismatch}, raise_error('expected a vector of {rank} coordinates'), {expr})"


def scale_vector(vector: str, factor: str, rank: int) -> str:
    """Multiply an array column by a scalar."""
    return build_vector(lambda dim: f"{vector}[{dim}] * {factor}", rank)


def squared_norm(vector: str, rank: int) -> str:
    """Return the squared L2 norm of an array column. ``pow(x, 2)`` is exactly ``x * x``."""
    return sum_coordinates(lambda dim: f"pow({vector}[{dim}], 2D)", rank)


def squared_distance(left: str, right: str, rank: int) -> str:
    """Return the squared Euclidean distance between two array columns, null if either is null."""
    total = sum_coordinates(
        lambda dim: f"pow({left}[{dim}] - {right}[{dim}], 2D)", rank
    )
    return require_rank(total, rank, left, right)


def clip_factor(sq_norm: str, max_sq_norm: float) -> str:
    """Return the scale factor that clips a vector's squared norm to ``max_sq_norm``."""
    bound = double_literal(max_sq_norm)
    return f"IF({sq_norm} > {bound}, sqrt({bound}) / sqrt({sq_norm}), 1D)"


def is_finite(expr: str) -> str:
    """Check that a double is not null, NaN or infinite. Spark orders NaN above infinity."""
    return f"coalesce(abs({expr}) < double('Infinity'), false)"
