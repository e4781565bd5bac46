"""Order-independent floating-point summation."""

from __future__ import annotations

from metricrank.functions.vectors import double_literal

_COARSE_GRID = 2.0**-16
_FINE_GRID = 2.0**-50


def round_to_grid(expr: str, grid: float) -> str:
    """Round to the nearest multiple of ``grid``, a power of two. Such multiples sum exactly."""
    return f"(rint(({expr}) * {double_literal(1 / grid)}) * {double_literal(grid)})"


def stable_sum(expr: str) -> str:
    """Sum doubles so that, unlike with ``sum``, the low-order bits do not depend on row order.

    Each value is split into a coarse and a fine part, which are summed separately and exactly.
    Totals above about 1e11 are no longer exact, and are then as accurate as ``sum``.
    """
    coarse = round_to_grid(expr, _COARSE_GRID)
    fine = round_to_grid(f"nanvl({expr} - {coarse}, 0D)", _FINE_GRID)
    return f"(sum({coarse}) + sum({fine}))"
