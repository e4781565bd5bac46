"""Deterministic, hash-based random sampling.

``rand`` and ``randomSplit`` depend on partitioning and row order, so a retried task can produce
different values than its first attempt. Here each value is a hash of a seed, a namespace and key
columns, so it is reproducible on any cluster and for any input order.
"""

from __future__ import annotations

from metricrank.functions.vectors import double_literal

FRACTION_BITS = 52


def keyed_hash(seed: int, namespace: str, *keys: str) -> str:
    """Hash the integer ``keys`` to 64 random bits. Different namespaces give independent bits."""
    return f"xxhash64({seed}L, '{namespace}', {', '.join(f'bigint({key})' for key in keys)})"


def uniform(bits: str) -> str:
    """Convert 64 random bits to a uniform sample in the open interval (0, 1)."""
    fraction = f"shiftrightunsigned({bits}, {64 - FRACTION_BITS})"
    return f"(({fraction} + 0.5D) * {double_literal(2.0**-FRACTION_BITS)})"


def uniform_index(bits: str, size: str | int) -> str:
    """Convert 64 random bits to a uniform index from 0 to ``size - 1``."""
    return f"floor({uniform(bits)} * {size})"


def normal(first_bits: str, second_bits: str, mean: float, stddev: float) -> str:
    """Convert two independent 64-bit hashes to a normal sample using the Box-Muller transform."""
    standard_normal = f"sqrt(-2D * ln({uniform(first_bits)})) * cos(2D * pi() * {uniform(second_bits)})"
    return f"({double_literal(mean)} + {double_literal(stddev)} * {standard_normal})"
