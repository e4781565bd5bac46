"""Distributions of distances to used and unused items, as a guide to choosing the margin."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from metricrank.factors import Factors
from metricrank.functions.draws import keyed_hash, uniform_index
from metricrank.functions.vectors import array, double_literal
from metricrank.operators.embeddings import pair_distances
from metricrank.operators.interactions import PAIR_KEYS, select_interactions
from metricrank.operators.numbering import add_global_index
from metricrank.operators.skew import lookup_join, estimate_row_bytes
from metricrank.runtime import scratch_table

_FAILURE_PROBABILITY = 1e-6
# Fraction of the error tolerance allocated to sampling. The rest goes to the quantile sketch.
_SAMPLING_ERROR_FRACTION = 0.8


def distance_quantiles(
    interactions: DataFrame,
    factors: Factors,
    percentiles: Sequence[int],
    tolerance: float = 0.005,
    seed: int = 42,
) -> DataFrame:
    """Return ``(kind, pct, n_pairs, distance)`` over all 'used' and 'unused' user-item pairs.

    ``n_pairs`` is exact, and the fraction of distances below a percentile is accurate to within
    ``tolerance``. All used pairs are measured. Unused pairs are estimated from a per-user item
    sample sized by the Dvoretzky-Kiefer-Wolfowitz bound, which avoids a user-item cross join.
    """
    n_users = factors.users.count()
    n_items = factors.items.count()
    factors = replace(factors, n_users=n_users, n_items=n_items)
    pairs = pair_distances(select_interactions(interactions).distinct(), factors)
    used_pairs = scratch_table(pairs.filter("distance IS NOT NULL"))
    n_used = used_pairs.count()
    n_unused = n_users * n_items - n_used
    sample_size = math.log(2 / _FAILURE_PROBABILITY) / (
        2 * (_SAMPLING_ERROR_FRACTION * tolerance) ** 2
    )
    samples_per_user = min(n_items, math.ceil(n_items * sample_size / max(1, n_unused)))
    sampled_pairs = _sample_items(factors, max(1, samples_per_user), seed)
    sampled_pairs = sampled_pairs.join(
        used_pairs.hint("merge"), list(PAIR_KEYS), "anti"
    )

    probabilities = array(double_literal(pct / 100) for pct in percentiles)
    accuracy = math.ceil(2 / ((1 - _SAMPLING_ERROR_FRACTION) * tolerance))
    return (
        used_pairs.selectExpr("'used' AS kind", f"{n_used}L AS n_pairs", "distance")
        .union(
            pair_distances(sampled_pairs, factors).selectExpr(
                "'unused'", f"{n_unused}L", "distance"
            )
        )
        .groupBy("kind", "n_pairs")
        .agg(
            expr(
                f"percentile_approx(distance, {probabilities}, {accuracy}) AS quantiles"
            )
        )
        .selectExpr("*", "posexplode(quantiles) AS (position, distance)")
        .selectExpr(
            "kind",
            f"{array(map(str, percentiles))}[position] AS pct",
            "n_pairs",
            "distance",
        )
    )


def _sample_items(factors: Factors, samples_per_user: int, seed: int) -> DataFrame:
    """Sample distinct items per user as a slice of the shuffled catalog at a random offset."""
    shuffled = factors.items.selectExpr(
        "item_id", f"{keyed_hash(seed, 'deal', 'item_id')} AS draw"
    )
    catalog, n_items = add_global_index(shuffled, "item_idx", ["draw", "item_id"])
    start_idx = uniform_index(keyed_hash(seed, "stretch", "user_id"), n_items)
    samples = factors.users.selectExpr(
        "user_id", f"explode(sequence(1, {samples_per_user})) AS n"
    )
    samples = samples.selectExpr(
        "user_id", f"({start_idx} + n) % {max(1, n_items)} AS item_idx"
    )
    return lookup_join(
        samples, catalog, ["item_idx"], table_bytes=n_items * estimate_row_bytes(3)
    ).select(*PAIR_KEYS)
