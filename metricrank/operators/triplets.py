"""Compute triplet margins, hard negatives and gradients from samples and their candidates.

A *sample* ``(sample_id, user_id, item_id, dropped)`` is a positive user-item pair. A *candidate*
``(sample_id, draw_no, neg_id, dropped)`` is a negative item drawn for that sample.
``dropped`` lists the dimensions that dropout zeroes in the difference between the user and item
vectors. The masked difference is ``p`` for the positive item and ``q`` for the candidate.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from metricrank.factors import Factors
from metricrank.functions import vectors as V
from metricrank.operators.columns import with_computed_columns
from metricrank.operators.skew import estimate_row_bytes, salted_join
from metricrank.runtime import get_broadcast_threshold, scratch_table


def triplet_margins(
    samples: DataFrame, candidates: DataFrame, factors: Factors, margin: float
) -> DataFrame:
    """Return one row per candidate, with ``violation = margin + |p|^2 - |q|^2``.

    The output also includes the sample's ids, ``p``, ``q``, ``pos_distance`` and ``neg_distance``.
    Candidates with no matching sample, or missing any of the three vectors, are dropped.
    """
    rank = factors.rank
    factors = replace(factors, n_items=factors.n_items or factors.items.count())
    diff_expr = V.build_vector(
        lambda d: f"IF(array_contains(dropped, {d}), 0D, user_vector[{d}] - item_vector[{d}])",
        rank,
    )
    checked_diff_expr = V.require_rank(diff_expr, rank, "user_vector", "item_vector")

    samples = samples.select("sample_id", "user_id", "item_id", "dropped")
    samples_with_users = factors.join_vectors(samples, "user", "user_vector")
    # Null masks nothing, just like an empty array, but takes no space in a shuffled or sorted row.
    dropped_expr = "nullif(dropped, array()) AS dropped"
    projected_candidates = candidates.selectExpr(
        "sample_id", "draw_no", "neg_id", dropped_expr
    )

    def with_positive_diff(df: DataFrame) -> DataFrame:
        return (
            with_computed_columns(
                factors.join_vectors(df, "item", "item_vector"), p=checked_diff_expr
            )
            .selectExpr(
                *df.columns, "p", f"{V.squared_norm('p', rank)} AS pos_distance"
            )
            .drop("dropped")
        )

    def join_negative_vectors(df: DataFrame) -> DataFrame:
        return factors.join_vectors(df, "item", "item_vector", key="neg_id")

    # Minimise the shuffled row width on both sides: join the item vectors last if they can be
    # broadcast, and first otherwise. Both plans leave rows grouped by sample for hardest_negatives.
    if factors.n_items * estimate_row_bytes(rank + 1) <= get_broadcast_threshold(
        samples.sparkSession
    ):
        negatives = join_negative_vectors(
            salted_join(
                projected_candidates,
                samples_with_users,
                ["sample_id"],
                widen=with_positive_diff,
            )
        )
    else:
        materialized_candidates = scratch_table(
            join_negative_vectors(projected_candidates)
        )
        negatives = salted_join(
            materialized_candidates,
            with_positive_diff(samples_with_users),
            ["sample_id"],
        )
    return (
        with_computed_columns(negatives, q=checked_diff_expr)
        .selectExpr("*", f"{V.squared_norm('q', rank)} AS neg_distance")
        .selectExpr(
            "*",
            f"{V.double_literal(margin)} + pos_distance - neg_distance AS violation",
        )
        .drop("dropped", "user_vector", "item_vector")
    )


def impostors(margins: DataFrame) -> DataFrame:
    """Return candidates with ``violation >= 0``, excluding the sample's positive item."""
    return margins.filter("violation >= 0 AND neg_id != item_id")


def count_impostors(impostors_df: DataFrame) -> DataFrame:
    """Return ``(sample_id, n_impostors)``. An item that was drawn twice counts twice."""
    return impostors_df.groupBy("sample_id").agg(expr("count(*) AS n_impostors"))


def hardest_negatives(impostors_df: DataFrame) -> DataFrame:
    """Return each sample's impostor with the largest violation, along with ``n_impostors``.

    Ties are broken by the lowest ``draw_no``.
    """
    impostor_struct = "struct(user_id, item_id, draw_no, neg_id, violation, p, q)"
    return (
        impostors_df.groupBy("sample_id")
        .agg(
            expr(
                f"max_by({impostor_struct}, struct(violation, -bigint(draw_no))) AS hardest"
            ),
            expr("count(*) AS n_impostors"),
        )
        .select("sample_id", "hardest.*", "n_impostors")
    )


def rank_weights(
    impostor_counts: DataFrame, n_items: int, n_candidates: int
) -> DataFrame:
    """Add ``est_rank``, the impostor fraction scaled to the catalogue size, and ``weight``.

    The weight increases with the rank, so poorly ranked samples contribute larger gradients.
    """
    return impostor_counts.selectExpr(
        "*", f"{n_items}L * n_impostors DIV {n_candidates} + 1 AS est_rank"
    ).selectExpr("*", "log2(est_rank + 2) AS weight")


def gradient_terms(weighted_triplets: DataFrame, rank: int) -> DataFrame:
    """Return the gradient of ``weight * violation`` as three ``(side, id, gradient)`` rows per sample.

    The terms are ``2w(p - q)`` for the user, ``-2wp`` for the positive item and ``2wq`` for the
    hardest negative.
    """
    coefficients = weighted_triplets.selectExpr(
        "weight",
        """inline(array(
            struct('user' AS side, user_id AS id, 2D AS p_share, -2D AS q_share),
            struct('item' AS side, item_id AS id, -2D AS p_share, 0D AS q_share),
            struct('item' AS side, neg_id AS id, 0D AS p_share, 2D AS q_share)))""",
        "p",
        "q",
    )

    def build_term(diff_col: str, dim: str) -> str:
        return f"{diff_col}[{dim}] * ({diff_col}_share * weight)"

    gradient_expr = V.build_vector(
        lambda dim: f"{build_term('p', dim)} + {build_term('q', dim)}", rank
    )
    return coefficients.selectExpr("side", "id", f"{gradient_expr} AS gradient")


def _sum_gradients(terms: DataFrame, side: str, rank: int) -> DataFrame:
    sum_expr = V.aggregate_elementwise("sum", "gradient", rank)
    return (
        terms.filter(f"side = '{side}'")
        .groupBy(expr(f"id AS {side}_id"))
        .agg(expr(f"{sum_expr} AS gradient"), expr("count(*) AS n_terms"))
    )


def user_gradients(terms: DataFrame, rank: int) -> DataFrame:
    """Sum (not average) each user's terms into ``(user_id, gradient, n_terms)``."""
    return _sum_gradients(terms, "user", rank)


def item_gradients(terms: DataFrame, rank: int) -> DataFrame:
    """Sum each item's terms, as a positive and as a negative, into ``(item_id, gradient, n_terms)``."""
    return _sum_gradients(terms, "item", rank)
