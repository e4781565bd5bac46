"""Transformations on embedding tables. Vectors are in ``features``; other columns pass through.

A vector whose dimension is not ``rank`` fails the job instead of being truncated or padded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from metricrank.factors import Factors
from metricrank.functions import vectors as V
from metricrank.functions.draws import keyed_hash, normal, uniform
from metricrank.operators.columns import with_computed_columns
from metricrank.operators.interactions import explode_by_side

# Parameters of the normal distribution used to initialise each coordinate.
INIT_MEAN = 0.08
INIT_STDDEV = 0.03


def init_embeddings(ids: DataFrame, rank: int, seed: int) -> DataFrame:
    """Initialise each ``(side, id)`` row with a random vector and a ``grad_sq_sum`` of 0."""
    radius_hash, angle_hash = (
        keyed_hash(seed, salt, "side = 'item'", "id", "dim")
        for salt in ("radius", "angle")
    )
    init_value = normal(radius_hash, angle_hash, INIT_MEAN, INIT_STDDEV)
    features = f"transform(sequence(0, {rank - 1}), dim -> {init_value})"
    return with_computed_columns(ids, features=features, grad_sq_sum="0D")


def _checked_sq_norm_expr(rank: int) -> str:
    return V.require_rank(V.squared_norm("features", rank), rank, "features")


def embedding_norms(vectors: DataFrame, rank: int) -> DataFrame:
    """Add each vector's squared L2 norm, ``sq_norm``, and its L2 norm, ``norm``."""
    with_sq_norm = vectors.selectExpr("*", f"{_checked_sq_norm_expr(rank)} AS sq_norm")
    return with_sq_norm.selectExpr("*", "sqrt(sq_norm) AS norm")


def _with_max_abs_scaling(vectors: DataFrame, rank: int) -> DataFrame:
    """Add ``_ray``, the vector divided by its max absolute value, and its L2 norm, ``_length``.

    Scaling first keeps the sum of squares from overflowing or underflowing to zero.
    """
    max_abs = "greatest(array_max(features), -array_min(features))"
    with_max_abs = vectors.selectExpr(
        "*", f"{V.require_rank(max_abs, rank, 'features')} AS _largest"
    )
    scaled = V.build_vector(
        lambda dim: f"features[{dim}] / IF(_largest = 0, 1D, _largest)", rank
    )
    norm = f"sqrt({V.squared_norm('_ray', rank)}) AS _length"
    return with_computed_columns(with_max_abs, _ray=scaled).selectExpr("*", norm)


def normalize_embeddings(vectors: DataFrame, rank: int) -> DataFrame:
    """Scale every vector to unit L2 norm. Zero vectors are unchanged."""
    unit = V.build_vector(lambda dim: f"_ray[{dim}] / greatest(_length, 1D)", rank)
    return with_computed_columns(
        _with_max_abs_scaling(vectors, rank), features=unit
    ).select(*vectors.columns)


def clip_embeddings(vectors: DataFrame, rank: int, max_sq_norm: float) -> DataFrame:
    """Clip vectors whose squared norm exceeds ``max_sq_norm``, and flag them as ``clipped``."""
    bound = V.double_literal(max_sq_norm)
    exceeds_max_norm = expr(f"{V.squared_norm('features', rank)} > {bound}")
    rescaled = V.scale_vector("_ray", f"(sqrt({bound}) / _length)", rank)
    return with_computed_columns(
        _with_max_abs_scaling(vectors, rank).withColumn("clipped", exceeds_max_norm),
        features=f"IF(clipped, {rescaled}, features)",
    ).select(*vectors.columns, "clipped")


def scale_embeddings(vectors: DataFrame, rank: int, weight: float) -> DataFrame:
    """Multiply every vector by the scalar ``weight``."""
    product = V.scale_vector("features", V.double_literal(weight), rank)
    return vectors.withColumn(
        "features", expr(V.require_rank(product, rank, "features"))
    )


def combine_embeddings(
    left: DataFrame,
    right: DataFrame,
    key: str,
    rank: int,
    **weights: tuple[float, float],
) -> DataFrame:
    """Inner join two embedding tables on ``key`` and compute weighted sums of their vectors.

    Each keyword names an output column and gives the left and right weights: ``shift=(-1, 1)`` is
    ``right - left``.
    """
    joined = left.selectExpr(key, "features AS a").join(
        right.selectExpr(key, "features AS b"), key
    )

    def weighted_sum(left_weight: float, right_weight: float) -> str:
        wa = V.double_literal(left_weight)
        wb = V.double_literal(right_weight)
        total = V.build_vector(lambda dim: f"a[{dim}] * {wa} + b[{dim}] * {wb}", rank)
        return V.require_rank(total, rank, "a", "b")

    return joined.selectExpr(
        key, *(f"{weighted_sum(*w)} AS {name}" for name, w in weights.items())
    )


def embedding_centroids(vectors: DataFrame, by: Sequence[str], rank: int) -> DataFrame:
    """Return the mean vector of each group, with the group size as ``n_rows``."""
    return vectors.groupBy(*by).agg(
        expr(f"{V.aggregate_elementwise('avg', 'features', rank)} AS features"),
        expr(f"count({V.require_rank('1', rank, 'features')}) AS n_rows"),
    )


def dropout_embeddings(
    vectors: DataFrame, key: str, rank: int, rate: float, seed: int
) -> DataFrame:
    """Zero each coordinate with probability ``rate``, without rescaling the others.

    The mask is deterministic per ``seed`` and ``key`` value, and is added as ``dropped``.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must be from 0 to 1, not {rate}")
    mask = V.build_vector(
        lambda dim: f"{uniform(keyed_hash(seed, 'dropout', key, dim))} < {V.double_literal(rate)}",
        rank,
    )
    masked = V.build_vector(
        lambda dim: f"IF(dropped[{dim}], 0D, features[{dim}])", rank
    )
    return vectors.selectExpr("*", f"{mask} AS dropped").withColumn(
        "features", expr(V.require_rank(masked, rank, "features"))
    )


def pair_distances(pairs: DataFrame, factors: Factors) -> DataFrame:
    """Add the squared ``distance`` of each user-item pair, null if either vector is missing."""
    # The user join may need a shuffle, so do it first while the rows are still narrow.
    with_users = factors.join_vectors(pairs, "user", "_user_vector", how="left")
    joined = factors.join_vectors(with_users, "item", "_item_vector", how="left")
    distance = V.squared_distance("_user_vector", "_item_vector", factors.rank)
    return joined.select(*pairs.columns, expr(f"{distance} AS distance"))


def model_coverage(interactions: DataFrame, factors: Factors) -> DataFrame:
    """Report the model's coverage of the interactions: one row for users and one for items.

    ``n_ids`` counts distinct ids, ``n_missing`` those without a vector and ``rows_missing`` their
    interactions. ``n_vectors`` counts stored vectors and ``n_idle`` those with no interactions.
    """
    per_id = (
        explode_by_side(interactions, "1 AS n_rows", "false AS stored")
        .union(factors.stacked().selectExpr("side", "id", "0", "true"))
        .groupBy("side", "id")
        .agg(expr("sum(n_rows) AS n_rows"), expr("bool_or(stored) AS stored"))
        .drop("id")
    )
    placeholder_rows = interactions.sparkSession.sql(
        "VALUES ('user', 0L, false), ('item', 0L, false)"
    )
    return (
        per_id.union(placeholder_rows)
        .groupBy("side")
        .agg(
            expr("count_if(n_rows > 0) AS n_ids"),
            expr("count_if(n_rows > 0 AND NOT stored) AS n_missing"),
            expr("sum(IF(stored, 0, n_rows)) AS rows_missing"),
            expr("count_if(stored) AS n_vectors"),
            expr("count_if(stored AND n_rows = 0) AS n_idle"),
        )
    )
