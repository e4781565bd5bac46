"""Row-wise AdaGrad optimiser (one accumulator per vector), followed by norm clipping.

``state`` is ``(side, id, features, grad_sq_sum)``, and ``gradients`` is ``(side, id, gradient)``
with any number of rows per id. Only gradients are shuffled, after partial aggregation of hot ids.
Their sums are broadcast when the state is small, and use a bucketed join when it is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from metricrank.functions import vectors as V
from metricrank.operators.columns import with_computed_columns

_SIDES = ("user", "item")


def adagrad_accumulate(
    state: DataFrame, gradients: DataFrame, rank: int, is_small: bool = False
) -> DataFrame:
    """Return ``(side, id, features, gradient, has_gradient, old_sum, new_sum)`` per state row.

    Gradients are summed per id, then the squared norm of that sum is added to the accumulator. Set
    ``is_small`` when the gradients are known to have few enough distinct ids to broadcast.
    """

    def gradient_sum_expr(side: str) -> str:
        side_gradient = f"IF(side = '{side}', gradient, NULL)"
        return f"IF(count({side_gradient}) > 0, {V.aggregate_elementwise('sum', side_gradient, rank)}, NULL) AS of_{side}"

    # Pivot both sides of an id into one row, so that the join key matches the bucketing key.
    gradient_sums = gradients.groupBy("id").agg(
        *(expr(gradient_sum_expr(side)) for side in _SIDES)
    )
    grad_sq_norm = f"IF(has_gradient, {V.squared_norm('gradient', rank)}, 0D)"
    return (
        state.join(
            gradient_sums.hint("broadcast" if is_small else "merge"), "id", "left"
        )
        .selectExpr(
            "side",
            "id",
            "features",
            "IF(side = 'user', of_user, of_item) AS gradient",
            "gradient IS NOT NULL AS has_gradient",
            f"{V.require_rank('grad_sq_sum', rank, 'features')} AS old_sum",
        )
        .selectExpr("*", f"old_sum + {grad_sq_norm} AS new_sum")
    )


def adagrad_update(
    state: DataFrame,
    gradients: DataFrame,
    rank: int,
    step_size: float,
    max_sq_norm: float,
    is_small: bool = False,
    only_changed: bool = False,
) -> DataFrame:
    """Apply one step, ``v - step_size * gradient / sqrt(new_sum)``, then clip the norms.

    The step is skipped if the accumulator is 0. All users are clipped, but only items with a
    gradient. With ``only_changed``, ids that have no gradient and need no clipping are omitted.
    """
    accumulated = adagrad_accumulate(state, gradients, rank, is_small)
    if only_changed:
        exceeds_max_norm = f"sqrt({V.squared_norm('features', rank)}) > sqrt({V.double_literal(max_sq_norm)})"
        accumulated = accumulated.filter(
            f"has_gradient OR side = 'user' AND {exceeds_max_norm}"
        )
    learning_rate = (
        f"IF(new_sum > 0, {V.double_literal(step_size)} / sqrt(new_sum), 0D)"
    )
    new_features = V.build_vector(
        lambda dim: f"features[{dim}] - rate * gradient[{dim}]", rank
    )
    clip_factor = f"IF(side = 'user' OR has_gradient, {V.clip_factor('sq_norm', max_sq_norm)}, 1D)"
    updated = (
        accumulated.selectExpr("*", f"{learning_rate} AS rate")
        .selectExpr("*", f"IF(has_gradient, {new_features}, features) AS moved")
        .selectExpr("*", f"{V.squared_norm('moved', rank)} AS sq_norm")
        .selectExpr("*", f"{clip_factor} AS shrink")
    )
    clipped = with_computed_columns(
        updated, features=V.scale_vector("moved", "shrink", rank)
    )
    return clipped.selectExpr("side", "id", "features", "new_sum AS grad_sq_sum")
