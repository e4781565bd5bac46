"""Incrementally update a stored model without retraining from scratch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from metricrank.factors import Factors
from metricrank.operators.embeddings import init_embeddings
from metricrank.operators.skew import lookup_join, settle, materialize_and_join
from metricrank.settings import Settings
from metricrank.training.data import TrainingSet
from metricrank.training.trainer import TrainingRun, fit


def _require_rank(model: Factors, settings: Settings) -> None:
    if model.rank != settings.rank:
        raise ValueError(
            f"the model has rank {model.rank}, but the settings say {settings.rank}"
        )


def warm_start(
    interactions: DataFrame, model: Factors, settings: Settings, folder: str
) -> DataFrame:
    """Continue training a stored model on new interactions.

    Returns ``(side, id, features, grad_sq_sum, origin)``. ``origin`` is 'continued' for ids trained
    from their stored vector and AdaGrad accumulator, 'new' for ids not in the model, and 'idle'
    for ids absent from the interactions, which pass through unchanged.
    """
    _require_rank(model, settings)
    trained = fit(interactions, settings, folder, start=model.stacked()).stacked()
    previous = model.stacked().selectExpr(
        "side", "id", "struct(features, grad_sq_sum) AS old"
    )
    return trained.join(previous, ["side", "id"], "full").selectExpr(
        "side",
        "id",
        "coalesce(features, old.features) AS features",
        "coalesce(grad_sq_sum, old.grad_sq_sum) AS grad_sq_sum",
        """CASE WHEN features IS NULL THEN 'idle' WHEN old IS NULL THEN 'new'
           ELSE 'continued' END AS origin""",
    )


def fold_in_users(
    interactions: DataFrame, model: Factors, settings: Settings, folder: str
) -> DataFrame:
    """Learn ``(user_id, features, grad_sq_sum, n_rows)`` for users that are not in the model.

    Only their interactions with known items are used. Candidates are sampled from all of the
    model's items, whose vectors stay frozen.
    """
    _require_rank(model, settings)
    known_item_rows = lookup_join(
        interactions, model.items.select("item_id"), ["item_id"], "semi"
    )
    # Existing users far outnumber new ones, so semi-join against the smaller set of new users.
    new_user_rows = materialize_and_join(
        known_item_rows, _find_new_users(interactions, model), ["user_id"], "semi"
    )
    data = TrainingSet.store(settle(new_user_rows), folder, settings.n_strata)
    initial_state = init_embeddings(data.user_ids(), settings.rank, settings.seed)
    users = (
        TrainingRun(data, settings, folder, fixed_items=model.items)
        .start(initial_state)
        .users
    )
    return users.join(
        data.strata.users.select("user_id", "n_rows").hint("merge"), "user_id"
    )


def _find_new_users(interactions: DataFrame, model: Factors) -> DataFrame:
    """Return users missing from the model, avoiding an anti-join that would shuffle every row."""
    return (
        interactions.selectExpr("user_id", "false AS is_known")
        .union(model.users.selectExpr("user_id", "true"))
        .groupBy("user_id")
        .agg(expr("bool_or(is_known) AS is_known"))
        .filter("NOT is_known")
        .select("user_id")
    )
