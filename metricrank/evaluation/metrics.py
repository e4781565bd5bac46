"""Ranking quality metrics. Each user-item pair is weighted by its row count.

The *gain* of a rank is ``1 / log2(rank + 2)``: 1 at rank 0, with a logarithmic discount after that.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from metricrank.evaluation.ranks import COUNTS_ONLY, heldout_ranks, training_ranks
from metricrank.factors import Factors
from metricrank.functions.sums import stable_sum
from metricrank.functions.vectors import squared_distance
from metricrank.operators.interactions import count_rows, pair_counts
from metricrank.operators.skew import HotKeys, lookup_join, settle, materialize_and_join
from metricrank.operators.splits import (
    explode_eval_sets,
    holdout_entries,
    count_split_pairs,
)
from metricrank.runtime import (
    cut_lineage,
    repartition_by_row_count,
    scratch_table,
    materialize_with_metrics,
)
from metricrank.search.rivals import BallCatalog, CompetitorOptions
from metricrank.settings import Settings

_TOTAL_GAIN = stable_sum("n_rows / log2(item_rank + 2)")
_MEAN_SCORE = f"{stable_sum('score')} / count(*) AS score"
# A popularity-ranking task holds two copies of each pair for aggregation and one for sorting.
_PAIR_SIZE_MULTIPLIER = 3


def _combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row, in a single job."""
    combined, *others = aggregates
    for other in others:
        combined = combined.unionByName(other, allowMissingColumns=True)
    return combined.selectExpr(*(f"max({name}) AS {name}" for name in combined.columns))


def user_rank_scores(ranks: DataFrame, key: str = "user_id") -> DataFrame:
    """Return ``(key, n_rows, score)`` with the mean gain of each user's held-out rows."""
    return ranks.groupBy(key).agg(
        expr("sum(n_rows) AS n_rows"), expr(f"{_TOTAL_GAIN} / sum(n_rows) AS score")
    )


def evaluate(
    entries: DataFrame, factors: Factors, catalog: BallCatalog | None = None
) -> DataFrame:
    """Return one row ``(n_users, n_rows, score)``, weighting all users equally.

    The score is in (0, 1], higher is better, and it is null if no user can be scored.
    """
    ranks = heldout_ranks(entries, factors, catalog=catalog, rivalry=COUNTS_ONLY)
    return user_rank_scores(ranks).selectExpr(
        "count(*) AS n_users", "coalesce(sum(n_rows), 0L) AS n_rows", _MEAN_SCORE
    )


def evaluate_sets(
    eval_sets: DataFrame, factors: Factors, catalog: BallCatalog | None = None
) -> DataFrame:
    """Score ``(set_id, user_id, seen, held_out)`` sets as one row ``(n_sets, n_scored, score)``."""
    eval_sets = settle(eval_sets)
    vectors = factors.join_vectors(
        eval_sets.select("set_id", "user_id"), "user", "features"
    )
    entries = explode_eval_sets(eval_sets, "set_id")
    model = factors.with_users(vectors)
    ranks = heldout_ranks(
        entries, model, "set_id", catalog, rank_seen=True, rivalry=COUNTS_ONLY
    )
    return _combine_aggregates(
        eval_sets.selectExpr("count(*) AS n_sets"),
        user_rank_scores(ranks, "set_id").selectExpr(
            "count(*) AS n_scored", _MEAN_SCORE
        ),
    )


def train_rank_loss(
    train: DataFrame, factors: Factors, catalog: BallCatalog | None = None
) -> DataFrame:
    """Return one row ``(n_rows, loss)`` over the training rows that have both vectors.

    A row's loss is the amount by which its item's distance exceeds that of the nearest unused item,
    times ``log2(rank + 2)``. Lower is better. No margin or dropout is applied.
    """
    return _rank_loss_from_counts(pair_counts(train), factors, catalog)


def _rank_loss_from_counts(
    counts: DataFrame, factors: Factors, catalog: BallCatalog | None
) -> DataFrame:
    row_loss = "IF(item_rank = 0, 0D, (distance - nearest_rival) * log2(item_rank + 2))"
    ranks = training_ranks(counts, factors, catalog)
    return ranks.selectExpr("n_rows", f"n_rows * {row_loss} AS loss").selectExpr(
        "coalesce(sum(n_rows), 0L) AS n_rows",
        f"{stable_sum('loss')} / sum(n_rows) AS loss",
    )


def exact_rank_weights(
    train: DataFrame, factors: Factors, settings: Settings
) -> DataFrame:
    """Return ``(user_id, item_id, n_rows, n_impostors, weight, step_chance)`` per training pair.

    ``n_impostors`` is the exact number of unused items that violate the pair's margin, which a
    training step estimates from sampled candidates. ``weight`` is the rank weight for that count.
    ``step_chance`` is the probability that the candidates include an impostor. A low value means
    that more candidates are needed.
    """
    catalog = BallCatalog.of(factors)
    options = CompetitorOptions(settings.margin, with_nearest=False)
    miss_probability = (
        f"pow(1 - item_rank / {max(1, catalog.size)}, {settings.n_candidates})"
    )
    return training_ranks(pair_counts(train), factors, catalog, options).selectExpr(
        "user_id",
        "item_id",
        "n_rows",
        "item_rank AS n_impostors",
        "IF(item_rank > 0, log2(item_rank + 3), 0D) AS weight",
        f"1 - {miss_probability} AS step_chance",
    )


@dataclass(frozen=True)
class ProgressMetrics:
    """A model's training loss and validation score, with the counts they are averaged over."""

    n_rows: int
    train_loss: float | None
    n_users: int
    valid_score: float | None


def measure_progress(
    counts: DataFrame, validation: DataFrame, factors: Factors
) -> ProgressMetrics:
    """Compute the loss on the training rows' ``pair_counts`` and the score on ``validation``.

    ``validation`` holds either entries, as for ``evaluate``, or sets, as for ``evaluate_sets``.
    """
    catalog = BallCatalog.of(factors)
    if "set_id" in validation.columns:
        score = evaluate_sets(validation, factors, catalog).drop("n_sets")
    else:
        score = evaluate(validation, factors, catalog).drop("n_rows")
    progress = ProgressMetrics(
        *_combine_aggregates(
            _rank_loss_from_counts(counts, factors, catalog), score
        ).first()
    )
    catalog.release()
    return progress


def recall_at_k(ranks: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Return ``(k, n_users, hit_rate, recall)``. A hit is a held-out row with a rank below ``k``.

    ``hit_rate`` is the fraction of users with a hit, and ``recall`` is the mean per-user recall.
    """
    user_recall = ranks.groupBy("user_id").agg(
        *(
            expr(f"sum(IF(item_rank < {k}, n_rows, 0)) / sum(n_rows) AS at_{k}")
            for k in ks
        )
    )
    stack_args = ", ".join(f"{k}, avg(int(at_{k} > 0)), avg(at_{k})" for k in ks)
    return user_recall.selectExpr(
        f"stack({len(ks)}, {stack_args}) AS (k, hit_rate, recall)",
        "count(*) AS n_users",
    ).select("k", "n_users", "hit_rate", "recall")


def score_by_activity(ranks: DataFrame, train: DataFrame) -> DataFrame:
    """Break down ranking quality by the user's and the item's training row counts.

    A band is the row count rounded down to a power of ten, or 0 if there are no rows. Returns
    ``(user_band, item_band, n_rows, n_users, mean_rank, mean_gain)``.
    """
    power_of_ten = "bigint(rpad('1', length(string(n_rows)), '0'))"
    user_bands, item_bands = (
        count_rows(train, f"{side}_id").selectExpr(
            f"{side}_id", f"{power_of_ten} AS {side}_band"
        )
        for side in ("user", "item")
    )
    user_totals = (
        materialize_and_join(ranks, item_bands, ["item_id"], "left")
        .groupBy("user_id", expr("coalesce(item_band, 0L) AS item_band"))
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(n_rows * double(item_rank)) AS total_rank"),
            expr(f"{_TOTAL_GAIN} AS total_gain"),
        )
    )
    return (
        user_totals.join(user_bands, "user_id")
        .groupBy("user_band", "item_band")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("count(*) AS n_users"),
            expr("sum(total_rank) / sum(n_rows) AS mean_rank"),
            expr("sum(total_gain) / sum(n_rows) AS mean_gain"),
        )
    )


def popularity_ranks(train: DataFrame, valid: DataFrame, factors: Factors) -> DataFrame:
    """Rank held-out items by training row count, returning ``(user_id, n_rows, item_rank)``.

    The order is the same for all users, so an item's competitors are counted once and each user's
    own items are then subtracted. This takes one shuffle by user into partitions of bounded size.
    To avoid skew, a hot user's rows stay distributed until they are aggregated to one row per
    distinct item row count. A table of ``n`` rows has fewer than ``sqrt(2n)`` distinct counts.
    """
    item_counts, totals = materialize_with_metrics(
        count_rows(train, "item_id"), cut_lineage, n_rows="sum(n_rows)"
    )
    catalog_counts = factors.items.select("item_id").join(
        item_counts, "item_id", "left"
    )
    catalog_counts = scratch_table(catalog_counts.fillna(0, ["n_rows"]))
    histogram = catalog_counts.groupBy("n_rows").count()
    histogram = histogram.selectExpr(
        "n_rows", "sum(count) OVER (ORDER BY n_rows DESC) AS n_as_popular"
    )
    positions = lookup_join(catalog_counts, histogram, ["n_rows"]).select(
        "item_id", "n_as_popular"
    )

    n_buffered_rows = _PAIR_SIZE_MULTIPLIER * ((totals["n_rows"] or 0) + valid.count())
    hot_keys = HotKeys.of(
        train.select("user_id").union(valid.select("user_id")), ["user_id"]
    )
    if hot_keys:
        (train, hot_train), (valid, hot_valid) = hot_keys.split(train), hot_keys.split(
            valid
        )
    train, valid = (
        repartition_by_row_count(df, n_buffered_rows, "user_id")
        for df in (train, valid)
    )
    ranks = _exclude_user_items(_join_popularity_positions(train, valid, positions))
    if hot_keys:
        by_position = _join_popularity_positions(
            hot_train, hot_valid, positions
        ).groupBy("user_id", "n_as_popular")
        sums = (F.sum(name).alias(name) for name in ("n_items", "n_seen", "n_held_out"))
        ranks = ranks.union(_exclude_user_items(by_position.agg(*sums)))
    ranks = ranks.join(factors.users.select("user_id").hint("merge"), "user_id", "semi")
    # Score the few remaining rows in a separate stage to reduce memory use in the ranking tasks.
    return ranks.hint("rebalance", col("user_id"))


def _join_popularity_positions(
    train: DataFrame, valid: DataFrame, positions: DataFrame
) -> DataFrame:
    joined = lookup_join(
        count_split_pairs(train, valid), positions, ["item_id"], "left"
    )
    return joined.selectExpr(
        "user_id", "n_as_popular", "1L AS n_items", "n_seen", "n_held_out"
    )


def _exclude_user_items(user_positions: DataFrame) -> DataFrame:
    """Subtract each user's own items from the popularity positions, using a single sort.

    Returns ``(user_id, n_rows, item_rank)`` for each user and position with held-out rows.
    """
    position_window = "PARTITION BY user_id ORDER BY n_as_popular NULLS LAST"
    unbounded_window = (
        f"{position_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        user_positions.selectExpr(
            "user_id",
            "n_as_popular",
            "n_held_out",
            f"n_as_popular - sum(n_items) OVER ({position_window}) AS item_rank",
            f"max(n_seen) OVER ({unbounded_window}) > 0 AS is_trained",
        )
        .filter("is_trained AND n_held_out > 0 AND item_rank IS NOT NULL")
        .selectExpr(
            "user_id",
            f"sum(n_held_out) OVER ({position_window} RANGE CURRENT ROW) AS n_rows",
            "item_rank",
            f"row_number() OVER ({position_window}) = rank() OVER ({position_window}) AS is_first_of_tie",
        )
        .filter("is_first_of_tie")
        .drop("is_first_of_tie")
    )


def popularity_baseline(
    train: DataFrame, valid: DataFrame, factors: Factors
) -> DataFrame:
    """Return one row ``(n_users, model_score, popularity_score)`` over the same held-out rows."""
    model_metrics = evaluate(holdout_entries(train, valid), factors)
    popularity_scores = user_rank_scores(popularity_ranks(train, valid, factors))
    return _combine_aggregates(
        model_metrics.selectExpr("n_users", "score AS model_score"),
        popularity_scores.selectExpr(_MEAN_SCORE).toDF("popularity_score"),
    )


def compare_models(
    entries: DataFrame, factors: Factors, new_users: DataFrame
) -> DataFrame:
    """Return ``(user_id, old_score, new_score, moved)`` for scored users who have a new vector.

    ``moved`` is the squared distance between a user's old and new vectors.
    """
    vector_pairs = settle(
        factors.users.selectExpr("user_id", "features AS old").join(
            new_users.selectExpr("user_id", "features AS new"), "user_id"
        )
    )
    matched_entries = lookup_join(
        entries, vector_pairs.select("user_id"), ["user_id"], "semi"
    )
    catalog = BallCatalog.of(factors)

    def score_users(version: str) -> DataFrame:
        model = factors.with_users(
            vector_pairs.selectExpr("user_id", f"{version} AS features")
        )
        ranks = heldout_ranks(
            matched_entries, model, catalog=catalog, rivalry=COUNTS_ONLY
        )
        return user_rank_scores(ranks).selectExpr(
            "user_id", f"score AS {version}_score"
        )

    drift = vector_pairs.selectExpr(
        "user_id", f"{squared_distance('old', 'new', factors.rank)} AS moved"
    )
    return score_users("old").join(score_users("new"), "user_id").join(drift, "user_id")
