"""Train/validation splits of interactions, and the evaluation sets built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from metricrank.functions.draws import keyed_hash, uniform
from metricrank.functions.vectors import double_literal
from metricrank.operators.interactions import PAIR_KEYS, item_list_expr, pair_counts
from metricrank.operators.skew import (
    HotKeys,
    apply_per_key,
    repeat_rows,
    salted_join,
    settle,
    materialize_and_join,
)

TRAIN_FRACTION = 0.8


def holdout_split(
    rows: DataFrame, seed: int, train_fraction: float = TRAIN_FRACTION, repeat: int = 0
) -> DataFrame:
    """Randomly assign rows to 'train' or 'valid', as ``(user_id, item_id, copy_no, split_name)``.

    Duplicates of a pair are numbered and assigned independently, so a pair can appear in both
    splits. Each ``repeat`` gives an independent split under the same seed.
    """
    if not 0 <= train_fraction <= 1:
        raise ValueError(f"train_fraction must be from 0 to 1, not {train_fraction}")
    random_expr = uniform(
        keyed_hash(seed, "split", str(repeat), "user_id", "item_id", "copy_no")
    )
    numbered_rows = apply_per_key(
        rows.select(*PAIR_KEYS),
        "user_id",
        _expand_pair_counts,
        _expand_pair_counts_locally,
    )
    return numbered_rows.selectExpr(
        "*",
        f"IF({random_expr} < {double_literal(train_fraction)}, 'train', 'valid') AS split_name",
    )


def _expand_pair_counts(rows: DataFrame) -> DataFrame:
    return repeat_rows(pair_counts(rows), "n_rows", _has_hot_pair(rows))


def _expand_pair_counts_locally(rows: DataFrame) -> DataFrame:
    return repeat_rows(
        pair_counts(rows).sortWithinPartitions("user_id"), "n_rows", False
    )


def _has_hot_pair(rows: DataFrame) -> bool:
    return HotKeys.of(rows, PAIR_KEYS) is not None


def drop_seen(valid: DataFrame, train: DataFrame) -> DataFrame:
    """Return the validation rows whose pair does not occur in training, preserving duplicates."""
    unseen_pairs = (
        count_split_pairs(train, valid).filter("n_held_out > 0").drop("n_seen")
    )
    return repeat_rows(unseen_pairs, "n_held_out", _has_hot_pair(valid)).drop("copy_no")


def holdout_entries(train: DataFrame, valid: DataFrame) -> DataFrame:
    """Union both splits as ``(user_id, item_id, n_seen, n_held_out)``, for a single evaluation.

    Training rows are not aggregated, which avoids shuffling the larger split. For repeated
    evaluation, prefer materializing the more compact output of ``count_split_pairs``.
    """
    seen = train.selectExpr(*PAIR_KEYS, "1L AS n_seen", "0L AS n_held_out")
    return seen.union(pair_counts(valid).selectExpr(*PAIR_KEYS, "0L", "n_rows"))


def count_split_pairs(
    train: DataFrame, valid: DataFrame, by_user: bool = False
) -> DataFrame:
    """Return ``(user_id, item_id, n_seen, n_held_out)`` for every pair in either split.

    ``n_seen`` counts the pair's training rows. ``n_held_out`` counts its validation rows, and is 0
    for a pair that also occurs in training. ``by_user`` co-locates each user's pairs, which avoids
    a shuffle if they are collected into lists next.
    """
    stacked = _union_splits(train, valid)
    return (
        apply_per_key(stacked, "user_id", _count_seen_and_held_out)
        if by_user
        else _count_seen_and_held_out(stacked)
    )


def _union_splits(train: DataFrame, valid: DataFrame) -> DataFrame:
    seen = train.selectExpr(*PAIR_KEYS, "true AS is_train")
    return seen.union(valid.selectExpr(*PAIR_KEYS, "false AS is_train"))


def _count_seen_and_held_out(stacked: DataFrame) -> DataFrame:
    return (
        stacked.groupBy(*PAIR_KEYS)
        .agg(expr("count_if(is_train) AS n_seen"), expr("count(*) AS n_rows"))
        .selectExpr(*PAIR_KEYS, "n_seen", "IF(n_seen = 0, n_rows, 0L) AS n_held_out")
    )


def _filter_to_train_items(train: DataFrame, valid: DataFrame) -> DataFrame:
    train_items = train.select("item_id").distinct()
    return materialize_and_join(valid, train_items, ["item_id"], "semi")


def eval_entries(train: DataFrame, valid: DataFrame) -> DataFrame:
    """Build evaluation sets with one row per user and item, in the ``count_split_pairs`` schema.

    A validation row is held out if its user and item occur in training but its pair does not. Only
    users with a held-out row get a set. This long format lets a set of any size span many tasks.
    """
    stacked = _union_splits(train, _filter_to_train_items(train, valid))
    return apply_per_key(stacked, "user_id", _entries, _build_entries_locally)


def _build_entries_locally(stacked: DataFrame) -> DataFrame:
    user_window = "OVER (PARTITION BY user_id)"
    return (
        _count_seen_and_held_out(stacked)
        .selectExpr(
            "*",
            f"max(n_seen) {user_window} > 0 AND max(n_held_out) {user_window} > 0 AS has_set",
        )
        .filter("has_set AND user_id IS NOT NULL")
        .drop("has_set")
    )


def _entries(stacked: DataFrame) -> DataFrame:
    counts = settle(_count_seen_and_held_out(stacked))
    eval_users = (
        counts.groupBy("user_id")
        .agg(expr("max(n_seen) > 0 AND max(n_held_out) > 0 AS has_set"))
        .filter("has_set")
        .select("user_id")
    )
    return salted_join(counts, eval_users, ["user_id"], "semi")


def eval_sets(train: DataFrame, valid: DataFrame) -> DataFrame:
    """Return the sets of ``eval_entries`` for export, as ``(user_id, seen, held_out)``.

    Both lists are sorted in ascending order and preserve duplicates.
    """
    return (
        count_split_pairs(train, _filter_to_train_items(train, valid))
        .groupBy("user_id")
        .agg(
            expr(f"{item_list_expr('n_seen')} AS seen"),
            expr(f"{item_list_expr('n_held_out')} AS held_out"),
        )
        .filter("size(seen) > 0 AND size(held_out) > 0")
    )


def explode_eval_sets(sets: DataFrame, key: str = "user_id") -> DataFrame:
    """Explode ``seen`` and ``held_out`` lists into ``(key, item_id, n_seen, n_held_out)``."""
    return (
        sets.selectExpr(
            key,
            "size(seen) AS n_first",
            "posexplode(concat(seen, held_out)) AS (place, item_id)",
        )
        .groupBy(key, "item_id")
        .agg(
            expr("count_if(place < n_first) AS n_seen"),
            expr("count_if(place >= n_first) AS n_held_out"),
        )
    )
