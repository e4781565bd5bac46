"""A single training step: compute gradients for a batch of samples and update the state."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from metricrank.factors import Factors
from metricrank.operators.adagrad import adagrad_update
from metricrank.operators.interactions import PAIR_KEYS
from metricrank.operators.sampling import run_block_expr
from metricrank.operators.skew import HotKeys, join_with_hot_keys, estimate_row_bytes
from metricrank.operators.triplets import (
    gradient_terms,
    hardest_negatives,
    impostors,
    rank_weights,
    triplet_margins,
)
from metricrank.runtime import get_hot_key_threshold
from metricrank.search.tiles import VectorCatalog, tile_capacity
from metricrank.settings import Settings
from metricrank.training.checkpoints import is_large_state
from metricrank.training.draws import draw_key_sql
from metricrank.training.kernel import mine_fetched_terms, mine_terms, needed_items
from metricrank.training.pages import ItemPages

# Maximum size of one block's fetched vectors, reached when no item is sampled twice.
_BLOCK_BYTES = 64 * 2**20
_GRADIENT_TERMS_SCHEMA = "side STRING, id BIGINT, gradient ARRAY<DOUBLE>"


class CandidatePool:
    """Items for negative sampling: broadcast if they fit, otherwise partitioned into pages once.

    Passing ``batch_size``, in samples, avoids a count job in each step. Set ``may_be_hot`` to false
    if no user can be a hot key within a batch, which also skips the hot-key detection job.
    """

    def __init__(
        self, factors: Factors, batch_size: int | None = None, may_be_hot: bool = True
    ):
        self.catalog = self.pages = None
        self.batch_size = batch_size
        self.may_be_hot = may_be_hot
        if factors.n_items <= tile_capacity(factors.items, factors.rank):
            self.catalog = VectorCatalog.of(factors)
        else:
            self.pages = ItemPages(factors.items, factors.rank)

    def follow(self, factors: Factors) -> None:
        """Refresh the broadcast, if any, with updated vectors for the same items."""
        if self.catalog:
            self.catalog.release()
            self.catalog = VectorCatalog.of(factors)

    def release(self) -> None:
        """Release the broadcast. Every step that uses it must already be materialized."""
        if self.catalog:
            self.catalog.release()


def compute_logged_gradient_terms(
    samples: DataFrame,
    candidates: DataFrame,
    factors: Factors,
    n_items: int,
    settings: Settings,
) -> DataFrame:
    """Compute the gradient terms for a batch with precomputed candidates and dropout."""
    sized_factors = replace(factors, n_items=n_items)
    margins = triplet_margins(samples, candidates, sized_factors, settings.margin)
    weighted = rank_weights(
        hardest_negatives(impostors(margins)), n_items, settings.n_candidates
    )
    return gradient_terms(weighted, factors.rank)


def drawn_terms(
    runs: DataFrame,
    factors: Factors,
    candidates: CandidatePool,
    settings: Settings,
    step: int,
) -> DataFrame:
    """Compute gradient terms for one step of ``pack_samples``, sampling candidates and dropout.

    Each task samples and scores its own candidates. If the catalog is not broadcast, each block
    generates its candidates twice: once to fetch the distinct vectors it needs and once to score
    them. The broadcast and paged paths produce identical terms. Terms are quantized to a fine
    binary grid, so their sums, and therefore the model, do not depend on row order.
    """
    runs = runs.filter(f"step = {step}").selectExpr(
        *(f"bigint({name}) AS {name}" for name in PAIR_KEYS),
        "first_copy",
        "n_copies",
        draw_key_sql(settings.seed),
    )
    runs_with_vectors = _with_user_vectors(runs, factors, candidates.may_be_hot)
    if candidates.catalog:
        return candidates.catalog.scan(
            runs_with_vectors,
            partial(mine_terms, settings=settings),
            _GRADIENT_TERMS_SCHEMA,
        )

    spark = runs.sparkSession
    kernel_kwargs = {"n_items": factors.n_items, "settings": settings}
    batch_size = (
        candidates.batch_size or runs.selectExpr("sum(n_copies)").first()[0] or 1
    )
    bytes_per_sample = (settings.n_candidates + 1) * estimate_row_bytes(factors.rank)
    samples_per_block = max(
        1, min(_BLOCK_BYTES // bytes_per_sample, get_hot_key_threshold(spark))
    )
    block_expr, n_blocks = run_block_expr(spark, batch_size, samples_per_block)
    fetched = candidates.pages.fetch(
        runs.selectExpr("*", f"{block_expr} AS block"),
        partial(needed_items, **kernel_kwargs),
        factors.items,
    )
    return candidates.pages.scan(
        runs_with_vectors.selectExpr("*", f"{block_expr} AS block"),
        fetched,
        n_blocks,
        partial(mine_fetched_terms, **kernel_kwargs),
        _GRADIENT_TERMS_SCHEMA,
    )


def _with_user_vectors(
    runs: DataFrame, factors: Factors, may_be_hot: bool
) -> DataFrame:
    """Join user vectors to runs: broadcast them if small, else shuffle runs to the user buckets."""
    if not is_large_state(
        runs.sparkSession, factors.n_users or factors.users.count(), factors.rank
    ):
        return factors.join_vectors(runs, "user", "features")
    hot_keys = HotKeys.of(runs, ["user_id"]) if may_be_hot else None
    return join_with_hot_keys(
        hot_keys, runs, factors.users.select("user_id", "features"), ["user_id"]
    )


def apply_terms(
    state: DataFrame,
    terms: DataFrame,
    settings: Settings,
    is_small: bool = False,
    only_changed: bool = False,
) -> DataFrame:
    """Apply gradient terms with ``adagrad_update``. Terms for ids not in the state are ignored."""
    optimizer_args = settings.rank, settings.step_size, settings.max_sq_norm
    return adagrad_update(state, terms, *optimizer_args, is_small, only_changed)
