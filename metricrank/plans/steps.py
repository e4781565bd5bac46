"""Jobs that each run one stage of a training step, mostly on the logged batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricrank.factors import Factors
from metricrank.operators import adagrad, sampling, triplets
from metricrank.operators.interactions import item_catalog
from metricrank.plans.common import (
    DIMS_SQL,
    EXPLODE_FEATURES,
    SEED,
    SETTINGS,
    VECTORS_SQL,
    read_train_interactions,
    sq_norm_sql,
)
from metricrank.sources.tables import STORED_RANK, read_factors, read_table
from metricrank.training.step import apply_terms, compute_logged_gradient_terms

SAMPLES_PER_STRATUM = 100

_EXPLODE_GRADIENT = "posexplode_outer(gradient) AS (dim, gradient)"


def _read_logged_batch(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Factors]:
    return (
        read_table(spark, data_dir, "batch_samples"),
        read_table(spark, data_dir, "batch_candidates"),
        read_factors(spark, data_dir),
    )


def _compute_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return triplets.triplet_margins(
        *_read_logged_batch(spark, data_dir), SETTINGS.margin
    )


def _build_state_and_gradient_terms(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    samples, candidates, factors = _read_logged_batch(spark, data_dir)
    terms = compute_logged_gradient_terms(
        samples, candidates, factors, factors.items.count(), SETTINGS
    )
    return factors.stacked(), terms


def _masked_diff_sql(item_alias: str, dropped_col: str) -> str:
    return (
        f"list_transform(range({STORED_RANK}), lambda d: CASE WHEN list_contains({dropped_col}, d) "
        f"THEN 0 ELSE u.features[d + 1] - {item_alias}.features[d + 1] END)"
    )


_STEP_SQL = f"""margins AS (
    SELECT *, {sq_norm_sql("p")} AS pos_distance, {sq_norm_sql("q")} AS neg_distance,
           1 + pos_distance - neg_distance AS violation
    FROM (SELECT sample_id, draw_no, user_id, s.item_id, neg_id,
                 {_masked_diff_sql("i", "s.dropped")} AS p, {_masked_diff_sql("n", "c.dropped")} AS q
          FROM batch_candidates c JOIN batch_samples s USING (sample_id)
          JOIN user_factors u USING (user_id)
          JOIN item_factors i ON i.item_id = s.item_id JOIN item_factors n ON n.item_id = neg_id)),
impostors AS (SELECT * FROM margins WHERE violation >= 0 AND neg_id != item_id),
hardest AS (
    SELECT *, count(*) OVER (PARTITION BY sample_id) AS n_impostors FROM impostors
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY violation DESC, draw_no) = 1),
weighted AS (
    SELECT *, log2(est_rank + 2) AS weight
    FROM (SELECT *, (SELECT count(*) FROM item_factors) * n_impostors // 20 + 1 AS est_rank
          FROM hardest)),
per_dim AS (
    SELECT user_id, item_id, neg_id, dim, weight, p[dim + 1] AS p, q[dim + 1] AS q
    FROM weighted, {DIMS_SQL}),
gradients AS (
    SELECT side, id, dim, sum(term) AS gradient, count(*) AS n_terms
    FROM (SELECT 'user' AS side, user_id AS id, dim, 2 * weight * (p - q) AS term FROM per_dim
          UNION ALL SELECT 'item', item_id, dim, -2 * weight * p FROM per_dim
          UNION ALL SELECT 'item', neg_id, dim, 2 * weight * q FROM per_dim)
    GROUP BY ALL),
{VECTORS_SQL},
accumulated AS (
    SELECT side, id, dim, value, gradient, grad_sq_sum AS old_sum,
           old_sum + coalesce(sum(gradient * gradient) OVER (PARTITION BY side, id), 0) AS new_sum
    FROM (SELECT *, features[dim + 1] AS value FROM vectors, {DIMS_SQL})
    LEFT JOIN gradients USING (side, id, dim))"""


def sample_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a batch of positive pairs, weighting users equally regardless of activity."""
    interactions = read_train_interactions(spark, data_dir)
    return sampling.sample_positives(
        interactions, SETTINGS.n_strata, SAMPLES_PER_STRATUM, SEED
    )


def sample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw 20 new negative candidates per logged sample, uniformly from all training items."""
    catalog, n_items = item_catalog(read_train_interactions(spark, data_dir))
    samples = read_table(spark, data_dir, "batch_samples")
    return sampling.sample_negatives(
        samples, catalog, n_items, SETTINGS.n_candidates, SEED
    )


def triplet_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triplet margin violation of each logged candidate."""
    return _compute_margins(spark, data_dir).select(
        "sample_id", "draw_no", "neg_id", "pos_distance", "neg_distance", "violation"
    )


TRIPLET_MARGINS_SQL = f"""WITH {_STEP_SQL}
SELECT sample_id, draw_no, neg_id, pos_distance, neg_distance, violation FROM margins"""


def impostors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged candidates that violate the margin relative to the positive item."""
    return triplets.impostors(_compute_margins(spark, data_dir)).select(
        "sample_id", "draw_no", "user_id", "item_id", "neg_id", "violation"
    )


IMPOSTORS_SQL = f"""WITH {_STEP_SQL}
SELECT sample_id, draw_no, user_id, item_id, neg_id, violation FROM impostors"""


def hardest_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's impostor with the largest violation, the only one used in the gradient."""
    hardest = triplets.hardest_negatives(
        triplets.impostors(_compute_margins(spark, data_dir))
    )
    return hardest.select(
        "sample_id", "user_id", "item_id", "draw_no", "neg_id", "violation"
    )


HARDEST_NEGATIVES_SQL = f"""WITH {_STEP_SQL}
SELECT sample_id, user_id, item_id, draw_no, neg_id, violation FROM hardest"""


def rank_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sample's rank from its impostor count and derive its loss weight."""
    impostor_counts = triplets.count_impostors(
        triplets.impostors(_compute_margins(spark, data_dir))
    )
    n_items = read_table(spark, data_dir, "item_factors").count()
    return triplets.rank_weights(impostor_counts, n_items, SETTINGS.n_candidates)


RANK_WEIGHTS_SQL = (
    f"WITH {_STEP_SQL} SELECT sample_id, n_impostors, est_rank, weight FROM weighted"
)


def user_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each user's gradient over all logged samples."""
    _, terms = _build_state_and_gradient_terms(spark, data_dir)
    gradients = triplets.user_gradients(terms, STORED_RANK)
    return gradients.selectExpr("user_id", _EXPLODE_GRADIENT, "n_terms AS n_samples")


USER_GRADIENTS_SQL = f"""WITH {_STEP_SQL}
SELECT id AS user_id, dim, gradient, n_terms AS n_samples FROM gradients WHERE side = 'user'"""


def item_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each item's gradient, as a positive and as a hardest negative, over all logged samples."""
    _, terms = _build_state_and_gradient_terms(spark, data_dir)
    gradients = triplets.item_gradients(terms, STORED_RANK)
    return gradients.selectExpr("item_id", _EXPLODE_GRADIENT, "n_terms")


ITEM_GRADIENTS_SQL = f"""WITH {_STEP_SQL}
SELECT id AS item_id, dim, gradient, n_terms FROM gradients WHERE side = 'item'"""


def adagrad_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's AdaGrad accumulator before and after one batch of all logged samples."""
    accumulators = adagrad.adagrad_accumulate(
        *_build_state_and_gradient_terms(spark, data_dir), STORED_RANK
    )
    return accumulators.select("side", "id", "old_sum", "new_sum")


ADAGRAD_ACCUMULATE_SQL = f"""WITH {_STEP_SQL}
SELECT side, id, old_sum, new_sum FROM accumulated WHERE dim = 0"""


def adagrad_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model after one full training step, using all logged samples as the batch."""
    state = apply_terms(*_build_state_and_gradient_terms(spark, data_dir), SETTINGS)
    return state.selectExpr("side", "id", EXPLODE_FEATURES, "grad_sq_sum")


_UPDATED_SQL = f"""{_STEP_SQL},
stepped AS (
    SELECT *, value - CASE WHEN new_sum > 0 THEN 0.05 * coalesce(gradient, 0) / sqrt(new_sum)
                           ELSE 0 END AS moved
    FROM accumulated),
updated AS (
    SELECT side, id, dim,
           CASE WHEN side = 'item' AND gradient IS NULL THEN moved
                ELSE moved / sqrt(greatest(sum(moved * moved) OVER (PARTITION BY side, id), 1))
           END AS value,
           new_sum AS grad_sq_sum
    FROM stepped)"""

ADAGRAD_UPDATE_SQL = f"WITH {_UPDATED_SQL} SELECT * FROM updated"


def adagrad_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the vectors changed by the step. Large runs store just this delta per step."""
    changes = apply_terms(
        *_build_state_and_gradient_terms(spark, data_dir), SETTINGS, only_changed=True
    )
    return changes.selectExpr("side", "id", EXPLODE_FEATURES, "grad_sq_sum")


ADAGRAD_CHANGES_SQL = f"""WITH {_UPDATED_SQL}
SELECT * FROM updated SEMI JOIN (
    SELECT side, id FROM gradients
    UNION SELECT side, id FROM vectors WHERE side = 'user' AND sqrt({sq_norm_sql("features")}) > 1
) USING (side, id)"""
