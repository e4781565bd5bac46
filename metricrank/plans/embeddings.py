"""Jobs that initialise, inspect and transform embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricrank.operators import embeddings
from metricrank.operators.interactions import PAIR_KEYS, explode_by_side
from metricrank.operators.skew import lookup_join
from metricrank.operators.updates import get_latest_valid_updates
from metricrank.plans.common import (
    DIMS_SQL,
    EXPLODE_FEATURES,
    LATEST_UPDATES_SQL,
    LOG_SQL,
    SEED,
    SETTINGS,
    VECTORS_SQL,
    distance_sql,
    read_train_interactions,
    sq_norm_sql,
)
from metricrank.sources.tables import STORED_RANK, read_factors, read_table

_SQ_NORMS_SQL = f"""{VECTORS_SQL},
measured AS (SELECT *, {sq_norm_sql("features")} AS sq_norm FROM vectors)"""


def init_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a random vector and empty optimiser state for every training user and item."""
    ids = explode_by_side(read_train_interactions(spark, data_dir)).distinct()
    vectors = embeddings.init_embeddings(ids, STORED_RANK, SEED)
    return vectors.selectExpr("side", "id", EXPLODE_FEATURES, "grad_sq_sum")


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance for every requested pair, or null if either vector is missing."""
    requests = read_table(spark, data_dir, "score_requests").select(
        "request_id", *PAIR_KEYS
    )
    return embeddings.pair_distances(requests, read_factors(spark, data_dir))


PAIR_DISTANCES_SQL = f"""
SELECT request_id, user_id, item_id, {distance_sql("u.features", "i.features")} AS distance
FROM score_requests
LEFT JOIN user_factors u USING (user_id) LEFT JOIN item_factors i USING (item_id)"""


def embedding_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every vector's L2 norm, to detect vectors that collapsed or left the unit ball."""
    norms = embeddings.embedding_norms(
        read_factors(spark, data_dir).stacked(), STORED_RANK
    )
    return norms.select("side", "id", "sq_norm", "norm")


EMBEDDING_NORMS_SQL = f"""WITH {_SQ_NORMS_SQL}
SELECT side, id, sq_norm, sqrt(sq_norm) AS norm FROM measured"""


def normalize_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise every vector in the model to unit length."""
    normalized = embeddings.normalize_embeddings(
        read_factors(spark, data_dir).stacked(), STORED_RANK
    )
    return normalized.selectExpr("side", "id", EXPLODE_FEATURES)


NORMALIZE_EMBEDDINGS_SQL = f"""WITH {_SQ_NORMS_SQL}
SELECT side, id, dim,
       CASE WHEN sq_norm = 0 THEN 0 ELSE features[dim + 1] / sqrt(sq_norm) END AS value
FROM measured, {DIMS_SQL}"""


def clip_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the model's vectors to the maximum norm allowed during training."""
    vectors = read_factors(spark, data_dir).stacked()
    clipped = embeddings.clip_embeddings(vectors, STORED_RANK, SETTINGS.max_sq_norm)
    return clipped.selectExpr("side", "id", EXPLODE_FEATURES, "clipped")


CLIP_EMBEDDINGS_SQL = f"""WITH {_SQ_NORMS_SQL}
SELECT side, id, dim, features[dim + 1] / sqrt(greatest(sq_norm, 1)) AS value,
       sq_norm > 1 AS clipped
FROM measured, {DIMS_SQL}"""


def scale_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale every vector by 0.5, which leaves all rankings unchanged."""
    scaled = embeddings.scale_embeddings(
        read_factors(spark, data_dir).stacked(), STORED_RANK, 0.5
    )
    return scaled.selectExpr("side", "id", EXPLODE_FEATURES)


SCALE_EMBEDDINGS_SQL = f"""WITH {VECTORS_SQL}
SELECT side, id, dim, features[dim + 1] * 0.5 AS value FROM vectors, {DIMS_SQL}"""


def combine_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 3:1 weighted mean of each user vector and its latest update, and their difference."""
    latest_updates = get_latest_valid_updates(
        read_table(spark, data_dir, "factor_updates"), STORED_RANK
    )
    user_factors = read_table(spark, data_dir, "user_factors")
    combined = embeddings.combine_embeddings(
        user_factors,
        latest_updates,
        "user_id",
        STORED_RANK,
        features=(0.75, 0.25),
        shift=(-1, 1),
    )
    return combined.selectExpr("*", EXPLODE_FEATURES).selectExpr(
        "user_id", "dim", "value AS blend", "shift[dim] AS shift"
    )


COMBINE_EMBEDDINGS_SQL = f"""WITH {LATEST_UPDATES_SQL}
SELECT user_id, dim, 0.75 * u.features[dim + 1] + 0.25 * l.features[dim + 1] AS blend,
       l.features[dim + 1] - u.features[dim + 1] AS shift
FROM user_factors u JOIN latest l USING (user_id), {DIMS_SQL}"""


def embedding_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's centroid: the mean user vector over its training interactions."""
    users = read_table(spark, data_dir, "user_factors").select("user_id", "features")
    interaction_vectors = lookup_join(
        read_train_interactions(spark, data_dir), users, ["user_id"]
    )
    centroids = embeddings.embedding_centroids(
        interaction_vectors, ["item_id"], STORED_RANK
    )
    return centroids.selectExpr("item_id", EXPLODE_FEATURES, "n_rows")


EMBEDDING_CENTROIDS_SQL = f"""WITH {LOG_SQL}
SELECT item_id, dim, avg(features[dim + 1]) AS value, count(*) AS n_rows
FROM log JOIN user_factors USING (user_id), {DIMS_SQL} GROUP BY ALL"""


def dropout_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user vectors before and after deterministic dropout at a rate of 5%."""
    users = read_table(spark, data_dir, "user_factors").selectExpr(
        "*", "features AS source"
    )
    masked = embeddings.dropout_embeddings(
        users, "user_id", STORED_RANK, SETTINGS.drop_rate, SEED
    )
    return masked.selectExpr("*", EXPLODE_FEATURES).selectExpr(
        "user_id",
        "dim",
        "source[dim] AS source_value",
        "dropped[dim] AS dropped",
        "value",
    )


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users, items and rows that the model cannot score, to show when to retrain."""
    return embeddings.model_coverage(
        read_train_interactions(spark, data_dir), read_factors(spark, data_dir)
    )


MODEL_COVERAGE_SQL = f"""WITH {LOG_SQL}, {VECTORS_SQL},
used AS (
    SELECT 'user' AS side, user_id AS id, count(*) AS n_rows FROM log GROUP BY ALL
    UNION ALL
    SELECT 'item', item_id, count(*) FROM log GROUP BY ALL)
SELECT side, count(n_rows) AS n_ids,
       count(n_rows) FILTER (features IS NULL) AS n_missing,
       coalesce(sum(n_rows) FILTER (features IS NULL), 0)::BIGINT AS rows_missing,
       count(features) AS n_vectors, count(features) FILTER (n_rows IS NULL) AS n_idle
FROM (VALUES ('user'), ('item')) sides(side)
LEFT JOIN (FROM used FULL JOIN vectors USING (side, id)) USING (side)
GROUP BY side"""
