"""Queries that compute user-user and item-item similarities."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tastebridge.jobs.maintain import PearsonGraphStore, is_recent
from tastebridge.operators import similarity
from tastebridge.operators.events import current_ratings
from tastebridge.operators.ratings import swap_roles, usable
from tastebridge.operators.similarity import Metric
from tastebridge.plans import sql
from tastebridge.sources.dataset import read_table
from tastebridge.sources.scratch import materialize, create_scratch_folder
from tastebridge.sources.tables import StoredTable

_ITEMS = sql.swapped(sql.TRAINING)


def co_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the aggregates used by the similarity metrics for each ordered user pair with a co-rated item."""
    return similarity.co_rating_stats(read_table(spark, data_dir, "train_ratings"))


CO_RATING_STATS_SQL = f"""
    SELECT a.user_id AS src, b.user_id AS dst, count(*) AS pairs, sum(a.rating * b.rating) AS dot,
           sum(a.rating * a.rating) AS sq_src, sum(b.rating * b.rating) AS sq_dst
    FROM {sql.TRAINING} a JOIN {sql.TRAINING} b ON a.item_id = b.item_id AND a.user_id <> b.user_id
    GROUP BY ALL"""


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-user cosine similarity from raw ratings."""
    return similarity.similarities(
        read_table(spark, data_dir, "train_ratings"), Metric.COSINE
    )


COSINE_SIMILARITY_SQL = (
    f"SELECT src, dst, sim FROM {sql.graph(sql.centered(sql.TRAINING, None))}"
)


def pearson_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-user Pearson similarity from user-centred ratings."""
    return similarity.similarities(
        read_table(spark, data_dir, "train_ratings"), Metric.PEARSON
    )


PEARSON_SIMILARITY_SQL = f"SELECT src, dst, sim FROM {sql.PEARSON_GRAPH}"


def adjusted_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-user adjusted-cosine similarity from item-centred ratings."""
    return similarity.similarities(
        read_table(spark, data_dir, "train_ratings"), Metric.ADJUSTED_COSINE
    )


ADJUSTED_COSINE_SIMILARITY_SQL = (
    f"SELECT src, dst, sim FROM {sql.graph(sql.centered(sql.TRAINING, 'item_id'))}"
)


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine, Pearson and adjusted-cosine similarity for each ordered item pair with a common rater."""
    return similarity.similarities_by_metric(
        swap_roles(read_table(spark, data_dir, "train_ratings"))
    )


ITEM_SIMILARITY_SQL = f"""
    SELECT src, dst, c.sim AS cosine, p.sim AS pearson, a.sim AS adjusted_cosine
    FROM (SELECT DISTINCT a.item_id AS src, b.item_id AS dst
          FROM {sql.TRAINING} a JOIN {sql.TRAINING} b ON a.user_id = b.user_id AND a.item_id <> b.item_id)
    LEFT JOIN {sql.graph(sql.centered(_ITEMS, None))} c USING (src, dst)
    LEFT JOIN {sql.graph(sql.centered(_ITEMS, "user_id"))} p USING (src, dst)
    LEFT JOIN {sql.graph(sql.centered(_ITEMS, "item_id"))} a USING (src, dst)"""


def top_k_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 neighbours by Pearson similarity."""
    return similarity.top_k_neighbors(
        read_table(spark, data_dir, "train_ratings"), Metric.PEARSON, k=10
    )


TOP_K_NEIGHBORS_SQL = (
    f"SELECT src, dst, sim, rank FROM {sql.top_edges(sql.PEARSON_GRAPH, 10)}"
)


def overlap_weighted_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 neighbours after down-weighting pairs with fewer than 50 co-rated items."""
    matrix = Metric.PEARSON.matrix(read_table(spark, data_dir, "train_ratings"))
    return similarity.overlap_weighted_neighbors(matrix, k=10, full_trust=50)


OVERLAP_WEIGHTED_NEIGHBORS_SQL = f"""
    WITH weighted AS (
        SELECT src, dst, overlap, round(cosine * least(overlap, 50) / 50, 9) AS weight FROM {sql.PEARSON_GRAPH})
    SELECT * FROM {sql.top("weighted", "src", "weight DESC, dst", 10)}"""


def current_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each item's top 10 similar items from the event log, requiring at least 3 common raters."""
    matrix = Metric.ADJUSTED_COSINE.matrix(
        swap_roles(current_ratings(read_table(spark, data_dir, "rating_events")))
    )
    table = StoredTable(spark, create_scratch_folder(spark, "similar-items").path)
    return table.replace(similarity.top_k_with_min_overlap(matrix, k=10, min_overlap=3))


CURRENT_SIMILAR_ITEMS_SQL = f"""
    WITH supported AS (FROM {sql.graph(sql.swapped(sql.centered(sql.CURRENT_RATINGS, "user_id")))} WHERE overlap >= 3)
    SELECT src, dst, overlap, sim, rank FROM {sql.top_edges("supported", 10)}"""


def current_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's top 10 Pearson neighbours from the event log, including ratings of very popular items."""
    ratings = materialize(current_ratings(read_table(spark, data_dir, "rating_events")))
    table = StoredTable(spark, create_scratch_folder(spark, "similar-users").path)
    return table.replace(similarity.top_k_neighbors(ratings, Metric.PEARSON, k=10))


CURRENT_SIMILAR_USERS_SQL = f"""
    SELECT src, dst, sim, rank FROM {sql.top_edges(sql.graph(sql.centered(sql.CURRENT_RATINGS, "user_id")), 10)}"""


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs in the event log with Pearson similarity >= 0.7 and at least 5 co-rated items.

    Very popular items are not used to generate candidate pairs, but no qualifying pair is missed.
    """
    matrix = Metric.PEARSON.matrix(
        current_ratings(read_table(spark, data_dir, "rating_events"))
    )
    return similarity.similar_pairs(matrix, min_overlap=5).filter("sim >= 0.7")


APPROX_SIMILAR_USERS_SQL = f"""
    WITH active AS (
        FROM {sql.centered(sql.CURRENT_RATINGS, "user_id")} QUALIFY count(*) OVER (PARTITION BY user_id) >= 5)
    SELECT src, dst, overlap, sim FROM {sql.graph("(FROM active)")} WHERE src < dst AND overlap >= 5 AND sim >= 0.7"""


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs whose full rating vectors have cosine similarity >= 0.5."""
    return similarity.full_vector_cosine_pairs(
        swap_roles(read_table(spark, data_dir, "train_ratings")), threshold=0.5
    )


APPROX_SIMILAR_ITEMS_SQL = f"""
    WITH cells AS (SELECT user_id, item_id, avg(rating) AS x FROM {sql.TRAINING} GROUP BY ALL HAVING x <> 0),
         unit AS (SELECT user_id, item_id, x / sqrt(sum(x * x) OVER (PARTITION BY item_id)) AS x FROM cells)
    SELECT a.item_id AS src, b.item_id AS dst, round(sum(a.x * b.x), 9) AS sim
    FROM unit a JOIN unit b ON a.user_id = b.user_id AND a.item_id < b.item_id
    GROUP BY ALL HAVING sim >= 0.5"""


def approx_similarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson similarity percentiles to help choose a pruning threshold.

    Only user pairs with at least 2 co-rated items are included.
    """
    matrix = Metric.PEARSON.matrix(read_table(spark, data_dir, "train_ratings"))
    return similarity.similarity_percentiles(
        similarity.similar_pairs(matrix, min_overlap=2)
    )


def refresh_pearson_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the Pearson graph without the latest week of ratings, refresh it, and return the affected edges."""
    ratings = usable(read_table(spark, data_dir, "train_ratings"))
    is_new = is_recent(ratings, timedelta(weeks=1))
    store = PearsonGraphStore(spark, create_scratch_folder(spark, "pearson-graph").path)
    store.build(ratings.filter(~is_new))
    return store.refresh(ratings, changed=ratings.filter(is_new))


REFRESH_PEARSON_SIMILARITY_SQL = f"""
    WITH dated AS (
             SELECT *, coalesce(epoch_us(rated_at) > max(epoch_us(rated_at)) OVER () - 604800000000, false) AS is_new
             FROM {sql.TRAINING}),
         changed AS (SELECT user_id FROM dated WHERE is_new)
    SELECT src, dst, earlier.sim AS old_sim, later.sim AS new_sim
    FROM {sql.graph(sql.centered("(FROM dated WHERE NOT is_new)", "user_id"))} earlier
    FULL JOIN {sql.PEARSON_GRAPH} later USING (src, dst)
    WHERE src IN (FROM changed) OR dst IN (FROM changed)"""
