"""Queries that predict held-out ratings with a baseline or a neighbourhood model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastebridge.models.neighborhood import (
    Neighborhood,
    NeighborhoodModel,
    predict_from_profiles,
)
from tastebridge.operators import scoring
from tastebridge.operators.scoring import PREDICTION_COLUMNS
from tastebridge.operators.similarity import Metric
from tastebridge.plans import sql
from tastebridge.plans.inputs import read_holdout_split
from tastebridge.sources.dataset import read_table
from tastebridge.sources.scratch import create_scratch_folder

_SPLIT = (sql.TRAINING, sql.TEST_RATINGS)
_PLAIN = "SELECT user_id, item_id, prediction, actual FROM"
_FLAGGED = "SELECT user_id, item_id, prediction, actual, fallback FROM"


def _predict(spark: SparkSession, data_dir: str, settings: Neighborhood) -> DataFrame:
    training, held_out = read_holdout_split(spark, data_dir)
    return (
        settings.fit(training).predict(held_out).select(*PREDICTION_COLUMNS, "fallback")
    )


def _predict_along_supplied_graph(
    spark: SparkSession, data_dir: str, metric: Metric
) -> DataFrame:
    training, held_out = read_holdout_split(spark, data_dir)
    model = Neighborhood(metric).fit_along(
        training, read_table(spark, data_dir, "neighbor_edges")
    )
    return model.predict(held_out).filter("NOT fallback").select(*PREDICTION_COLUMNS)


def predict_user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out rating as the user's mean rating."""
    return scoring.predict_mean(*read_holdout_split(spark, data_dir), "user_id")


PREDICT_USER_MEAN_SQL = f"""
    SELECT user_id, item_id, mean AS prediction, rating AS actual
    FROM {sql.TEST_RATINGS} JOIN {sql.means(sql.TRAINING, "user_id")} USING (user_id)"""


def predict_item_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out rating as the item's mean rating."""
    return scoring.predict_mean(*read_holdout_split(spark, data_dir), "item_id")


PREDICT_ITEM_MEAN_SQL = f"""
    SELECT user_id, item_id, mean AS prediction, rating AS actual
    FROM {sql.TEST_RATINGS} JOIN {sql.means(sql.TRAINING, "item_id")} USING (item_id)"""


def with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the item mean where available, falling back to the user mean."""
    return scoring.with_fallback(
        predict_item_mean(spark, data_dir), predict_user_mean(spark, data_dir)
    )


WITH_FALLBACK_SQL = f"""
    SELECT user_id, item_id, coalesce(mean, prediction) AS prediction, actual, mean IS NULL AS fallback
    FROM ({PREDICT_USER_MEAN_SQL}) LEFT JOIN {sql.means(sql.TRAINING, "item_id")} USING (item_id)"""


def predict_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the similarity-weighted mean of raw ratings from neighbours in the supplied graph."""
    return scoring.predict_weighted(
        *read_holdout_split(spark, data_dir),
        read_table(spark, data_dir, "neighbor_edges"),
    )


PREDICT_WEIGHTED_SQL = f"""
    SELECT user_id, item_id, round(score, 9) AS prediction, rating AS actual FROM {sql.TEST_RATINGS}
    JOIN {sql.scores(sql.centered(sql.TRAINING, None), sql.TEST_RATINGS, sql.SUPPLIED_GRAPH)} USING (user_id, item_id)"""


def stored_weighted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ratings and supplied graph as bucketed tables, then predict weighted means without shuffling either."""
    training, held_out = read_holdout_split(spark, data_dir)
    model_path = create_scratch_folder(spark, "model").path
    Neighborhood(Metric.COSINE).fit_along(
        training, read_table(spark, data_dir, "neighbor_edges")
    ).save(model_path)
    return (
        NeighborhoodModel.load(spark, model_path)
        .predict(held_out)
        .filter("NOT fallback")
        .select(*PREDICTION_COLUMNS)
    )


STORED_WEIGHTED_PREDICTIONS_SQL = PREDICT_WEIGHTED_SQL


def predict_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whole-star ratings from user-centred ratings and the supplied graph, excluding fallback rows."""
    return _predict_along_supplied_graph(spark, data_dir, Metric.PEARSON)


PREDICT_PEARSON_SQL = f"{_PLAIN} {sql.predictions(*_SPLIT, 'user_id', sql.SUPPLIED_GRAPH)} WHERE NOT fallback"


def predict_adjusted_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whole-star ratings from item-centred ratings and the supplied graph, excluding fallback rows."""
    return _predict_along_supplied_graph(spark, data_dir, Metric.ADJUSTED_COSINE)


PREDICT_ADJUSTED_COSINE_SQL = f"{_PLAIN} {sql.predictions(*_SPLIT, 'item_id', sql.SUPPLIED_GRAPH)} WHERE NOT fallback"


def cosine_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with the user-based cosine model, falling back to the user mean."""
    return _predict(spark, data_dir, Neighborhood(Metric.COSINE))


COSINE_PREDICTIONS_SQL = f"{_FLAGGED} {sql.predictions(*_SPLIT, None)}"


def pearson_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with the user-based Pearson model, falling back to the user mean."""
    return _predict(spark, data_dir, Neighborhood(Metric.PEARSON))


PEARSON_PREDICTIONS_SQL = f"{_FLAGGED} {sql.predictions(*_SPLIT)}"


def adjusted_cosine_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with the adjusted-cosine model, falling back to the item mean."""
    return _predict(spark, data_dir, Neighborhood(Metric.ADJUSTED_COSINE))


ADJUSTED_COSINE_PREDICTIONS_SQL = f"{_FLAGGED} {sql.predictions(*_SPLIT, 'item_id')}"


def item_based_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with the item-based Pearson model, falling back to the item mean."""
    return _predict(spark, data_dir, Neighborhood(Metric.PEARSON, item_based=True))


ITEM_BASED_PREDICTIONS_SQL = f"{_FLAGGED} {sql.item_based_predictions(*_SPLIT)}"


def expanded_graph_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with a Pearson graph pruned to the top 5 neighbours, then expanded once to recover coverage."""
    return _predict(spark, data_dir, Neighborhood(Metric.PEARSON, k=5, expansions=1))


EXPANDED_GRAPH_PREDICTIONS_SQL = f"""
    {_FLAGGED} {sql.predictions(*_SPLIT, edges=sql.expand_graph(sql.top_edges(sql.PEARSON_GRAPH, 5)))}"""


def saved_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Pearson model pruned to the top 20 neighbours, then reload it to predict the held-out ratings."""
    training, held_out = read_holdout_split(spark, data_dir)
    model_path = create_scratch_folder(spark, "model").path
    Neighborhood(Metric.PEARSON, k=20).fit(training).save(model_path)
    return (
        NeighborhoodModel.load(spark, model_path)
        .predict(held_out)
        .select(*PREDICTION_COLUMNS, "fallback")
    )


SAVED_MODEL_PREDICTIONS_SQL = (
    f"{_FLAGGED} {sql.predictions(*_SPLIT, edges=sql.top_edges(sql.PEARSON_GRAPH, 20))}"
)


def pearson_from_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with a Pearson model trained on exported per-user rating profiles."""
    profiles = read_table(spark, data_dir, "profile_exports")
    held_out = read_table(spark, data_dir, "test_ratings")
    return predict_from_profiles(profiles, held_out).select(*PREDICTION_COLUMNS)


PEARSON_FROM_PROFILES_SQL = (
    f"{_PLAIN} {sql.predictions(sql.PROFILE_ENTRIES, sql.TEST_RATINGS)}"
)


def nearest_rater_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out rating from the user's 10 nearest neighbours among those who rated the item."""
    training, held_out = read_holdout_split(spark, data_dir)
    return (
        Neighborhood()
        .fit(training)
        .predict_from_nearest_raters(held_out, k=10)
        .select(*PREDICTION_COLUMNS, "neighbors")
    )


NEAREST_RATER_PREDICTIONS_SQL = f"""
    WITH raters AS (
             SELECT c.user_id, c.item_id, e.src, e.sim, sum(r.x) AS total, count(*) AS n
             FROM (SELECT DISTINCT user_id, item_id FROM {sql.TEST_RATINGS}) c
             JOIN {sql.centered(sql.TRAINING, "user_id")} r ON r.item_id = c.item_id
             JOIN {sql.PEARSON_GRAPH} e ON e.src = r.user_id AND e.dst = c.user_id
             WHERE e.sim > 0 GROUP BY ALL),
         heard AS (
             SELECT user_id, item_id, sum(sim * total) / sum(sim * n) AS score, count(*) AS chosen
             FROM {sql.top("raters", "user_id, item_id", "sim DESC, src", 10)} GROUP BY ALL)
    SELECT user_id, item_id, CASE WHEN score IS NULL THEN mean ELSE {sql.round_to_stars("mean + score")} END AS prediction,
           rating AS actual, coalesce(chosen, 0)::INTEGER AS neighbors
    FROM {sql.TEST_RATINGS} JOIN {sql.means(sql.TRAINING, "user_id")} USING (user_id)
    LEFT JOIN heard USING (user_id, item_id)"""
