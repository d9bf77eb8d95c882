"""Queries whose models learn their parameters from the ratings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tastebridge.models.biases import Biases
from tastebridge.models.blend import blend_report
from tastebridge.models.factors import (
    FactorModel,
    predict_with_collective_factorization,
)
from tastebridge.models.interpolation import InterpolationModel
from tastebridge.models.preferences import PreferenceModel
from tastebridge.operators.matrix import RatingMatrix
from tastebridge.plans import sql
from tastebridge.plans.inputs import read_domains, read_holdout_split
from tastebridge.sources.dataset import read_table
from tastebridge.sources.scratch import create_scratch_folder
from tastebridge.sources.tables import StoredTable

BIAS_ITERATIONS = 10
BIAS_DAMPING = 10


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict all held-out ratings, including cold starts, from jointly fitted user and item biases."""
    training, held_out = read_holdout_split(spark, data_dir)
    return Biases.fit(RatingMatrix.of(training), BIAS_ITERATIONS, BIAS_DAMPING).predict(
        held_out
    )


_BIAS_STEPS = ", ".join(
    f"""items_{step} AS (
            SELECT item_id, sum(x - bias) / (count(*) + {BIAS_DAMPING}) AS bias
            FROM deviations JOIN users_{step - 1} USING (user_id) GROUP BY item_id),
        users_{step} AS (
            SELECT user_id, sum(x - bias) / (count(*) + {BIAS_DAMPING}) AS bias
            FROM deviations JOIN items_{step} USING (item_id) GROUP BY user_id)"""
    for step in range(1, BIAS_ITERATIONS + 1)
)
BIAS_BASELINE_SQL = f"""
    WITH overall AS (SELECT avg(rating) AS mean FROM {sql.TRAINING} HAVING count(*) > 0),
         deviations AS (SELECT user_id, item_id, rating - mean AS x FROM {sql.TRAINING}, overall),
         users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM deviations),
         {_BIAS_STEPS}
    SELECT user_id, item_id, least(5, greatest(1, mean + coalesce(u.bias, 0) + coalesce(i.bias, 0))) AS prediction,
           rating AS actual
    FROM {sql.TEST_RATINGS} LEFT JOIN users_{BIAS_ITERATIONS} u USING (user_id)
    LEFT JOIN items_{BIAS_ITERATIONS} i USING (item_id), overall"""


def factor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a latent-factor model, then reload it to predict all held-out ratings."""
    training, held_out = read_holdout_split(spark, data_dir)
    model_path = create_scratch_folder(spark, "model").path
    FactorModel.fit(training).save(model_path)
    return FactorModel.load(spark, model_path).predict(held_out)


def cross_domain_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out target ratings from customer latent factors fitted on both domains."""
    return predict_with_collective_factorization(
        *read_domains(spark, data_dir), read_table(spark, data_dir, "target_tests")
    )


def learned_neighbor_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store item-item interpolation weights, then use them to predict the held-out ratings."""
    training, held_out = read_holdout_split(spark, data_dir)
    model = InterpolationModel.fit(training)
    weights = StoredTable(spark, create_scratch_folder(spark, "weights").path).replace(
        model.weights
    )
    return replace(model, weights=weights).predict(held_out)


def blend_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weights and error of a blend of the user-mean, item-mean and Pearson neighbourhood predictors."""
    return blend_report(*read_holdout_split(spark, data_dir))


def taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users by their learned preferences."""
    return PreferenceModel.fit(
        read_table(spark, data_dir, "train_ratings")
    ).cluster_users()
