"""Test models that have no single correct output for accuracy on held-out ratings and handling of edge cases."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tastebridge.models.blend import blend_report, fit_least_squares
from tastebridge.models.clustering import compute_centroids, k_means
from tastebridge.models.factorization import Factorization, LatentFactors
from tastebridge.models.factors import FactorModel
from tastebridge.models.interpolation import InterpolationModel
from tastebridge.models.preferences import PreferenceModel
from tastebridge.models.retrieval import best_items, assign_nearest_centroids
from tastebridge.operators.evaluation import mae
from tastebridge.operators.ratings import CELL_KEYS
from tastebridge.plans import learned, sql
from tastebridge.plans.predictions import PREDICT_ITEM_MEAN_SQL, PREDICT_USER_MEAN_SQL
from tastebridge.sources.scratch import materialize
from tests.samples import SPARSE, SPARSE_CASES, INVALID_RATINGS, skewed_rows
from tests.support import (
    assert_rows,
    counting_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_dataset,
)

PRODUCT_MEAN_SQL = f"""
    SELECT user_id, item_id, mean, rating FROM {sql.usable("target_tests", "product_id", "customer_id")}
    JOIN {sql.means(sql.usable("target_ratings", "product_id", "customer_id"), "user_id")} USING (user_id)"""


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    ("query", "baseline_sql", "allowed_ratio"),
    [
        (learned.factor_predictions, PREDICT_USER_MEAN_SQL, 0.9),
        (learned.cross_domain_factors, PRODUCT_MEAN_SQL, 0.9),
        (learned.learned_neighbor_weights, PREDICT_ITEM_MEAN_SQL, 0.87),
    ],
    ids=["factors", "cross-domain factors", "learned weights"],
)
def test_held_out_error_is_well_below_baseline(
    spark, data_dir, query, baseline_sql, allowed_ratio
):
    rows = collect_sorted_rows(query(spark, data_dir))
    predictions = {row[:2]: row[2] for row in rows}
    assert all(1 <= row[2] <= 5 and row[2] == predictions[row[:2]] for row in rows)
    baseline_rows = collect_sorted_rows(run_sql(baseline_sql, data_dir))
    model_error = sum(
        abs(predictions[a, b] - actual) for a, b, _, actual in baseline_rows
    )
    assert model_error <= allowed_ratio * sum(
        abs(mean - actual) for _, _, mean, actual in baseline_rows
    )


def test_factor_model_scores_every_case_without_valid_training_data():
    predictions = FactorModel.fit(make_df(INVALID_RATINGS)).predict(
        make_df(SPARSE_CASES * 2 + INVALID_RATINGS)
    )
    assert_rows(
        predictions,
        [(user, item, 3, actual) for user, item, actual in SPARSE_CASES * 2],
    )


def test_sharded_id_converges_to_single_accurate_vector(tiny_tiles):
    rows = [
        (f"u{user}", item, (1 + user % 3) * (item - 1.5) / 2)
        for user in range(45)
        for item in range(4)
    ]
    ratings = make_df(rows, "user_id STRING, item_id BIGINT, value DOUBLE")
    factors = Factorization(rank=2, regularization=0.01).fit(ratings)
    assert factors.items.count() == 4
    assert (
        mae(
            factors.with_affinity(ratings).selectExpr(
                "affinity AS prediction", "value AS actual"
            )
        )
        .first()
        .mae
        < 0.1
    )


def test_factor_predictions_are_independent_of_sharding(request):
    rng = random.Random(14)
    train_df, test_df = (
        make_df(skewed_rows(rng, size, range(40), range(25))) for size in (300, 60)
    )
    unsharded_predictions = collect_sorted_rows(
        FactorModel.fit(train_df).predict(test_df)
    )
    request.getfixturevalue("tiny_tiles")
    assert_rows(
        FactorModel.fit(train_df).predict(test_df),
        unsharded_predictions,
        tolerance=1e-9,
    )


def test_implicit_factors_match_weighted_least_squares_solution(tiny_tiles):
    rng = np.random.default_rng(0)
    confidence = rng.integers(1, 9, (12, 7)) * (rng.random((12, 7)) < 0.7)
    interactions = make_df(
        [(*key, value) for key, value in np.ndenumerate(confidence) if value]
    ).toDF(*CELL_KEYS, "value")
    factors = Factorization(
        rank=3, iterations=2, regularization=0.1, implicit=True
    ).fit(interactions)
    user_vectors, item_vectors = (
        np.array([vector for _, vector in collect_sorted_rows(df)])
        for df in (factors.users, factors.items)
    )
    for vector, row in zip(user_vectors, confidence, strict=True):
        normal_matrix = item_vectors.T * (
            1 + row
        ) @ item_vectors + 0.1 * np.count_nonzero(row) * np.eye(3)
        assert vector == pytest.approx(
            np.linalg.solve(normal_matrix, item_vectors.T @ ((1 + row) * (row > 0)))
        )


def brute_force_top_n(factors: LatentFactors, rated_pairs: set, n: int) -> list[tuple]:
    items, item_vectors = zip(*collect_sorted_rows(factors.items))
    recommendations = []
    for user, vector in collect_sorted_rows(factors.users):
        scored = sorted(zip(-np.round(np.array(item_vectors) @ vector, 9), items))
        unrated = (
            (item, -float(score))
            for score, item in scored
            if (user, item) not in rated_pairs
        )
        recommendations += [
            (user, *entry, rank) for rank, entry in zip(range(1, n + 1), unrated)
        ]
    return recommendations


def test_multilevel_ball_tree_matches_brute_force_top_n(tiny_tiles):
    rng = np.random.default_rng(1)
    item_vectors = [*rng.normal(size=(150, 3)).tolist(), *[[1.0, 2.0, 1.0]] * 20]
    user_vectors = [[0.0] * 3, *rng.normal(size=(40, 3)).tolist()]
    rated_pairs = {
        (user, item)
        for user in range(1, 41)
        for item in range(170)
        if rng.random() < (user / 40) ** 4
    }
    vectors_by_entity = {"user": user_vectors, "item": item_vectors}
    factors = LatentFactors(
        *(
            make_df(
                enumerate(vectors_by_entity[entity]),
                f"{entity}_id BIGINT, {entity}_vector ARRAY<DOUBLE>",
            )
            for entity in vectors_by_entity
        )
    )
    actual = best_items(
        factors, make_df(rated_pairs, "user_id BIGINT, item_id BIGINT"), n=5, fan_out=12
    )
    assert_rows(actual, brute_force_top_n(factors, rated_pairs, 5))


def test_ranking_unclustered_vectors_avoids_shuffling_every_user_and_tree_node_pair(
    spark,
):
    rng = np.random.default_rng(2)
    vectors_by_entity = {
        "user": rng.normal(size=(300, 32)).tolist(),
        "item": rng.normal(size=(2000, 32)).tolist(),
    }
    rows_by_entity = {
        entity: [(f"{entity} {i}", vector) for i, vector in enumerate(vectors)]
        for entity, vectors in vectors_by_entity.items()
    }
    factors = LatentFactors(
        *(
            make_df(
                rows_by_entity[entity],
                f"{entity}_id STRING, {entity}_vector ARRAY<DOUBLE>",
            )
            for entity in vectors_by_entity
        )
    )
    with counting_rows(spark) as metrics:
        actual = collect_sorted_rows(
            best_items(factors, make_df([], "user_id STRING, item_id STRING"), n=3)
        )
    assert_rows(actual, brute_force_top_n(factors, set(), 3))
    assert metrics["shuffled"] + metrics["written"] < 10 * (300 + 2000)


def test_learned_weights_match_per_item_ridge_regression():
    model = InterpolationModel.fit(
        make_df(skewed_rows(random.Random(9), 250, range(30), range(12))),
        k=3,
        ridge=2.0,
    )
    deviations = defaultdict(dict)
    for item, user, _, value, _ in collect_sorted_rows(model.deviations.cells):
        deviations[item][user] = value
    weights = defaultdict(dict)
    for neighbor, item, weight in collect_sorted_rows(model.weights):
        weights[item][neighbor] = weight

    assert len(weights) == 12
    for item, learned_weights in weights.items():
        x = np.array(
            [
                [
                    deviations[neighbor_id].get(user, 0)
                    for neighbor_id in learned_weights
                ]
                for user in deviations[item]
            ]
        )
        solution = np.linalg.solve(
            x.T @ x + 2 * np.eye(x.shape[1]), x.T @ list(deviations[item].values())
        )
        assert list(learned_weights.values()) == pytest.approx(solution)


def test_blend_matches_least_squares_fit(spark, data_dir):
    features_sql = f"""
        SELECT (user_id + item_id) % 2, 1, baseline, mean, coalesce(score, 0), actual
        FROM {sql.predictions(sql.TRAINING, sql.TEST_RATINGS)} JOIN {sql.means(sql.TRAINING, "item_id")} USING (item_id)"""
    rows = np.array(collect_sorted_rows(run_sql(features_sql, data_dir)))
    train_rows = rows[rows[:, 0] == 0, 1:]
    holdout_rows = rows[rows[:, 0] != 0, 1:]
    weights = np.linalg.lstsq(train_rows[:, :-1], train_rows[:, -1], rcond=None)[0]
    holdout_mae = np.abs(holdout_rows[:, :-1] @ weights - holdout_rows[:, -1]).mean()
    assert_rows(
        learned.blend_predictors(spark, data_dir),
        [(*weights, holdout_mae)],
        tolerance=1e-9,
    )


def test_blend_is_null_without_unique_solution():
    assert_rows(blend_report(make_df(SPARSE), make_df(SPARSE_CASES)), [(None,) * 5])
    collinear = make_df(
        [(x / 7, 3 - x / 21, x % 3) for x in range(20)], "a DOUBLE, b DOUBLE, y DOUBLE"
    )
    assert fit_least_squares(collinear, ["a", "b"], "y") is None
    assert fit_least_squares(collinear.limit(0), ["a"], "y") is None


def test_recommends_all_unrated_items_when_fewer_than_n_remain():
    recommendations = (
        PreferenceModel.fit(make_df(SPARSE + INVALID_RATINGS))
        .recommend(n=10)
        .select("user_id", "item_id")
    )
    all_pairs = {(user, item) for user in range(1, 6) for item in range(10, 15)}
    assert_rows(recommendations, all_pairs - {row[:2] for row in SPARSE})


def test_clustering_recovers_synthetic_user_groups(spark, tmp_path):
    rng = random.Random(10)
    ratings = [
        (user, 100 * (user % 3) + item, 5)
        for user in range(24)
        for item in rng.sample(range(8), 7)
    ]
    clusters = learned.taste_clusters(
        spark, write_dataset(tmp_path, {"train_ratings": ratings + INVALID_RATINGS})
    )
    assert_rows(clusters, [(user, user % 3, 8) for user in range(24)])


def test_k_above_single_fit_limit_yields_all_clusters_and_nearest_centroid_assignments(
    spark,
):
    points = spark.range(3000).withColumn(
        "features", array_to_vector(F.array(F.sin("id"), F.cos(F.col("id") ** 2)))
    )
    labelled = materialize(
        k_means(points.withColumnRenamed("id", "user_id"), 1100, iterations=2)
    )
    rows = labelled.collect()
    assert len(rows) == 3000 and {row.label for row in rows} == set(range(1100))
    centroids = np.array(
        [centroid for _, centroid in collect_sorted_rows(compute_centroids(labelled))]
    )
    expected = [
        (
            row.user_id,
            int(np.linalg.norm(centroids - row.features.toArray(), axis=1).argmin()),
        )
        for row in rows
    ]
    assert_rows(
        assign_nearest_centroids(labelled, compute_centroids(labelled)), expected
    )
