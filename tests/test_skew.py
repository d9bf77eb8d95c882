"""Test that skew-handling operators return exact results while distributing or avoiding work on hot keys."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tastebridge.operators import similarity
from tastebridge.operators.joins import JoinSizeEstimate, split_join, tiled_join
from tastebridge.operators.ranking import assign_first_available, running_totals, top_n
from tastebridge.operators.ratings import center
from tastebridge.operators.similarity import Metric, SimilarityGraph
from tests.support import assert_rows, counting_rows, make_df, pearson_edges


def test_aqe_splits_skewed_partition_during_mean_centering(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    ratings = spark.range(60_000, numPartitions=4).selectExpr(
        "id AS user_id", "if(id % 3 = 0, 0, id % 2000) AS item_id", "sin(id) AS rating"
    )
    max_residuals = center(ratings, "item_id").groupBy("item_id").agg(F.max("residual"))
    max_residuals.collect()
    assert "skew=true" in max_residuals._jdf.queryExecution().executedPlan().toString()


def test_split_join_matches_int_and_bigint_keys():
    left_df = make_df([(1, "a"), (2, "b")], "key INT, name STRING")
    right_df = make_df([(1, 10), (2**40, 20)], "key BIGINT, value BIGINT")
    assert_rows(
        split_join(left_df, right_df, ["key"], "left"), [(1, "a", 10), (2, "b", None)]
    )


def test_tiled_join_emits_each_pair_once_and_splits_hot_key_across_tasks(tiny_tiles):
    left = [(0, value) for value in range(40)] + [(1, 1), (1, 1), (2, 2)]
    right = [(0, value) for value in range(25)] + [(1, 7), (3, 3)]
    join_inputs = make_df(left, "key BIGINT, a BIGINT"), make_df(
        right, "key BIGINT, b BIGINT"
    )
    estimate = JoinSizeEstimate.measure(*join_inputs, ["key"])
    assert (estimate.pairs, estimate.crowded_pairs, estimate.lopsided) == (
        1002,
        1000,
        True,
    )

    joined = tiled_join(*join_inputs, ["key"], ("a", "b"), estimate)
    assert_rows(
        joined,
        [(key, a, b) for key, a in left for right_key, b in right if key == right_key],
    )
    assert (
        max(
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        )
        < 700
    )


def test_join_size_estimate_counts_unmatched_hot_keys(tiny_tiles):
    join_inputs = make_df(
        [(0, value) for value in range(9)] + [(1, 1)], "key INT, a INT"
    ), make_df([(1, 2)], "key INT, b INT")
    estimate = JoinSizeEstimate.measure(*join_inputs, ["key"])
    assert (estimate.crowded_keys, estimate.crowded_pairs) == (1, 0)
    assert_rows(tiled_join(*join_inputs, ["key"], ("a", "b"), estimate), [(1, 1, 2)])


def test_hot_item_pairs_are_not_materialized(spark):
    num_users = 30_000
    users = spark.range(num_users).withColumnRenamed("id", "user_id")
    hot_item_ratings = users.selectExpr(
        "user_id", "-1L AS item_id", "if(user_id % 3 = 0, 1D, 5D) AS rating"
    )
    long_tail_ratings = users.selectExpr(
        "user_id", "user_id DIV 2 AS item_id", "3D AS rating"
    )
    matrix = Metric.PEARSON.matrix(hot_item_ratings.union(long_tail_ratings))
    graph = SimilarityGraph.of(matrix)
    assert graph.pairs.count() == num_users // 2

    # Users who rated the hot item highly all tie at similarity 1, so their nearest neighbors are the lowest IDs among them.
    assert_rows(graph.nearest(2).filter("src = 100"), [(100, 1, 1, 1), (100, 2, 1, 2)])


@pytest.mark.parametrize("blockbusters", [1, 2, 3])
def test_rankings_with_hot_items_match_brute_force(
    blockbusters, tiny_tiles, monkeypatch
):
    monkeypatch.setattr(similarity, "anchors_for_ranking", lambda matrix: blockbusters)
    rng = random.Random(blockbusters)
    users = [f"u{index}" for index in range(70)]
    ratings = [
        (user, item, rng.randint(1, 5))
        for user in users
        for item in rng.choices(range(-blockbusters, 0), k=blockbusters + 1)
        + rng.sample(range(60), 2)
    ]
    edges = list(pearson_edges(ratings))
    matrix = Metric.PEARSON.matrix(
        make_df(ratings, "user_id STRING, item_id BIGINT, rating DOUBLE")
    )
    graph = SimilarityGraph.of(matrix)

    def rank_top_four(rows: list[tuple]) -> list[tuple]:
        """Return the four highest-scoring (src, dst, ..., score) rows per src, with their rank appended."""
        by_src = groupby(
            sorted(rows, key=lambda row: (row[0], -row[-1], row[1])),
            key=lambda row: row[0],
        )
        return [
            (*row, rank) for _, group in by_src for rank, row in zip(range(1, 5), group)
        ]

    assert_rows(
        graph.nearest(4),
        rank_top_four([(a, b, round(cosine, 9)) for a, b, _, cosine in edges]),
        0,
    )
    weighted_edges = [
        (a, b, overlap, round(cosine * min(overlap, 3) / 3, 9))
        for a, b, overlap, cosine in edges
    ]
    assert_rows(
        similarity.overlap_weighted_neighbors(matrix, k=4, full_trust=3),
        rank_top_four(weighted_edges),
        0,
    )
    raters = {user for user, item, _ in ratings if item == -1}
    rater_edges = [
        (a, b, round(cosine, 9))
        for a, b, _, cosine in edges
        if b in raters and round(cosine, 9) > 0
    ]
    cases = make_df([(user, -1) for user in users], "user_id STRING, item_id BIGINT")
    assert_rows(
        graph.nearest_raters(cases, matrix, 4).select(
            "user_id", "rater", "sim", "rank"
        ),
        rank_top_four(rater_edges),
        0,
    )


@pytest.mark.parametrize("blockbusters", [2, 3])
def test_ranking_with_multiple_hot_items_does_not_store_or_shuffle_their_pairs(
    spark, blockbusters
):
    num_users = 6000
    item_expr = (
        f"explode(array_append(sequence({-blockbusters}L, -1L), id DIV 2)) AS item_id"
    )
    ratings = spark.range(num_users).selectExpr("id AS user_id", item_expr)
    matrix = Metric.PEARSON.matrix(
        ratings.withColumn("rating", F.expr("1D + pmod(hash(user_id, item_id), 5)"))
    )
    with counting_rows(spark) as io_stats:
        graph = SimilarityGraph.of(matrix)
        assert 9 * num_users < graph.nearest(10).count() <= 10 * num_users
    assert graph.pairs.count() <= num_users // 2
    assert io_stats["shuffled"] + io_stats["written"] < 100 * num_users


def test_scoring_with_two_hot_items_materializes_no_pairs(spark):
    num_users = 30_000
    users = spark.range(num_users).withColumnRenamed("id", "user_id")
    first_item_ratings = users.selectExpr(
        "user_id", "-1L AS item_id", "if(user_id % 2 = 0, 3D, 4D) AS rating"
    )
    second_item_ratings = users.selectExpr(
        "user_id", "-2L AS item_id", "if(user_id % 2 = 0, 4D, 3D) AS rating"
    )
    matrix = Metric.COSINE.matrix(first_item_ratings.union(second_item_ratings))
    graph = SimilarityGraph.for_scoring(matrix)
    assert graph.pairs.isEmpty()

    # User 0 has a similarity of 1 to the other even users, and of 24/25 to the odd ones.
    even_weight = num_users / 2 - 1
    odd_weight = num_users / 2 * 24 / 25
    assert_rows(
        graph.scores(make_df([(0, -1, 3)]), matrix),
        [(0, -1, (3 * even_weight + 4 * odd_weight) / (even_weight + odd_weight))],
        1e-12,
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_continue_across_partitions(keys, many_partitions):
    rng = random.Random(0)
    rows = [
        (
            rng.choice([3, 3, 3, rng.randrange(9)]) if keys else 0,
            position,
            rng.randrange(5),
        )
        for position in range(200)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        group = [row for row in rows if row[0] == key][::-1]
        expected += [
            (*row, total)
            for row, total in zip(
                group, accumulate((row[2] for row in group), initial=0)
            )
        ]
    df = make_df(rows, "key BIGINT, at BIGINT, value BIGINT")
    assert_rows(
        running_totals(df, keys, [F.desc("at")], {"earlier": F.col("value")}), expected
    )


@pytest.mark.parametrize("group_limit", [1000, 1])
def test_top_n_is_exact_above_and_below_window_group_limit(group_limit, configure):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": group_limit})
    df = make_df(
        [(0, value) for value in range(50)] + [(1, 4)], "key BIGINT, value BIGINT"
    )
    assert_rows(
        top_n(df, ["key"], [F.desc("value")], 2), [(0, 49, 1), (0, 48, 2), (1, 4, 1)]
    )


def test_assign_first_available_skips_any_number_of_excluded_rows(
    tiny_tiles, many_partitions
):
    exclusions = {"new": [], "picky": [0, 2, 30], "keen": range(37), "sated": range(39)}
    assignments = assign_first_available(
        make_df([(name,) for name in exclusions], "seeker STRING"),
        make_df([(item,) for item in range(40)], "item BIGINT"),
        make_df(
            [(name, item) for name, items in exclusions.items() for item in items],
            "seeker STRING, item BIGINT",
        ),
        keys=[],
        order=["item"],
        n=2,
    )
    expected = {"new": [0, 1], "picky": [1, 3], "keen": [37, 38], "sated": [39]}
    assert_rows(
        assignments,
        [
            (name, item, rank)
            for name, items in expected.items()
            for rank, item in enumerate(items, 1)
        ],
    )
