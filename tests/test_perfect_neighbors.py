"""Test that top-k lists resolved by ties at similarity 1 are exact and skip those users' remaining pairs."""

import random
from itertools import groupby

from tastebridge.operators.similarity import top_k_neighbors
from tastebridge.session import TILE_ROWS_SETTING
from tests.support import assert_rows, counting_rows, make_df, pearson_edges


def test_tie_resolved_and_searched_neighbors_match_brute_force(configure):
    configure({TILE_ROWS_SETTING: 24})
    rng = random.Random(3)
    user_items = {
        user: rng.sample([-1, -2, -3], user % 3) + rng.choices(range(90), k=user % 5)
        for user in range(400)
    }
    user_items |= {0: range(-3, 40), 10: [-1, *range(60, 70)]}
    ratings = [
        (f"u{user}", item, rng.randint(1, 5))
        for user, items in user_items.items()
        for item in items
    ]
    edges = sorted(
        (a, -round(cosine, 9), b) for a, b, _, cosine in pearson_edges(ratings)
    )
    ranked_groups = (
        zip(range(1, 4), group) for _, group in groupby(edges, lambda edge: edge[0])
    )
    expected = [
        (a, b, -sim, rank) for group in ranked_groups for rank, (a, sim, b) in group
    ]
    assert_rows(
        top_k_neighbors(
            make_df(ratings, "user_id STRING, item_id BIGINT, rating DOUBLE"), k=3
        ),
        expected,
        0,
    )


def test_tie_resolved_users_are_not_paired_on_non_hot_items(spark):
    num_users = 6000
    item_expr = "explode(array(-1L, id % 20, 20 + id DIV 300)) AS item_id"
    ratings = (
        spark.range(num_users)
        .selectExpr("id AS user_id", item_expr)
        .selectExpr("*", "1D + pmod(hash(*), 5) AS rating")
    )
    with counting_rows(spark) as io_stats:
        assert (
            9 * num_users
            < len(top_k_neighbors(ratings, k=10).toArrow())
            <= 10 * num_users
        )
    assert io_stats["shuffled"] + io_stats["written"] < 100 * num_users
