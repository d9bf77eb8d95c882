"""Test block matrix products and the all-neighbor lists built on them."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tastebridge.operators.products import block_join_aggregate
from tastebridge.operators.similarity import co_rating_stats
from tastebridge.session import TILE_ROWS_SETTING
from tests.support import assert_rows, counting_rows, make_df

CELLS = "user_id BIGINT, item_id BIGINT"


def random_ratings(
    num_users: int, num_items: int, ratings_per_user: int, seed: int = 0
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (user, item, rng.randint(2, 10) / 2)
        for user in range(num_users)
        for item in rng.choices(range(num_items), k=ratings_per_user)
    ]


def dense_ratings(users: range, items: range) -> list[tuple]:
    rng = random.Random(1)
    return [(user, item, rng.randint(2, 10) / 2) for user in users for item in items]


@pytest.mark.parametrize(
    "tile_rows", [1000, 3], ids=["plain", "with a crowded key and a heavy row"]
)
def test_block_product_matches_join_and_sum(tile_rows, configure):
    configure({TILE_ROWS_SETTING: tile_rows})
    left = (
        random_ratings(20, 15, 3)
        + [(0, key, 2) for key in range(20)]
        + [(row, 0, 1) for row in range(20)]
    )
    right = (
        random_ratings(25, 12, 2, seed=1)
        + [(column, 0, 3) for column in range(25)]
        + [(1, 99, 1)]
    )
    expected = Counter()
    for row, key, x in left:
        for column, y in (
            (column, y)
            for column, right_key, y in right
            if key == right_key and row != column
        ):
            expected[row, column] += x * y
    join_inputs = make_df(left, "a INT, key INT, x DOUBLE"), make_df(
        right, "b INT, key INT, y DOUBLE"
    )
    product = block_join_aggregate(
        *join_inputs,
        "key",
        ("a", "b"),
        [F.expr("sum(x * y)")],
        F.col("a") != F.col("b")
    )
    assert_rows(product, [(*cell, value) for cell, value in expected.items()], 0)


def test_co_rating_stats_aggregates_without_shuffling_pairs(spark):
    ratings = random_ratings(600, 12, 3)
    with counting_rows(spark) as io_stats:
        num_pairs = len(co_rating_stats(make_df(ratings)).toArrow())
    assert num_pairs > 100 * len(ratings) and io_stats["shuffled"] < 3 * len(ratings)
