import random
from collections import Counter

import pytest

from tastebridge.operators.cores import dense_core
from tests.support import assert_rows, counting_rows, make_df


def reference_k_core(
    rows: list[tuple], min_per_user: int, min_per_item: int
) -> list[tuple]:
    user_counts = Counter(row[0] for row in rows)
    item_counts = Counter(row[1] for row in rows)
    filtered_rows = [
        row
        for row in rows
        if user_counts[row[0]] >= min_per_user and item_counts[row[1]] >= min_per_item
    ]
    return (
        filtered_rows
        if filtered_rows == rows
        else reference_k_core(filtered_rows, min_per_user, min_per_item)
    )


@pytest.mark.parametrize("minimums", [(1, 1), (1, 5), (5, 1), (4, 3), (9, 9)], ids=str)
def test_dense_core_matches_reference_with_hot_item(minimums, many_partitions):
    rng = random.Random(5)
    pairs = {(rng.randrange(60), rng.randrange(60)) for _ in range(240)} | {
        (user, 0) for user in range(70)
    }
    rows = [(f"user {user}", item, item % 5) for user, item in sorted(pairs)]
    ratings = make_df(rows, "user_id STRING, item_id BIGINT, rating DOUBLE")
    assert_rows(dense_core(ratings, *minimums), reference_k_core(rows, *minimums))


def test_cascading_removals_write_ratings_once_without_shuffling_them(spark):
    core_rows = [(user, item, 3) for user in range(100) for item in range(100)]
    chain_rows = [
        (user, item, 3) for user in range(100, 104) for item in (user - 1, user)
    ]
    with counting_rows(spark) as metrics:
        result = dense_core(make_df(core_rows + chain_rows), 2, 2)
    assert_rows(result, core_rows)
    assert (
        len(core_rows) < metrics["written"] + metrics["shuffled"] < 1.5 * len(core_rows)
    )


def test_empty_input_returns_empty_core():
    assert_rows(dense_core(make_df([]), 2, 2), [])
