"""Test that training shuffles a factor vector once per block that uses it, rather than once per rating."""

import numpy as np
import pytest

from tastebridge.models import factorization
from tastebridge.models.factorization import Factorization
from tastebridge.session import TILE_ROWS_SETTING
from tests.dense_model import clustered_ratings
from tests.support import counting_rows, make_df, collect_sorted_rows

CELLS = {
    (user, item): value
    for user, item, value in clustered_ratings(clubs=8, members=30, items=30, picks=50)
}
CELLS |= {(user, -1): 1 + user % 5 for user in range(240)}


@pytest.mark.parametrize("implicit", [True, False])
def test_iteration_shuffles_and_writes_fewer_rows_than_input(
    spark, implicit, monkeypatch, configure
):
    ratings = make_df(
        [(*key, value) for key, value in CELLS.items()]
    ).withColumnRenamed("rating", "value")
    single_block_factors = Factorization(rank=3, iterations=2, implicit=implicit).fit(
        ratings
    )
    monkeypatch.setattr(factorization, "_CELLS_PER_BLOCK", 3000)
    configure({TILE_ROWS_SETTING: 100})
    row_counts = []
    for iterations in (1, 2):
        with counting_rows(spark) as metrics:
            factors = Factorization(
                rank=3, iterations=iterations, implicit=implicit
            ).fit(ratings)
        row_counts.append(metrics["shuffled"] + metrics["written"])
    assert row_counts[1] - row_counts[0] < len(CELLS) / 2
    actual, expected = (
        [vector for _, vector in collect_sorted_rows(result.users)]
        for result in (factors, single_block_factors)
    )
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-9)


def test_sharded_user_interactions_sum_to_weighted_item_vectors(monkeypatch, configure):
    monkeypatch.setattr(factorization, "_CELLS_PER_BLOCK", 3000)
    configure({TILE_ROWS_SETTING: 25})
    ratings = make_df(
        [(*key, value) for key, value in CELLS.items()]
    ).withColumnRenamed("rating", "value")
    factors = Factorization(rank=3, iterations=1, implicit=True).fit(ratings)
    item_vectors, (actual, expected) = dict(
        collect_sorted_rows(factors.items)
    ), np.zeros((2, 240, 3))
    for (user, item), value in CELLS.items():
        expected[user] += value * np.array(item_vectors[item])
    for user, vector, weight in collect_sorted_rows(factors.picks):
        actual[user] += weight * np.array(vector)
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-9)


def test_block_local_vectors_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(factorization, "_CELLS_PER_BLOCK", 4000)
    clustered_rows = [
        (user, item, value) for (user, item), value in CELLS.items() if item >= 0
    ]
    ratings = make_df(clustered_rows).withColumnRenamed("rating", "value")
    row_counts = []
    for iterations in (1, 2):
        with counting_rows(spark) as metrics:
            factors = Factorization(rank=3, iterations=iterations).fit(ratings)
        row_counts.append(metrics["shuffled"])
    assert (
        row_counts[1] - row_counts[0]
        < (factors.users.count() + factors.items.count()) / 4
    )


def test_initial_vectors_are_not_shuffled(spark):
    ratings = make_df(
        [(*key, value) for key, value in CELLS.items()]
    ).withColumnRenamed("rating", "value")
    shuffled_bytes = []
    for rank in (2, 34):
        with counting_rows(spark, with_bytes=True) as metrics:
            Factorization(rank=rank, iterations=1).fit(ratings)
        shuffled_bytes.append(metrics["shuffled_bytes"])
    assert shuffled_bytes[1] - shuffled_bytes[0] < 240 * 32
