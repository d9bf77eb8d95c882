"""Test that the final round of an expansion sweep keeps exactly the candidate edges needed to score the test cases."""

import random

import pytest

from tastebridge.operators import demand
from tastebridge.operators.expansion import expansion_round
from tastebridge.operators.matrix import RatingMatrix
from tastebridge.operators.scoring import weighted_scores
from tastebridge.session import TILE_ROWS_SETTING
from tests.support import EDGES, assert_rows, make_df, collect_sorted_rows


@pytest.mark.parametrize("tile_rows", [1000, 50], ids=["one task", "tiled"])
def test_expansion_generates_only_edges_needed_for_scoring(tile_rows, configure):
    configure({TILE_ROWS_SETTING: tile_rows})
    rng = random.Random(5)
    graph = make_df(
        [(hub, user, rng.uniform(-1, 1)) for hub in (0, 1) for user in range(200)],
        EDGES,
    )
    ratings = [
        (user, rng.randrange(100), rng.randint(1, 5))
        for user in range(200)
        for _ in range(2)
    ]
    matrix = RatingMatrix.of(
        make_df(ratings + [(7, item, 1 + item % 5) for item in range(300)])
    )
    test_df = make_df(
        [(user, rng.randrange(100), 3) for user in (7, *range(0, 200, 2))]
    )
    all_edges = expansion_round(graph)
    pruned_edges = expansion_round(
        graph, demand.collect_user_item_lists(test_df, matrix.cells)
    )
    expected = collect_sorted_rows(weighted_scores(test_df, matrix, all_edges))
    assert len(expected) > 90 and pruned_edges.count() < all_edges.count() / 10
    assert_rows(weighted_scores(test_df, matrix, pruned_edges), expected, 1e-12)
