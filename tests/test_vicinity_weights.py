"""Test that item-item interpolation weights are learned without shuffling item pairs."""

from tastebridge.models.interpolation import InterpolationModel
from tastebridge.operators.ratings import swap_roles
from tastebridge.operators.vicinity import NeighborhoodBlocks
from tests.dense_model import clustered_ratings
from tests.support import assert_rows, counting_rows, make_df, collect_sorted_rows


def test_block_based_weights_match_join_based_weights_without_shuffling_pairs(
    spark, monkeypatch
):
    ratings = clustered_ratings() + [
        (-1, -1, 2),
        (-1, -2, 4),
        (-2, -1, 1),
        (-2, -2, 5),
        (-3, -3, 3),
    ]
    transposed_df = swap_roles(make_df(ratings))
    with counting_rows(spark) as row_counts:
        weights = collect_sorted_rows(
            InterpolationModel.fit(transposed_df, k=3).weights
        )
    assert row_counts["shuffled"] + row_counts["written"] < 25 * len(ratings)
    monkeypatch.setattr(NeighborhoodBlocks, "pay_off", lambda matrix: False)
    assert_rows(weights, InterpolationModel.fit(transposed_df, k=3).weights, 1e-9)
