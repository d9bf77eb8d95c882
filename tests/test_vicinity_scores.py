"""Test that held-out cases are scored exactly without shuffling user pairs."""

from tastebridge.models.neighborhood import Neighborhood
from tests.dense_model import DenseModel, clustered_ratings
from tests.support import assert_rows, counting_rows, make_df, collect_sorted_rows


def test_scores_match_brute_force_without_shuffling_pairs(spark):
    ratings = clustered_ratings()
    cases = clustered_ratings(picks=1, seed=1) + 2 * [
        (0, 15, 3),
        (0, -7, 3),
        (-7, 0, 3),
        (2**40, 0, 3),
    ]
    train_df = make_df(ratings, "user_id INT, item_id INT, rating DOUBLE")
    with counting_rows(spark) as row_counts:
        scores = collect_sorted_rows(
            Neighborhood()
            .fit(train_df)
            .predict(make_df(cases))
            .select("user_id", "item_id", "score")
        )
    assert_rows(scores, DenseModel(ratings).scores(cases), 1e-9)
    assert row_counts["shuffled"] + row_counts["written"] < 25 * len(ratings)
