"""Tests for the shuffle cost of a single allocation round."""

from tastebridge.operators.allocation import _filter_remaining_candidates
from tests.support import assert_rows, counting_rows, make_df, collect_sorted_rows


def test_remaining_candidates_are_shuffled_once_per_key_column(spark, many_partitions):
    candidates = [(user, item) for user in range(40) for item in range(40)]
    schema = "user_id INT, item_id INT, user_id_room BIGINT, item_id_room BIGINT"
    allocated_df = make_df([(0, 0), (0, 1), (1, 0)], "user_id INT, item_id INT")
    with counting_rows(spark) as metrics:
        remaining = collect_sorted_rows(
            _filter_remaining_candidates(
                make_df([(*candidate, 2, 2) for candidate in candidates], schema),
                allocated_df,
            )
        )
    assert_rows(
        remaining,
        [
            (user, item, 1 + (user > 1), 1 + (item > 1))
            for user, item in candidates
            if user and item
        ],
    )
    assert metrics["shuffled"] < 2.2 * len(candidates)
