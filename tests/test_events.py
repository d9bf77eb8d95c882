import math

from tastebridge.operators.events import (
    backtest_item_means,
    current_ratings,
    hold_out_latest,
)
from tastebridge.plans import sql
from tests.support import EVENTS, assert_rows, make_event, make_df


def test_current_ratings_use_latest_event_per_user_and_item():
    events = [
        make_event(1, 1, 1, 2, at=5),
        make_event(2, 1, 1, 4, at=5),
        make_event(3, 1, 1, 1, at=4),
        make_event(4, 2, 1, None, at=9),
        make_event(5, 2, 1, 5, at=8),
        make_event(6, 3, 1, 3, at=1),
        make_event(7, 3, 1, math.nan, at=2),
        make_event(8, None, 1, 3, at=1),
    ]
    assert_rows(
        current_ratings(make_df(events * 2, EVENTS)).drop("event_time"), [(1, 1, 4, 2)]
    )


def test_holds_out_latest_fifth_of_ratings_per_user(many_partitions):
    events = [make_event(item, 1, item, 3, at=-item) for item in range(34)]
    events += [make_event(100 + item, 2, item, 3, at=0) for item in range(4)]
    split = hold_out_latest(make_df(events, EVENTS), one_in=5)
    assert_rows(
        split,
        [
            (user, item, 3, "test" if user == 1 and item < 6 else "train")
            for _, user, item, *_ in events
        ],
    )


def test_backtest_uses_only_strictly_earlier_events(many_partitions):
    events = [
        make_event(event_id, event_id, 7, event_id % 5, at=event_id // 2)
        for event_id in range(40)
    ]
    expected = []
    for event_id in range(2, 40):
        prior_ratings = [prior_id % 5 for prior_id in range(event_id - event_id % 2)]
        expected.append(
            (
                event_id,
                7,
                len(prior_ratings),
                sum(prior_ratings) / len(prior_ratings),
                event_id % 5,
            )
        )
    assert_rows(backtest_item_means(make_df(events + events[:9], EVENTS)), expected)
