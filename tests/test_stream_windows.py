"""Test that overlapping sliding windows share state store keys."""

from collections import defaultdict
from datetime import timedelta

import pytest

from tastebridge.sources.dataset import read_table_stream
from tastebridge.streaming.trending import maintain_trending_items
from tests.support import EVENTS, assert_rows, make_event, write_parquet


@pytest.mark.parametrize("days", [3, 7, 10])
def test_sliding_windows_are_exact_and_share_state_keys(spark, tmp_path, days):
    event_log = [
        make_event(i, 1, i * i % 211, 1 + i % 5, at=i * 37 % 900) for i in range(300)
    ]
    (tmp_path / "events").mkdir()
    for part in (0, 1):
        write_parquet(
            tmp_path / "events" / f"{part}.parquet", event_log[part::2], EVENTS
        )
    windows = defaultdict(lambda: defaultdict(list))
    for _, _, item, rating, event_time, _ in event_log:
        for day_offset in range(days):
            windows[event_time.date() - timedelta(day_offset)][item].append(rating)
    expected = [
        (start, item, len(items[item]), sum(items[item]) / len(items[item]), rank)
        for start, items in windows.items()
        for rank, (_, item) in zip(
            (1, 2), sorted((-len(ratings), item) for item, ratings in items.items())
        )
    ]
    events = read_table_stream(
        spark, tmp_path / "events", "rating_events", files_per_batch=1
    )
    job = maintain_trending_items(events, tmp_path / "job", days, n=2)
    assert_rows(job.finish(), expected, 1e-9)
    state_operators = [
        op for progress in job.query.recentProgress for op in progress.stateOperators
    ]
    num_state_updates = sum(
        op.numRowsUpdated
        for op in state_operators
        if op.operatorName == "stateStoreSave"
    )
    assert 0 < num_state_updates < 0.6 * sum(map(len, windows.values()))
