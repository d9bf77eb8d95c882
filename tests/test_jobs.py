import random
from datetime import timedelta

import pytest
from tastebridge.jobs.ingest import load_into_table, read_folders, write_time_split
from tastebridge.jobs.maintain import PearsonGraphStore, RatingStore, is_recent
from tastebridge.operators.similarity import similarities
from tastebridge.plans import sql
from tastebridge.sources.dataset import SCHEMAS
from tastebridge.sources.tables import open_table
from tastebridge.sources.versions import VersionedFolder
from tests.samples import DENSE, SPARSE
from tests.support import (
    EVENTS,
    Stopped,
    assert_rows,
    make_event,
    make_df,
    timestamp_at_hour,
    collect_sorted_rows,
    stopping,
    write_lines,
)


def test_reload_overwrites_table(spark, tmp_path):
    load_into_table(
        spark, {"old": write_lines(tmp_path / "old", SPARSE)}, tmp_path / "table"
    )
    loaded = load_into_table(
        spark, {"2025": write_lines(tmp_path / "new", DENSE)}, tmp_path / "table"
    )
    assert_rows(loaded, [("2025", *row) for row in DENSE])


def test_time_split_rerun_overwrites_train_and_test_at_same_paths(spark, tmp_path):
    paths = write_time_split(
        make_df([make_event(item, 1, item, 3, at=item) for item in range(5)], EVENTS),
        tmp_path,
    )
    assert (
        write_time_split(make_df([make_event(1, 2, 3, 4.5, at=0)], EVENTS), tmp_path)
        == paths
    )
    assert_rows(read_folders(spark, paths, strict=True), [("train", 2, 3, 4.5)])
    assert_rows(open_table(spark, tmp_path).read(), [("train", "2\t3\t4.5")])


def test_merge_handles_replays_late_events_and_failed_commit(spark, tmp_path):
    seed_rows = [
        (1, 1, 2, timestamp_at_hour(900)),
        (1, 2, 5, None),
        (1, 2, 3, timestamp_at_hour(1)),
        (1, 2, 1, timestamp_at_hour(1)),
        (1, 3, 4, None),
    ]
    first_batch = make_df(
        [make_event(1, 1, 1, 5, at=10), make_event(2, 1, 3, None, at=10)], EVENTS
    )
    late_batch = make_df(
        [
            make_event(3, 1, 1, 1, at=9),
            make_event(4, 1, 3, 2, at=9),
            make_event(5, 2, 1, 3, at=9),
        ],
        EVENTS,
    )
    expected_after_first_batch = [
        (1, 1, 5, timestamp_at_hour(10)),
        (1, 2, 3, timestamp_at_hour(1)),
    ]

    store = RatingStore(spark, tmp_path)
    store.seed(make_df(seed_rows, SCHEMAS["train_ratings"]))
    store.merge(first_batch)
    with stopping(VersionedFolder, "commit"), pytest.raises(Stopped):
        store.merge(late_batch)
    store = RatingStore(spark, tmp_path)
    assert_rows(store.read(), expected_after_first_batch)
    for batch in (late_batch, first_batch, late_batch):
        store.merge(batch)
    assert_rows(
        store.read(), [*expected_after_first_batch, (2, 1, 3, timestamp_at_hour(9))]
    )


def test_incremental_graph_refresh_matches_full_rebuild(spark, tmp_path):
    # User 4's norm becomes nonzero, adding edges. User 6's new mean equals their only co-rated item's rating, removing their edges.
    old_rows = [*SPARSE, (6, 10, 3), (6, 50, 1)]
    new_rows = [(4, 13, 5), (6, 51, 5), (1, 52, 1)]
    store = PearsonGraphStore(spark, tmp_path)
    store.build(make_df(old_rows))
    rebuilt_edges = collect_sorted_rows(similarities(make_df(old_rows + new_rows)))

    affected_edges = collect_sorted_rows(
        store.refresh(make_df(old_rows + new_rows), changed=make_df(new_rows))
    )
    change_types = {
        (before is None, after is None) for _, _, before, after in affected_edges
    }
    assert change_types == {(True, False), (False, False), (False, True)}
    assert_rows(store.read(), rebuilt_edges, tolerance=0)

    rerun_edges = collect_sorted_rows(
        store.refresh(make_df(old_rows + new_rows), changed=make_df(new_rows))
    )
    assert all(before == after for _, _, before, after in rerun_edges)
    assert_rows(store.read(), rebuilt_edges, tolerance=0)


def test_is_recent_excludes_window_start():
    rows = [
        (1, 1, 3, timestamp_at_hour(168)),
        (2, 1, 3, timestamp_at_hour(0)),
        (3, 1, 3, timestamp_at_hour(0.01)),
        (4, 1, 3, None),
        (5, 1, None, timestamp_at_hour(999)),
    ]
    ratings = make_df(rows, SCHEMAS["train_ratings"])
    assert_rows(
        ratings.filter(~is_recent(ratings, timedelta(weeks=1))).select("user_id"),
        [(2,), (4,)],
    )
