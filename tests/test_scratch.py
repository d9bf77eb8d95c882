from pathlib import Path
from unittest.mock import Mock

import pytest

from tastebridge.session import run_concurrently
from tastebridge.sources.replay import split_by_arrival, replay_table
from tastebridge.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    release,
    scratch_scope,
    get_checkpoint_dir,
)
from tastebridge.sources.tables import StoredTable
from tastebridge.streaming.runner import start_foreach_batch
from tests.support import EVENTS, assert_rows, make_event, make_df


@pytest.fixture
def scratch_files(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    return lambda: list(
        checkpoint_dir.glob(f"*{spark.sparkContext.applicationId}/*/*.parquet")
    )


def session_without_checkpoint_folder(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_materialized_results_stay_in_checkpoint_dir_until_scope_exits(
    spark, scratch_files
):
    with scratch_scope():
        materialized_dfs = run_concurrently(
            spark, lambda size: materialize(spark.range(size)), [1, 2]
        )
        assert [df.count() for df in materialized_dfs] == [1, 2]
        assert materialize(materialized_dfs[0]) is materialized_dfs[0]
        assert scratch_files()
    assert not scratch_files()


def test_release_deletes_only_scratch_files(spark, scratch_files, tmp_path):
    published = StoredTable(spark, tmp_path / "table").replace(spark.range(1))
    release(materialize(spark.range(1)))
    release(materialize(published))
    assert not scratch_files()
    assert_rows(published, [(0,)])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2, 1, 1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(session_without_checkpoint_folder(master))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    session = session_without_checkpoint_folder("local[2]")
    get_checkpoint_dir(session)
    assert Path(*session.sparkContext.setCheckpointDir.call_args.args).is_dir()


def test_replay_delivers_all_rows_in_order_across_batches(spark, tmp_path):
    batches = []
    stream = replay_table(spark.range(60), ["id"], batches=3)
    query = start_foreach_batch(
        stream,
        tmp_path,
        lambda batch_df, _: batches.append(sorted(batch_df.collect())),
        None,
    )
    query.awaitTermination()
    assert len(batches) == 3
    assert [row.id for batch in batches for row in batch] == list(range(60))


def test_split_by_arrival_covers_all_events_in_order():
    event_log = make_df(
        [make_event(event_id, 1, 1, 3, at=-event_id) for event_id in range(30)], EVENTS
    )
    batches = [
        sorted(row.event_id for row in batch.collect())
        for batch in split_by_arrival(event_log, 3)
    ]
    assert len(batches) == 3 and all(batches)
    assert [event_id for batch in batches for event_id in batch] == list(range(30))
