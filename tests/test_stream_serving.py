"""Test that stream scoring avoids unnecessary data copies."""

from tastebridge.models.neighborhood import Neighborhood, NeighborhoodModel
from tastebridge.plans.streams import stream_current_ratings
from tastebridge.sources.scratch import materialize
from tests.samples import SPARSE
from tests.support import (
    EVENTS,
    assert_rows,
    counting_rows,
    make_event,
    make_df,
    write_parquet,
)


def test_multi_file_log_is_streamed_in_batches_without_copying(spark, tmp_path):
    (tmp_path / "rating_events.parquet").mkdir()
    event_log = [make_event(event_id, event_id, 1, 3, at=0) for event_id in range(60)]
    for part in range(6):
        write_parquet(
            tmp_path / "rating_events.parquet" / f"{part}.parquet",
            event_log[part::6],
            EVENTS,
        )
    with counting_rows(spark) as io_stats:
        ratings = stream_current_ratings(spark, str(tmp_path))
    assert_rows(ratings.select("event_id"), [row[:1] for row in event_log])
    assert len({path.rpartition("/")[0] for path in ratings.inputFiles()}) == 3
    assert io_stats["written"] == len(event_log)


def test_materialized_batch_is_not_copied_and_edges_store_similarity_once(
    spark, tmp_path
):
    fitted = Neighborhood().fit(make_df(SPARSE))
    fitted.save(tmp_path)
    model = NeighborhoodModel.load(spark, tmp_path)
    batch = materialize(make_df([(SPARSE[0][0], -item, 3) for item in range(1, 501)]))
    with counting_rows(spark) as io_stats:
        assert model.predict(batch).filter("fallback").count() == 500
    assert io_stats["written"] < 50
    assert "sim" not in model.serving.lists["edges"].entry
    assert_rows(model.graph.pairs, fitted.graph.pairs, 1e-15)
