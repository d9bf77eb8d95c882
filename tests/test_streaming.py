"""Test that each streaming job matches its reference SQL after a mid-batch failure and restart."""

import shutil
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tastebridge.models.neighborhood import Neighborhood, NeighborhoodModel
from tastebridge.plans import sql
from tastebridge.plans.catalog import QUERIES
from tastebridge.sources.dataset import SCHEMAS, read_table, read_table_stream
from tastebridge.sources.versions import VersionedFolder
from tastebridge.streaming.monitoring import log_predictions, report_daily_errors
from tastebridge.streaming.ratings import (
    maintain_current_ratings,
    maintain_item_means,
    maintain_item_similarities,
)
from tastebridge.streaming.runner import StreamJob
from tastebridge.streaming.transfer import maintain_target_profile
from tastebridge.streaming.trending import maintain_trending_items
from tests.samples import skewed_tables
from tests.support import (
    EVENTS,
    Stopped,
    assert_rows,
    counting_rows,
    make_event,
    run_sql,
    write_dataset,
    write_lines,
    write_parquet,
)

TABLES = skewed_tables(seed=11)
TRAINING_LINES = [
    line for _, folder, line in TABLES["rating_lines"] if folder == "train"
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("streamed"), TABLES)


@pytest.fixture
def landing(tmp_path) -> Path:
    """Create a landing directory for each streamed table, preloaded with every other row."""
    write_landing_files(tmp_path / "landing", 0)
    return tmp_path / "landing"


@pytest.fixture
def events(spark, landing):
    return read_table_stream(spark, landing / "rating_events", "rating_events")


def write_landing_files(landing: Path, part: int) -> None:
    for name in ("rating_events", "source_ratings", "target_ratings"):
        (landing / name).mkdir(parents=True, exist_ok=True)
        write_parquet(
            landing / name / f"{part}.parquet", TABLES[name][part::2], SCHEMAS[name]
        )
    (landing / "lines").mkdir(exist_ok=True)
    write_lines(landing / "lines" / f"{part}.tsv", TRAINING_LINES[part::2])


@pytest.fixture
def check_restart(landing, data_dir, monkeypatch):
    """Return a recovery check that fails the second batch after its first table commit, before progress is checkpointed."""
    original_commit = VersionedFolder.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise Stopped

    def assert_recovers(
        query_name: str, start_job: Callable[[], StreamJob], condition: str = "true"
    ) -> None:
        start_job().finish()
        write_landing_files(landing, 1)
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patched.setattr(VersionedFolder, "commit", commit_then_fail)
            start_job().finish()
        expected = run_sql(QUERIES[query_name].sql, data_dir)
        assert len(expected) > 0
        assert_rows(
            start_job().finish().filter(condition).select(expected.schema.names),
            expected,
            tolerance=1e-10,
        )

    return assert_recovers


def test_current_ratings(check_restart, events, tmp_path):
    check_restart(
        "stream_current_ratings", lambda: maintain_current_ratings(events, tmp_path)
    )


def test_item_means(check_restart, events, tmp_path):
    check_restart("stream_item_means", lambda: maintain_item_means(events, tmp_path))


def test_item_similarities(check_restart, events, tmp_path, tiny_tiles):
    check_restart(
        "stream_item_similarity",
        lambda: maintain_item_similarities(events, tmp_path),
        "sim IS NOT NULL",
    )


def test_trending_items(check_restart, events, tmp_path, configure):
    configure({"spark.sql.session.timeZone": "America/Denver"})
    check_restart(
        "stream_trending_items", lambda: maintain_trending_items(events, tmp_path)
    )


def test_daily_errors(spark, check_restart, events, data_dir, tmp_path):
    training = read_table(spark, data_dir, "train_ratings")
    check_restart(
        "stream_daily_error", lambda: report_daily_errors(events, training, tmp_path)
    )


def test_predictions(spark, check_restart, events, data_dir, tmp_path):
    Neighborhood(item_based=True).fit(
        read_table(spark, data_dir, "train_ratings")
    ).save(tmp_path / "model")
    model = NeighborhoodModel.load(spark, tmp_path / "model")
    check_restart(
        "stream_predictions", lambda: log_predictions(events, model, tmp_path)
    )


def test_target_profile(spark, check_restart, landing, data_dir, tmp_path):
    matches = spark.createDataFrame(run_sql(QUERIES["best_target_match"].sql, data_dir))
    source, target = (
        read_table_stream(spark, landing / name, name)
        for name in ("source_ratings", "target_ratings")
    )
    check_restart(
        "stream_target_profile",
        lambda: maintain_target_profile(source, target, matches, tmp_path),
    )


def test_table_rejects_stream_with_missing_checkpoint(events, landing, tmp_path):
    original_ratings = maintain_current_ratings(events, tmp_path / "old").finish()
    shutil.copytree(tmp_path / "old" / "ratings", tmp_path / "new" / "ratings")
    write_landing_files(landing, 1)
    job = maintain_current_ratings(events, tmp_path / "new")
    with pytest.raises(StreamingQueryException, match="CheckpointMismatchError"):
        job.finish()
    assert_rows(job.table.read(), original_ratings)


def test_retractions_delete_pairs_without_residual_rounding_error(spark, tmp_path):
    batches = [
        [
            (1, 1, 0.1),
            (1, 2, 3),
            (2, 1, 0.7),
            (2, 2, 3),
            (3, 1, 0),
            (3, 2, 3),
            (1, 3, 4),
        ],
        [(1, 1, None), (1, 3, None)],
        [(2, 1, None)],
    ]
    (tmp_path / "events").mkdir()
    for batch_id, updates in enumerate(batches):
        event_log = [
            make_event(10 * batch_id + index, *update, at=batch_id)
            for index, update in enumerate(updates)
        ]
        write_parquet(tmp_path / "events" / f"{batch_id}.parquet", event_log, EVENTS)
        pairs = maintain_item_similarities(
            read_table_stream(spark, tmp_path / "events", "rating_events"), tmp_path
        ).finish()
    assert_rows(pairs.select("src", "dst", "overlap", "sim"), [(1, 2, 1, None)])


def test_job_with_trigger_interval_stays_active_and_preserves_session_conf(
    spark, events, tmp_path
):
    original_conf = spark.conf.getAll
    job = maintain_current_ratings(events, tmp_path, interval="1 second")
    job.query.processAllAvailable()
    assert job.query.isActive and not job.table.read().isEmpty()
    job.query.stop()
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("maintain", "keys"),
    [(maintain_item_means, 10_000), (maintain_item_similarities, 1000)],
)
def test_large_batch_cost_is_independent_of_history_size(
    spark, tmp_path, maintain, keys
):
    def measure_batch_cost(batch_id: int, key_range: range) -> dict[str, int]:
        """Upsert a rating for each user-item key in the range and return the I/O and state lookup counts."""
        event_log = spark.range(
            key_range.start, key_range.stop, numPartitions=2
        ).selectExpr(
            f"id + {batch_id} * 100000 AS event_id",
            "id DIV 2 AS user_id",
            "id AS item_id",
            f"{batch_id}D AS rating",
            f"timestamp_seconds({batch_id}) AS event_time",
        )
        event_log.write.mode("append").parquet(str(tmp_path / "events"))
        with counting_rows(spark) as io_stats:
            query = maintain(
                read_table_stream(spark, tmp_path / "events", "rating_events"), tmp_path
            ).query
            query.awaitTermination()
        state_operators = [
            op for progress in query.recentProgress for op in progress.stateOperators
        ]
        return {
            **io_stats,
            "gets": sum(op.customMetrics["rocksdbGetCount"] for op in state_operators),
        }

    batch = range(keys)
    _, early_cost, _, late_cost = map(
        measure_batch_cost, range(1, 5), [batch, batch, range(keys, 10 * keys), batch]
    )
    assert late_cost == early_cost and min(early_cost.values()) >= len(batch)


def test_hot_key_events_are_reduced_before_shuffle(spark, tmp_path):
    (tmp_path / "events").mkdir()
    hot_key_events = [
        make_event(event_id, 2**60 + 1, 2**60 + 3, event_id % 5, at=event_id % 7)
        for event_id in range(5000)
    ]
    write_parquet(tmp_path / "events" / "0.parquet", hot_key_events, EVENTS)
    with counting_rows(spark) as io_stats:
        means = maintain_item_means(
            read_table_stream(spark, tmp_path / "events", "rating_events"), tmp_path
        ).finish()
    assert_rows(means.drop("total"), [(2**60 + 3, 1, 4997 % 5)], 0)
    assert 0 < io_stats["shuffled"] < 10


def test_large_batch_writes_far_fewer_state_keys_than_ratings(spark, tmp_path):
    num_ratings = 120_000
    columns = (
        "id % 10 AS user_id",
        "id DIV 10 AS item_id",
        "1D + id % 5 AS rating",
        "timestamp(0) AS event_time",
    )
    spark.range(num_ratings).selectExpr("id AS event_id", *columns).write.parquet(
        str(tmp_path / "events")
    )
    job = maintain_item_means(
        read_table_stream(spark, tmp_path / "events", "rating_events"), tmp_path
    )
    assert_rows(job.finish().groupBy("n", "mean").count(), [(10, 3, num_ratings // 10)])
    state_operators = [
        op for progress in job.query.recentProgress for op in progress.stateOperators
    ]
    assert (
        0
        < sum(op.customMetrics["rocksdbPutCount"] for op in state_operators)
        < num_ratings / 2
    )
