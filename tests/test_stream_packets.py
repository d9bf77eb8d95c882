"""Test that events are packed into fewer rows before being shuffled to the state store."""

from tastebridge.sources.dataset import read_table_stream
from tastebridge.streaming.ratings import maintain_item_means
from tests.support import assert_rows, counting_rows


def test_large_batch_shuffles_far_fewer_rows_than_events(spark, tmp_path):
    num_events, num_keys = 150_000, 50_000
    event_log = spark.range(num_events, numPartitions=1).selectExpr(
        "id AS event_id",
        f"id % {num_keys} AS user_id",
        "id % 10 AS item_id",
        f"1D + id DIV {num_keys} AS rating",
        "timestamp(0) AS event_time",
    )
    event_log.write.parquet(str(tmp_path / "events"))
    with counting_rows(spark) as io_stats:
        means = maintain_item_means(
            read_table_stream(spark, tmp_path / "events", "rating_events"), tmp_path
        ).finish()
    assert_rows(means.drop("total"), [(item, num_keys // 10, 3) for item in range(10)])
    assert 0 < io_stats["shuffled"] < num_events / 20
