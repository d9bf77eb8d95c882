import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tastebridge.sources.tables import (
    Batch,
    CheckpointMismatchError,
    KeyedTable,
    StoredBundle,
    StoredTable,
    open_table,
)
from tastebridge.sources.versions import NotPublishedError
from tests.support import assert_rows, counting_rows, make_df


def values(*rows):
    return make_df(rows, "key BIGINT, value BIGINT, at BIGINT")


def make_failing_df(spark):
    return spark.range(3).selectExpr(
        "id AS key", "bigint(raise_error('stopped')) AS value", "id AS at"
    )


def test_replace_overwrites_table_with_new_version(spark, tmp_path):
    StoredTable(spark, tmp_path).replace(values((1, 1, 0), (2, 2, 0)))
    StoredTable(spark, tmp_path).replace(values((3, 3, 0)), partition_by=["key"])
    assert_rows(StoredTable(spark, tmp_path).read(), [(3, 3, 0)])


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(values((1, 1, 0)))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(make_failing_df(spark))
    assert_rows(StoredTable(spark, tmp_path).read(), [(1, 1, 0)])


def test_reading_unpublished_table_raises_unless_schema_is_provided(spark, tmp_path):
    with pytest.raises(NotPublishedError):
        StoredTable(spark, tmp_path).read()
    assert_rows(StoredTable(spark, tmp_path, values().schema).read(), [])


def test_batch_append_is_idempotent_and_rejects_checkpoint_mismatch(spark, tmp_path):
    for batch_id in (0, 0, 1, 1):
        StoredTable(spark, tmp_path, max_parts=1).append(
            values((batch_id, 0, 0)), batch=Batch("own", batch_id)
        )
    for mismatched_batch in (
        Batch("own", 0),
        Batch("own", 3),
        Batch("other", 1),
        Batch("other", 2),
    ):
        with pytest.raises(CheckpointMismatchError):
            StoredTable(spark, tmp_path).append(
                values((9, 0, 0)), batch=mismatched_batch
            )
    assert_rows(StoredTable(spark, tmp_path).read(), [(0, 0, 0), (1, 0, 0)])


def test_cleanup_removes_only_superseded_parts_from_same_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    StoredTable(spark, tmp_path).replace(values((0, 0, 0)))
    (previous_run_part,) = tmp_path.glob("data-*")
    table = StoredTable(spark, tmp_path)
    for key in range(1, 5):
        table.replace(values((key, 0, 0)))
    assert previous_run_part.exists() and (tmp_path / "notes.txt").exists()
    assert len(list(tmp_path.glob("data-*"))) == 3
    assert len(table.superseded()) == 2


def test_commit_fails_on_concurrent_write_conflict(spark, tmp_path):
    stale_writer = StoredTable(spark, tmp_path)
    base_version = stale_writer.current()
    StoredTable(spark, tmp_path).replace(values((1, 1, 0)))
    with pytest.raises(FileExistsError):
        stale_writer.commit(base_version, [])


@pytest.mark.parametrize("max_parts", [1, 16])
def test_merge_inserts_updates_and_deletes(spark, tmp_path, max_parts):
    table = KeyedTable(spark, tmp_path, ["key"], max_parts=max_parts)
    table.merge(values((1, 1, 0), (2, 2, 0), (3, 3, 0)))
    batch = Batch("own", 0)
    table.merge(
        values((2, 20, 0), (3, None, 0), (4, 4, 0), (5, None, 0)),
        delete=F.col("value").isNull(),
        batch=batch,
    )
    table.merge(values((1, 99, 0)), batch=batch)
    assert_rows(table.read(), [(1, 1, 0), (2, 20, 0), (4, 4, 0)])
    assert_rows(table.read(matching=make_df([(2,), (3,)], "key BIGINT")), [(2, 20, 0)])
    assert len(table.current().parts) == min(2, max_parts)
    with pytest.raises(TypeError):
        StoredTable(spark, tmp_path).read()


def test_small_parts_are_compacted_without_rewriting_large_part(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], max_parts=2)
    table.replace(
        spark.range(20_000).selectExpr("id AS key", "xxhash64(id) AS value", "0L AS at")
    )
    (large_part,) = table.current().parts
    table.merge(values((1, None, 0)), delete=True)
    table.merge(values((2, 20, 0)))
    assert len(table.current().parts) == 2 and table.current().parts[0] == large_part
    assert_rows(table.read().filter("key IN (1, 2)"), [(2, 20, 0)])


def test_rows_scanned_by_small_lookup_do_not_grow_with_table_size(spark, tmp_path):
    keys, rows_read = range(0, 30_000, 3000), []
    for size in (30_000, 300_000):
        table = KeyedTable(spark, tmp_path / str(size), ["key"])
        table.replace(
            spark.range(size, numPartitions=1).selectExpr(
                f"id * 7919 % {size} AS key", "1L AS value"
            )
        )
        with counting_rows(spark) as row_counts:
            assert_rows(
                table.read(matching=make_df(zip(keys), "key BIGINT")).collect(),
                [(key, 1) for key in keys],
            )
        rows_read.append(row_counts["read"])
    assert 0 < rows_read[1] <= rows_read[0] < 6000


def test_tombstone_takes_precedence_over_older_changes_after_compaction(
    spark, tmp_path
):
    table = KeyedTable(spark, tmp_path, ["key"], precedence=["at"])
    table.merge(values((1, None, 5), (2, None, 5)), delete=F.col("value").isNull())
    table.compact()
    table.merge(values((1, 1, 4), (2, 2, 6)))
    assert_rows(open_table(spark, tmp_path).read(), [(2, 2, 6)])


def test_bundle_is_published_atomically(spark, tmp_path):
    bundle = StoredBundle(spark, tmp_path)
    with pytest.raises(PySparkException, match="stopped"):
        bundle.replace({"first": values((1, 1, 0)), "second": make_failing_df(spark)})
    with pytest.raises(NotPublishedError):
        bundle.read()
    bundle.replace({"first": values((2, 2, 0))}, k=3)
    tables, metadata = StoredBundle(spark, tmp_path).read()
    assert_rows(tables["first"], [(2, 2, 0)])
    assert metadata == {"k": 3}
