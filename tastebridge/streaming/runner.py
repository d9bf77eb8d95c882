"""Shared streaming utilities for running micro-batches and updating stored totals."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastebridge.session import is_local
from tastebridge.sources.filesystem import Folder
from tastebridge.sources.scratch import materialize, scratch_scope
from tastebridge.sources.tables import Batch, KeyedTable, StoredTable

BatchHandler = Callable[[DataFrame, Batch], None]

_QUERY_START_LOCK = Lock()

# State is never evicted, so store it on disk instead of the executor heap. Session settings take precedence.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and its output table."""

    query: StreamingQuery
    table: StoredTable | KeyedTable

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the table's contents."""
        self.query.awaitTermination()
        return self.table.read()


def start_foreach_batch(
    stream: DataFrame, folder: str, handler: BatchHandler, interval: str | None
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch's new or updated rows and its batch identifier.

    Failed batches are replayed, so ``handler`` must pass the identifier to the tables it writes for idempotency.
    The tables reject the batch if the checkpoint was lost or replaced since their last write.
    """
    checkpoint = Folder(stream.sparkSession, f"{folder}/checkpoint")

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(
                batch_df,
                Batch(json.loads(checkpoint.read_text("metadata"))["id"], batch_id),
            )

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint.path
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(on_batch).start()


def start_stateful_foreach_batch(
    stream: DataFrame, folder: str, handler: BatchHandler, interval: str | None
) -> StreamingQuery:
    """Run :func:`start_foreach_batch` on a stream that deduplicates or aggregates.

    Each batch is materialized before it reaches ``handler``. State is therefore updated exactly once, however often
    the rows are read, and queries on them run in the caller's session, where adaptive query execution is not disabled.
    """
    spark = stream.sparkSession
    settings = {
        name: spark.conf.get(name, value)
        for name, value in _ROCKSDB_STATE_SETTINGS.items()
    }
    # Spark rejects chained stateful operators because they may drop late rows, but that only happens with a watermark.
    settings["spark.sql.streaming.statefulOperator.checkCorrectness.enabled"] = "false"
    if is_local(spark):
        # Each partition opens its own state store, and a single machine gains nothing from more stores than cores.
        settings["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    with _temporary_settings(spark, settings):
        return start_foreach_batch(
            stream,
            folder,
            lambda df, batch: handler(materialize(df, spark), batch),
            interval,
        )


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings so that a query copies them when it starts."""
    with _QUERY_START_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def add_stored_totals(table: KeyedTable, increments: DataFrame) -> DataFrame:
    """Return ``increments`` (one row per key) summed with the table's stored values for the same keys and columns."""
    stored = table.read(matching=increments.select(table.key)).select(
        increments.columns
    )
    sums = [
        F.sum(name).alias(name) for name in increments.columns if name not in table.key
    ]
    return increments.union(stored).groupBy(table.key).agg(*sums)


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``event_id`` and ``columns``, deduplicated by ``event_id``. The state holds one key per event."""
    return events.select("event_id", *columns).dropDuplicates(["event_id"])
