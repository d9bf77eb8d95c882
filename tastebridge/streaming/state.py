"""Convert a stream of rating events into a change stream of old and new ratings.

The latest event for each cell (user-item pair) is kept in Spark's state store. A micro-batch reads and writes only the
state keys of its own events. Totals over the current ratings can then be ordinary streaming aggregations of the changes.

Each state key costs a few round trips between Python and the store. Individually tracked cells are therefore hashed
into buckets with one key each. This bounds the round trips of a large batch, but an event rewrites its whole bucket.
Spark also passes rows to a processor one at a time, so these events are serialized into Arrow batches, one per row.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, StructType

from tastebridge.operators.events import is_withdrawal
from tastebridge.operators.ratings import CELL_KEYS, has_ids
from tastebridge.session import tile_rows

# Keys are sharded to limit Spark's per-group overhead. Existing checkpoints depend on the shard and bucket counts.
_NUM_SHARDS = 1024
_NUM_BUCKETS = 32 * _NUM_SHARDS
_EVENTS_PER_CHUNK = 100_000

# Pickle by value: Spark initializes processors in a helper process that cannot see files shipped with the application.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rating_changes(events: DataFrame) -> DataFrame:
    """Emit ``user_id, item_id, old, new`` whenever a cell's current rating changes. Null means no rating."""
    events = _select_candidate_events(events).withColumn(
        "bucket", F.pmod(F.xxhash64(*CELL_KEYS), _NUM_BUCKETS)
    )
    # Null timestamps and event IDs get the lowest precedence.
    events = events.withColumns(
        {name: F.coalesce(name, F.lit(-(2**63))) for name in ("instant", "event_id")}
    )
    output_schema = StructType(
        [
            *events.select(*CELL_KEYS).schema.toNullable(),
            *StructType.fromDDL("old double, new double"),
        ]
    )
    schema = to_arrow_schema(events.schema.toNullable())
    serialized = events.mapInArrow(
        lambda batches: _serialize_by_shard(batches, schema),
        "shard long, events binary",
    )
    return serialized.groupBy("shard").transformWithStateInPandas(
        _BucketedLatestEventsProcessor(schema), output_schema, "append", "none"
    )


def profile_changes(events: DataFrame) -> DataFrame:
    """Pair each changed rating (``one``) with each current or just-deleted rating (``other``) by the same user.

    Both columns are structs of ``item_id, old, new, differs``, and self-pairs are included. A user's state is their
    rating profile and grows linearly with it. Pairs are emitted as tiles, which are repartitioned before exploding.
    """
    tiles = _track_changes(events, ["user_id"]).repartition("user_id", "tile")
    return tiles.select(F.explode("changed").alias("one"), "rated").select(
        "one", F.explode("rated").alias("other")
    )


def _track_changes(events: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit ``user_id, tile, changed, rated``, pairing pages of changed and of all rated cells per ``key_cols``."""
    events = _preaggregate_latest_events(events)
    user_field, *event_fields = events.schema.toNullable()
    cell_schema = StructType(
        [
            event_fields[0],
            *StructType.fromDDL("old double, new double, differs boolean"),
        ]
    )
    output_schema = (
        StructType([user_field])
        .add("tile", "long")
        .add("changed", ArrayType(cell_schema))
        .add("rated", ArrayType(cell_schema))
    )
    value_schema = StructType().add("events", ArrayType(StructType(event_fields)))
    processor = _LatestEventsProcessor(
        events.select(*key_cols).schema, value_schema, tile_rows(events.sparkSession)
    )
    sharded = events.withColumn("shard", F.pmod(F.xxhash64(*key_cols), _NUM_SHARDS))
    return sharded.groupBy("shard").transformWithState(
        processor, output_schema, "append", "none"
    )


def _select_candidate_events(events: DataFrame) -> DataFrame:
    """Select ``user_id, item_id, instant, event_id, rating`` of events with both keys. A null rating is a delete."""
    rating = F.when(~is_withdrawal(), F.col("rating").cast("double")).alias("rating")
    return events.filter(has_ids()).select(
        *CELL_KEYS, F.unix_micros("event_time").alias("instant"), "event_id", rating
    )


def _preaggregate_latest_events(events: DataFrame) -> DataFrame:
    events = _select_candidate_events(events)
    return events.mapInArrow(_latest, events.schema)


def _latest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep each cell's latest event per Arrow batch before the shuffle, so that a hot key does not overload a task."""
    for batch in batches:
        batch = batch.sort_by([("instant", "ascending"), ("event_id", "ascending")])
        indexed = pa.table(batch).append_column(
            "place", pa.array(np.arange(len(batch)))
        )
        yield batch.take(
            indexed.group_by(CELL_KEYS, use_threads=False)
            .aggregate([("place", "max")])["place_max"]
            .to_numpy()
        )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += len(batch)
        if num_rows >= _EVENTS_PER_CHUNK:
            yield chunk
            chunk, num_rows = [], 0
    if num_rows:
        yield chunk


def _serialize_by_shard(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield ``shard, events`` rows with each chunk's latest events serialized as one Arrow batch per shard."""
    for chunk in _chunk_batches(_latest(batches)):
        events = (
            pa.Table.from_batches(chunk).cast(schema).combine_chunks().to_batches()[0]
        )
        shard_ids = events["bucket"].to_numpy() % _NUM_SHARDS
        order = np.argsort(shard_ids, kind="stable")
        shards, starts, sizes = np.unique(
            shard_ids[order], return_index=True, return_counts=True
        )
        events = events.take(order)
        payloads = [
            events.slice(start, size).serialize().to_pybytes()
            for start, size in zip(starts, sizes)
        ]
        yield pa.record_batch({"shard": shards, "events": payloads})


class _BucketedLatestEventsProcessor(StatefulProcessor):
    """Stores the latest event for each cell, including tombstones, as one Arrow batch per bucket."""

    def __init__(self, schema: pa.Schema):
        self._schema = schema

    def init(self, handle: StatefulProcessorHandle) -> None:
        key_schema = StructType().add("bucket", "long")
        value_schema = StructType().add("events", "binary")
        self._known = handle.getMapState("deciding_events", key_schema, value_schema)

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object
    ) -> Iterator[pd.DataFrame]:
        buffers = (pa.py_buffer(payload) for pdf in rows for payload in pdf["events"])
        for chunk in _chunk_batches(
            pa.ipc.read_record_batch(buffer, self._schema) for buffer in buffers
        ):
            yield self._apply(chunk)

    def _apply(self, incoming: list[pa.RecordBatch]) -> pd.DataFrame:
        keys = [
            (bucket,)
            for bucket in pa.Table.from_batches(incoming)["bucket"].unique().to_pylist()
        ]
        payloads = (
            self._known.getValue(key)[0] for key in keys if self._known.containsKey(key)
        )
        stored = [
            pa.ipc.read_record_batch(pa.py_buffer(payload), self._schema)
            for payload in payloads
        ]
        events = (
            pa.Table.from_batches([*incoming, *stored]).combine_chunks().to_batches()[0]
        )
        events = events.append_column(
            "is_stored", pa.array(np.arange(len(events)) >= sum(map(len, incoming)))
        )
        events = events.sort_by(
            [
                (name, "ascending")
                for name in ("bucket", *CELL_KEYS, "instant", "event_id", "is_stored")
            ]
        )
        buckets, users, items, ratings, is_stored = (
            events[name].to_numpy(zero_copy_only=False)
            for name in ("bucket", *CELL_KEYS, "rating", "is_stored")
        )
        latest_idx = np.flatnonzero(
            np.append((users[1:] != users[:-1]) | (items[1:] != items[:-1]), True)
        )
        latest_events = events.select(self._schema.names).take(latest_idx)
        buckets = buckets[latest_idx]
        for bucket in np.unique(buckets[~is_stored[latest_idx]]).tolist():
            start, end = np.searchsorted(buckets, [bucket, bucket + 1])
            self._known.updateValue(
                (bucket,), (latest_events[start:end].serialize().to_pybytes(),)
            )

        old = np.full(len(latest_idx), np.nan)
        new = ratings[latest_idx]
        old[np.searchsorted(latest_idx, np.flatnonzero(is_stored))] = ratings[is_stored]
        is_changed = (old != new) & ~(np.isnan(old) & np.isnan(new))
        columns = {
            "user_id": users[latest_idx],
            "item_id": items[latest_idx],
            "old": old,
            "new": new,
        }
        return pd.DataFrame(
            {name: column[is_changed] for name, column in columns.items()}
        )


class _LatestEventsProcessor(StatefulProcessor):
    """Stores the latest ``(item_id, instant, event_id, rating)`` for each cell of a state key, including tombstones."""

    def __init__(self, key: StructType, value: StructType, page_rows: int):
        self._key = key
        self._value = value
        self._page_rows = page_rows

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._known = handle.getMapState("deciding_events", self._key, self._value)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: object
    ) -> Iterator[Row]:
        while chunk := list(islice(rows, _EVENTS_PER_CHUNK)):
            events_by_key = defaultdict(list)
            for row in chunk:
                events_by_key[row[: len(self._key)]].append(
                    (row.item_id, row.instant, row.event_id, row.rating)
                )
            for state_key, events in events_by_key.items():
                yield from self._apply(state_key, events)

    def _apply(self, state_key: tuple, events: list[tuple]) -> Iterator[Row]:
        # Check for the key first, because Spark logs a warning when reading a missing one.
        (stored,) = (
            self._known.getValue(state_key)
            if self._known.containsKey(state_key)
            else ([],)
        )
        before = {event[0]: tuple(event) for event in stored}
        after = dict(before)
        for event in events:
            if event[:3] > after.get(event[0], ())[:3]:
                after[event[0]] = event
        if after == before:
            return
        self._known.updateValue(state_key, (list(after.values()),))
        ratings = (
            (item, before[item][3] if item in before else None, event[3])
            for item, event in after.items()
        )
        rated = [
            (item, old, new, old != new)
            for item, old, new in ratings
            if (old, new) != (None, None)
        ]
        changed = [cell for cell in rated if cell[3]]
        for tile, (changed_page, rated_page) in enumerate(
            product(self._pages(changed), self._pages(rated))
        ):
            yield Row(
                user_id=state_key[0], tile=tile, changed=changed_page, rated=rated_page
            )

    def _pages(self, cells: list[tuple]) -> list[list[tuple]]:
        return [
            cells[start : start + self._page_rows]
            for start in range(0, len(cells), self._page_rows)
        ]
