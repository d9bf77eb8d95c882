"""Distribute lists to the blocks that read them, as one compressed payload per shard and block.

Related lists contain mostly the same ids and are co-located in one shard (the ``depot`` column). A block that
requests several of them transfers those ids roughly once, with no per-list row or array header overhead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebridge.operators.dense import index_in


def fetch_block_payloads(
    requests: DataFrame, entries: DataFrame, key: str, num_shards: int
) -> DataFrame:
    """Return ``block, parcel`` payloads of the ``entries`` that match requests of ``block, depot, <key>``.

    Shards are numbered from 0, and each must fit in a task. Duplicate requests are allowed.
    """
    columns = [key, *(name for name in entries.columns if name not in (key, "depot"))]

    def build_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered_batches := list(batches)):
            return
        table = pa.Table.from_batches(buffered_batches)
        lists = _lists(table.select(columns).filter(table["block"].is_null()))
        block_requests = table.select(["block", "keys"]).drop_null()
        list_indices = index_in(pc.list_flatten(block_requests["keys"]), lists[key])
        end_offsets = np.cumsum(pc.list_value_length(block_requests["keys"]).to_numpy())
        for block, indices in zip(
            block_requests["block"].to_pylist(), np.split(list_indices, end_offsets)
        ):
            if len(matched_indices := np.sort(indices[indices >= 0])):
                yield pa.record_batch(
                    {
                        "block": pa.array([block], pa.int32()),
                        "parcel": [_serialize_lists(lists.take(matched_indices))],
                    }
                )

    grouped_requests = requests.groupBy("block", "depot").agg(
        F.collect_set(key).alias("keys")
    )
    colocated = entries.unionByName(
        grouped_requests, allowMissingColumns=True
    ).repartitionById(num_shards, "depot")
    return colocated.mapInArrow(build_payloads, "block int, parcel binary")


def deserialize_payloads(payloads: pa.Table) -> pa.Table:
    """Deserialize one or more payloads into a table with a key and parallel arrays for each list."""
    streams = (
        pa.CompressedInputStream(pa.BufferReader(payload.as_buffer()), "zstd")
        for payload in payloads["parcel"]
    )
    return pa.concat_tables(
        [pa.ipc.open_stream(stream).read_all() for stream in streams]
    ).combine_chunks()


def _lists(entries: pa.Table) -> pa.RecordBatch:
    """Group by the first column and collect the others into parallel arrays, sorted so equal values are adjacent."""
    sorted_entries = entries.sort_by(
        [(name, "ascending") for name in entries.column_names]
    )
    keys, *values = (column.combine_chunks() for column in sorted_entries.columns)
    start_offsets = np.flatnonzero(
        np.diff(keys.dictionary_encode().indices, prepend=-1)
    )
    arrays = (
        pa.ListArray.from_arrays(np.append(start_offsets, len(keys)), column)
        for column in values
    )
    return pa.record_batch(
        [keys.take(start_offsets), *arrays], names=entries.column_names
    )


def _serialize_lists(lists: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream, pa.ipc.new_stream(
        stream, lists.schema
    ) as writer:
        writer.write(lists)
    return sink.getvalue().to_pybytes()
