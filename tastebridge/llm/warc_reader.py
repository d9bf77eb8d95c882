"""Read WARC files of any size in parallel byte ranges by verifying the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from an archive embedded in a payload. Each range therefore
only lists candidate records, each pointing to its successor's offset. Real records are those reachable from offset 0.
Pointer jumping finds them at two levels: within a range it computes each candidate's exit offset, and across ranges it
follows those exits in a logarithmic number of joins. Only offsets are shuffled, never payloads.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastebridge.llm.warc_records import WarcArchive, locate
from tastebridge.sources.filesystem import Folder
from tastebridge.sources.scratch import materialize

RECORD_SCHEMA = (
    "path string, offset long, record_type string, url string, "
    "fields map<string, string>, http map<string, string>, payload binary"
)

_CANDIDATE_SCHEMA = "path string, length long, start long, offsets array<long>, successors array<long>, exits array<long>"
_BYTES_PER_TASK = 1 << 27


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = 1 << 22, strict: bool = True
) -> DataFrame:
    """Read all WARC files under a directory, uncompressed or gzipped per record, as ``RECORD_SCHEMA`` rows.

    ``fields`` holds the WARC headers and ``http`` the HTTP headers, both with lowercase keys; ``payload`` is the body.
    A file whose record chain breaks before EOF raises ValueError; if ``strict`` is false, the records before the
    corruption are returned instead. Empty files and directories produce no records. Tasks open files through PyArrow.
    """
    if not Folder(spark, path).names():
        return spark.createDataFrame([], RECORD_SCHEMA)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    files = materialize(listing.select("path", "length").filter(F.col("length") > 0))
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        math.ceil(total_bytes / _BYTES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    ranges = files.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))),
    )
    candidates = materialize(
        _find_candidates(ranges.repartition(num_partitions), range_bytes)
    )

    boundaries = _find_range_boundaries(files, candidates)
    if strict:
        _validate_files_complete(files, boundaries)
    range_start = F.col("offset") - F.col("offset") % range_bytes
    entry_offsets = boundaries.select(
        "path", range_start.alias("start"), F.col("offset").alias("entry")
    )
    return _read_records(
        candidates.drop("exits")
        .join(entry_offsets, ["path", "start"])
        .repartition(num_partitions)
    )


def build_jump_tables(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the index each candidate reaches after 1, 2, 4, ... hops. A chain's last candidate points to itself."""
    next_indices = np.searchsorted(offsets, successors)
    table = np.where(
        offsets.take(next_indices, mode="clip") == successors,
        next_indices,
        np.arange(len(offsets)),
    )
    yield table
    while not np.array_equal(doubled := table[table], table):
        yield (table := doubled)


def _find_candidates(ranges: DataFrame, range_bytes: int) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_CANDIDATE_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, archive in _open_archives(batches):
            if candidates := list(
                archive.candidates(split["start"], split["start"] + range_bytes)
            ):
                offsets, successors = np.array(candidates).T
                *_, tail_indices = build_jump_tables(offsets, successors)
                chains = {
                    "offsets": offsets,
                    "successors": successors,
                    "exits": successors[tail_indices],
                }
                yield pa.RecordBatch.from_pylist([split | chains], schema)

    return ranges.mapInArrow(scan_partition, _CANDIDATE_SCHEMA)


def _find_range_boundaries(files: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``path, offset`` rows for where each file's record chain enters each range, and where it ends.

    Each iteration doubles both the length of the resolved prefix of each chain and the jump distance.
    """
    keys = ["path", "offset"]
    reached = files.select("path", F.lit(0).cast("long").alias("offset"))
    edges = candidates.select("path", F.inline(F.arrays_zip("offsets", "exits"))).toDF(
        *keys, "target"
    )
    entry_offsets = (
        candidates.select("path", F.explode(F.array_distinct("exits")))
        .toDF(*keys)
        .union(reached)
    )
    jumps = materialize(edges.join(materialize(entry_offsets), keys, "left_semi"))
    while not jumps.isEmpty():
        reached = materialize(
            reached.union(
                jumps.join(reached, keys, "left_semi").select("path", "target")
            )
        )
        next_jumps = jumps.toDF("path", "target", "beyond")
        jumps = materialize(
            jumps.join(next_jumps, ["path", "target"]).select(
                *keys, F.col("beyond").alias("target")
            )
        )
    return reached


def _validate_files_complete(files: DataFrame, boundaries: DataFrame) -> None:
    end_offsets = boundaries.groupBy("path").agg(F.max("offset").alias("end"))
    if (
        corrupt_file := files.join(end_offsets, "path")
        .filter(F.col("end") != F.col("length"))
        .orderBy("path")
        .first()
    ):
        raise ValueError(
            f"{corrupt_file.path} has no valid record at byte {corrupt_file.end} of {corrupt_file.length}"
        )


def _read_records(ranges: DataFrame) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, archive in _open_archives(batches):
            offsets = np.array(split["offsets"])
            successors = np.array(split["successors"])
            reachable = offsets == split["entry"]
            for table in build_jump_tables(offsets, successors):
                reachable[table[reachable]] = True
            rows = []
            for offset, successor in zip(
                offsets[reachable].tolist(), successors[reachable].tolist()
            ):
                record = archive.record(offset, successor)
                type_and_url = (
                    record.fields.get(name) for name in ("warc-type", "warc-target-uri")
                )
                rows.append(
                    dict(
                        zip(
                            schema.names,
                            (
                                split["path"],
                                offset,
                                *type_and_url,
                                record.fields,
                                *record.content(),
                            ),
                        )
                    )
                )
            yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.mapInArrow(read_partition, RECORD_SCHEMA)


def _open_archives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, WarcArchive]]:
    for batch in batches:
        for row in batch.to_struct_array():
            filesystem, file_path = locate(row["path"].as_py())
            with filesystem.open_input_file(file_path) as file:
                yield row.as_py(), WarcArchive(file)
