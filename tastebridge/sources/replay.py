"""Replay archived tables, unchanged, as file or streaming sources for backfills and reruns."""

from __future__ import annotations

import math
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebridge.sources.dataset import read_table, read_table_stream
from tastebridge.sources.rating_files import write_line_folders
from tastebridge.sources.scratch import create_scratch_folder

DEFAULT_BATCHES = 3


def restore_line_files(lines: DataFrame, *folders: str) -> list[str]:
    """Write archived ``(folder, line)`` rows back to text files and return the path of each of ``folders``."""
    return list(
        write_line_folders(
            lines, create_scratch_folder(lines.sparkSession, "lines").path, folders
        ).values()
    )


def replay_table(
    df: DataFrame, order_by: Sequence[str], batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay ``df`` as a Parquet file stream in about ``batches`` micro-batches, ordered by ``order_by``."""
    return _replay(df, order_by, batches, "parquet", df.columns)


def replay_events(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay a dataset's event log as a stream in about ``batches`` micro-batches.

    A multi-file log with at least one file per batch is read in place, oldest file first. Otherwise the log is
    copied in arrival order.
    """
    events = read_table(spark, data_dir, "rating_events")
    n_files = len(events.inputFiles())
    if n_files < max(batches, 2):
        return replay_table(events, ["received_at"], batches)
    return read_table_stream(
        spark,
        f"{data_dir}/rating_events.parquet",
        "rating_events",
        math.ceil(n_files / batches),
    )


def replay_lines(
    lines: DataFrame, order_by: Sequence[str], batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay the ``line`` column as a text file stream in about ``batches`` micro-batches, ordered by ``order_by``."""
    return _replay(lines, order_by, batches, "text", ["line"])


def _replay(
    df: DataFrame,
    order_by: Sequence[str],
    batches: int,
    file_format: str,
    cols: Sequence[str],
) -> DataFrame:
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "replay")
    n_files = max(batches * spark.sparkContext.defaultParallelism, len(df.inputFiles()))
    partitioned_df = df.repartitionByRange(n_files, *order_by).select(*cols)
    partitioned_df.write.format(file_format).save(folder.path)
    file_names = folder.names()
    # The file source reads the oldest files first and tasks finish out of order, so set mtimes in partition order.
    base_mtime = int(time.time()) - len(file_names)
    for offset, file_name in enumerate(file_names):
        folder.set_modified(file_name, (base_mtime + offset) * 1000)
    reader = spark.readStream.format(file_format).schema(partitioned_df.schema)
    return reader.option(
        "maxFilesPerTrigger", max(1, math.ceil(len(file_names) / batches))
    ).load(folder.path)


def split_by_arrival(
    events: DataFrame, batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split an event log into at most ``batches`` DataFrames of similar size, in ``received_at`` order."""
    received_at = F.col("received_at")
    probs = [index / batches for index in range(1, batches)]
    quantiles = events.select(
        F.unix_seconds(received_at).alias("second")
    ).approxQuantile("second", probs, 0.01)
    splits = []
    for epoch_seconds in sorted(set(quantiles)):
        cutoff = F.timestamp_seconds(F.lit(int(epoch_seconds)))
        splits.append(events.filter(received_at < cutoff))
        events = events.filter(received_at >= cutoff)
    return [*splits, events]
