"""Streaming ingestion of rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebridge.operators.ratings import CELL_KEYS
from tastebridge.sources.rating_files import (
    TAB_SEPARATED,
    LineLayout,
    is_valid,
    parse_lines,
)
from tastebridge.sources.tables import Batch, KeyedTable, StoredTable
from tastebridge.streaming.runner import StreamJob, start_stateful_foreach_batch


def ingest_lines(
    lines: DataFrame,
    folder: str,
    layout: LineLayout = TAB_SEPARATED,
    interval: str | None = None,
) -> StreamJob:
    """Append valid lines to ``ratings`` and invalid lines to ``quarantine``, and upsert into ``user_means``.

    The job's output table is ``user_means``, with columns ``user_id, n, total, mean``. Running totals are kept in
    the state store, so each micro-batch reads only the state for its own users and never scans the table.
    """
    spark = lines.sparkSession
    parsed = parse_lines(lines, layout).withColumn(
        "line", F.when(~is_valid(), F.col("line"))
    )
    ratings = StoredTable(
        spark, f"{folder}/ratings", parsed.select(*CELL_KEYS, "rating").schema
    )
    quarantine = StoredTable(
        spark, f"{folder}/quarantine", parsed.select("line", "reason").schema
    )
    stats = (
        parsed.filter(is_valid())
        .groupBy("user_id")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    )
    stats = stats.withColumn("mean", F.col("total") / F.col("n"))
    user_means = KeyedTable(
        spark, f"{folder}/user_means", ["user_id"], schema=stats.schema
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_lines = batch_df.filter(F.col("n").isNull())
        updated_stats = batch_df.filter(F.col("n").isNotNull())
        ratings.append(
            new_lines.filter(is_valid()).select(*CELL_KEYS, "rating"), batch=batch
        )
        quarantine.append(
            new_lines.filter(~is_valid()).select("line", "reason"), batch=batch
        )
        user_means.merge(updated_stats.select(stats.columns), batch=batch)

    # Union the lines and aggregates into one query so all three tables share the same micro-batches and checkpoint.
    combined = parsed.unionByName(stats, allowMissingColumns=True)
    return StreamJob(
        start_stateful_foreach_batch(combined, folder, process_batch, interval),
        user_means,
    )
