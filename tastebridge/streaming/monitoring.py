"""Streaming evaluation of trained models against incoming ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastebridge.functions.dates import utc_day
from tastebridge.models.neighborhood import NeighborhoodModel
from tastebridge.operators.evaluation import absolute_error
from tastebridge.operators.joins import split_join
from tastebridge.operators.ratings import CELL_KEYS, mean_ratings, usable
from tastebridge.operators.scoring import as_cases
from tastebridge.sources.scratch import materialize
from tastebridge.sources.tables import Batch, KeyedTable, StoredTable
from tastebridge.streaming.runner import (
    StreamJob,
    add_stored_totals,
    deduplicate_events,
    start_stateful_foreach_batch,
)

_PREDICTIONS = "event_id BIGINT, user_id BIGINT, item_id BIGINT, prediction DOUBLE, actual DOUBLE, fallback BOOLEAN"
_DAILY_ERRORS = (
    "event_day DATE, cases BIGINT, user_cases BIGINT, item_cases BIGINT, user_error DOUBLE, item_error DOUBLE, "
    "user_mae DOUBLE, item_mae DOUBLE"
)


def log_predictions(
    events: DataFrame,
    model: NeighborhoodModel,
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Score deduplicated rating events with a fixed model and append the predicted and actual ratings to a table.

    Load the model with ``NeighborhoodModel.load`` so that each micro-batch reads from its stored buckets. An unsaved
    model would recompute its graph for every batch.
    """
    schema = StructType.fromDDL(_PREDICTIONS)
    table = StoredTable(events.sparkSession, f"{folder}/predictions", schema)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.append(model.predict(batch_df).select(schema.names), batch=batch)

    ratings = deduplicate_events(usable(events), *CELL_KEYS, "rating")
    return StreamJob(
        start_stateful_foreach_batch(ratings, folder, process_batch, interval), table
    )


def report_daily_errors(
    events: DataFrame, training: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain coverage counts and error metrics for the user-mean and item-mean baselines per UTC ``event_day``.

    Late events update the day on which they occurred.
    """
    schema = StructType.fromDDL(_DAILY_ERRORS)
    report = KeyedTable(
        events.sparkSession, f"{folder}/daily_errors", ["event_day"], schema=schema
    )
    means = {
        axis: materialize(
            mean_ratings(training, f"{axis}_id").select(
                f"{axis}_id", F.col("mean").alias(axis)
            )
        )
        for axis in ("user", "item")
    }

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        for axis, means_df in means.items():
            batch_df = split_join(batch_df, means_df, [f"{axis}_id"], "left")
        increments = batch_df.groupBy(
            utc_day(F.col("event_time")).alias("event_day")
        ).agg(
            F.count("*").alias("cases"),
            *(F.count(axis).alias(f"{axis}_cases") for axis in means),
            *(F.sum(absolute_error(axis)).alias(f"{axis}_error") for axis in means),
        )
        mae_columns = {
            f"{axis}_mae": F.try_divide(f"{axis}_error", f"{axis}_cases")
            for axis in means
        }
        report.merge(
            add_stored_totals(report, increments).withColumns(mae_columns), batch=batch
        )

    cases = deduplicate_events(as_cases(events), *CELL_KEYS, "actual", "event_time")
    return StreamJob(
        start_stateful_foreach_batch(cases, folder, process_batch, interval), report
    )
