"""Load ratings from text files into tables, and export ratings as text files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebridge.operators.cores import dense_core
from tastebridge.operators.events import current_ratings, hold_out_latest
from tastebridge.operators.unions import labeled_union
from tastebridge.sources.rating_files import (
    TAB_SEPARATED,
    LineFolders,
    LineLayout,
    is_valid,
    load_each,
    parse_lines,
    rating_line,
)
from tastebridge.sources.tables import StoredTable


def read_folders(
    spark: SparkSession,
    inputs: Mapping[str, str],
    layout: LineLayout = TAB_SEPARATED,
    strict: bool = False,
) -> DataFrame:
    """Read the valid lines of each named input as ``folder, user_id, item_id, rating``."""
    load_results = load_each(spark, inputs.values(), layout, strict)
    return labeled_union(
        "folder", {name: result.ratings for name, result in zip(inputs, load_results)}
    )


def load_into_table(
    spark: SparkSession,
    inputs: Mapping[str, str],
    table_path: str,
    layout: LineLayout = TAB_SEPARATED,
    strict: bool = False,
) -> DataFrame:
    """Overwrite a table, partitioned by ``folder``, with the result of :func:`read_folders`; return its rows."""
    return StoredTable(spark, table_path).replace(
        read_folders(spark, inputs, layout, strict), partition_by=["folder"]
    )


def quarantine_bad_lines(
    lines: DataFrame, quarantine_path: str, layout: LineLayout = TAB_SEPARATED
) -> DataFrame:
    """Overwrite the quarantine table with the invalid rows of ``lines`` and their ``reason``, and return them.

    ``lines`` must have the columns ``folder`` (the input name) and ``line``. Prints valid and rejected counts per input.
    """
    rejects = (
        parse_lines(lines, layout).filter(~is_valid()).select(*lines.columns, "reason")
    )
    rejects = StoredTable(lines.sparkSession, quarantine_path).replace(rejects)
    labeled = labeled_union(
        "is_reject", {False: lines.select("folder"), True: rejects.select("folder")}
    )
    counts = labeled.groupBy("folder").agg(
        F.count_if(~F.col("is_reject")), F.count_if("is_reject")
    )
    for folder, total_count, rejected_count in sorted(counts.collect()):
        print(
            f"{folder}: {total_count - rejected_count} valid lines, {rejected_count} rejected"
        )
    return rejects


def write_time_split(
    events: DataFrame, output_path: str, holdout_divisor: int = 5
) -> dict[str, str]:
    """Write the log's current ratings as train and test TSV files, holding out each user's latest; return both paths.

    ``<output_path>/train`` and ``<output_path>/test`` are published together, overwriting any previous run.
    """
    lines = hold_out_latest(events, holdout_divisor).select(
        "folder", rating_line().alias("line")
    )
    return LineFolders(events.sparkSession, output_path).replace(
        lines, ["train", "test"]
    )


def write_rating_file(ratings: DataFrame, output_path: str, name: str) -> str:
    """Publish ratings as TSV under ``<output_path>/<name>``, overwriting any previous output."""
    lines = ratings.select(F.lit(name).alias("folder"), rating_line().alias("line"))
    return LineFolders(ratings.sparkSession, output_path).replace(lines, [name])[name]


def write_dense_core(
    events: DataFrame, output_path: str, min_per_user: int = 5, min_per_item: int = 5
) -> str:
    """Write the k-core of the log's current ratings as the training file ``<output_path>/train``."""
    return write_rating_file(
        dense_core(current_ratings(events), min_per_user, min_per_item),
        output_path,
        "train",
    )
