"""Helpers for reading input tables that queries use together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastebridge.sources.dataset import read_table
from tastebridge.sources.replay import restore_line_files


def read_holdout_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the training and held-out ratings."""
    return read_table(spark, data_dir, "train_ratings"), read_table(
        spark, data_dir, "test_ratings"
    )


def read_domains(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the source-domain and target-domain ratings."""
    return read_table(spark, data_dir, "source_ratings"), read_table(
        spark, data_dir, "target_ratings"
    )


def get_line_file_paths(spark: SparkSession, data_dir: str, *folders: str) -> list[str]:
    """Restore the archived lines for each of ``folders`` to text files and return their paths."""
    return restore_line_files(read_table(spark, data_dir, "rating_lines"), *folders)
