"""Unions of DataFrames with the same schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labeled_union(
    label_column: str, dfs: Mapping[str | int | bool, DataFrame]
) -> DataFrame:
    """Union all DataFrames, prepending a ``label_column`` that holds the key of each row's source DataFrame."""
    return reduce(
        DataFrame.union,
        (df.select(F.lit(key).alias(label_column), "*") for key, df in dfs.items()),
    )
