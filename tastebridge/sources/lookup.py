"""Point lookups on large tables without a full scan.

Parquet stores min/max statistics for every page. If a table is sorted by key and written with small pages, a filter
on literal keys reads about one page per key per file, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.operators.joins import split_join

SMALL_PAGES = {"parquet.page.row.count.limit": "512"}

# Above this many keys, planning the filter takes longer than it saves on all but the largest tables.
_MAX_LITERAL_KEYS = 256


def key_filter(keys_df: DataFrame) -> Column:
    """Build a pushdown predicate from the first column of ``keys_df``; match all rows if there are too many keys."""
    key_col = keys_df.columns[0]
    values = [
        row[0]
        for row in keys_df.select(key_col)
        .dropna()
        .distinct()
        .take(_MAX_LITERAL_KEYS + 1)
    ]
    return (
        F.lit(True) if len(values) > _MAX_LITERAL_KEYS else _equals_any(key_col, values)
    )


def lookup_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows matching the distinct keys in ``keys_df``. ``df`` should be sorted by the first key column."""
    return split_join(
        df.filter(key_filter(keys_df)), keys_df, keys_df.columns, "left_semi"
    )


def _equals_any(column: str, values: Sequence) -> Column:
    """Build a balanced OR tree of equality predicates, since Parquet prunes an IN list only by its min and max."""
    if len(values) <= 1:
        return F.col(column) == values[0] if values else F.lit(False)
    middle = len(values) // 2
    return _equals_any(column, values[:middle]) | _equals_any(column, values[middle:])
