"""Bucketed Parquet tables, which Spark can join on the bucket keys without shuffling them.

Spark only reads bucketing metadata from its catalog, so a folder is registered as an external table just long enough
to write or open it. No persistent metastore is needed, and dropping the table leaves the files intact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastebridge.sources.lookup import SMALL_PAGES
from tastebridge.sources.scratch import register_materialized, transient_folder

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], n_buckets: int
) -> None:
    """Write ``df`` to a new folder with one sorted file per bucket. ``path`` must be absolute."""
    _write_bucketed_files(df.repartition(n_buckets, *keys), path, keys, n_buckets)


def materialize_bucketed(
    df: DataFrame, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Materialize ``df`` as bucketed Parquet without a shuffle and return a scan of the result.

    Each task writes one file per bucket it has rows for, so each input partition should contain few keys.
    """
    with transient_folder(df.sparkSession) as folder:
        _write_bucketed_files(df, folder.path, keys, n_buckets)
    return register_materialized(
        folder, read_bucketed(df.sparkSession, df.schema, folder.path, keys, n_buckets)
    )


def read_bucketed(
    spark: SparkSession,
    schema: StructType,
    path: str,
    keys: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Read a folder written by :func:`write_bucketed` with the same ``keys`` and ``n_buckets``."""
    bucket_cols = ", ".join(keys)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


def bucket_join(
    df: DataFrame, bucketed_df: DataFrame, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Inner join to a bucketed table, shuffling only ``df``, which should have no heavily skewed keys.

    Without the explicit repartition, Spark would shuffle the bucketed table if ``df`` already had more partitions.
    """
    return df.repartition(n_buckets, *keys).join(bucketed_df, list(keys))


def _write_bucketed_files(
    df: DataFrame, path: str, keys: Sequence[str], n_buckets: int
) -> None:
    with _temporary_table(df.sparkSession) as name:
        df.write.bucketBy(n_buckets, *keys).sortBy(*keys).saveAsTable(
            name, format="parquet", path=path, **SMALL_PAGES
        )


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"tastebridge_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
