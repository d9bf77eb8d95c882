"""Intermediate results, materialized as Parquet in the shared folder set by ``spark.checkpoint.dir``.

Materialized results survive executor loss. Unlike ``DataFrame.checkpoint``, they also have accurate size
statistics and support column pruning, so downstream joins are not planned with inflated estimates.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastebridge.session import is_local
from tastebridge.sources.filesystem import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "open_scope", default=None
)
# Maps each DataFrame that is a plain file scan to its scratch folder, if it has one.
_materialized_folders: WeakKeyDictionary[DataFrame, OwnedFolder | None] = (
    WeakKeyDictionary()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. If unset, create a temporary one in local mode and raise otherwise."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastebridge-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a new folder in shared storage that is deleted when the enclosing :func:`scratch_scope` exits."""
    folder = OwnedFolder(
        spark,
        f"{get_checkpoint_dir(spark)}/tastebridge-{spark.sparkContext.applicationId}",
        prefix,
    )
    scope = _active_scope.get()
    if scope is not None:
        scope.append(folder)
    return folder


@contextmanager
def transient_folder(spark: SparkSession) -> Iterator[OwnedFolder]:
    """Yield a folder from :func:`create_scratch_folder`. With no active scope, it is deleted on application exit."""
    folder = create_scratch_folder(spark, "rows")
    yield folder
    if _active_scope.get() is None:
        folder.remove_at_exit()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. Write or collect results before it exits."""
    folders: list[OwnedFolder] = []
    token = _active_scope.set(folders)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for folder in folders:
            folder.remove()


def read_materialized(
    spark: SparkSession, schema: StructType, *paths: str
) -> DataFrame:
    """Read Parquet folders with a known schema. Calling :func:`materialize` on the result is a no-op."""
    rows = (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema).limit(0)
    )
    if rows.columns != schema.names:
        rows = rows.select(schema.names)
    _materialized_folders[rows] = None
    return rows


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **write_options: str
) -> DataFrame:
    """Write ``rows`` to Parquet once and read it back using ``spark``, which defaults to the DataFrame's session.

    The files are deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is none.
    """
    if rows in _materialized_folders:
        return rows
    spark = spark or rows.sparkSession
    with transient_folder(spark) as folder:
        rows.write.options(**write_options).parquet(folder.path)
    return register_materialized(
        folder, read_materialized(spark, rows.schema, folder.path)
    )


def register_materialized(folder: OwnedFolder, scan_df: DataFrame) -> DataFrame:
    """Register the :func:`transient_folder` backing ``scan_df`` so that :func:`release` can delete it."""
    _materialized_folders[scan_df] = folder
    return scan_df


def release(rows: DataFrame) -> None:
    """Delete the files backing a :func:`materialize` result. The DataFrame must no longer be in use."""
    folder = _materialized_folders.pop(rows, None)
    if folder is not None:
        folder.remove()
