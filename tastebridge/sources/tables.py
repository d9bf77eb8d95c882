"""Versioned Parquet tables. Each overwrite, append or merge commits a new version."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastebridge.operators.ranking import first_per_key
from tastebridge.session import run_concurrently
from tastebridge.sources.buckets import read_bucketed, write_bucketed
from tastebridge.sources.filesystem import Folder
from tastebridge.sources.lookup import SMALL_PAGES, lookup_by_keys
from tastebridge.sources.rating_files import LineFolders
from tastebridge.sources.scratch import read_materialized
from tastebridge.sources.versions import NotPublishedError, Version, VersionedFolder

MAX_PARTS = 16


class CheckpointMismatchError(RuntimeError):
    """Raised when a streaming checkpoint does not match its table, so continuing would lose or duplicate rows."""


class Batch(NamedTuple):
    """Identifies a micro-batch by its streaming query ID and zero-based batch number."""

    stream: str
    number: int


class _ParquetTable(VersionedFolder):
    """Base table class. Reading before the first write returns no rows if ``schema`` is set, and raises otherwise."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(spark, path)
        self._initial_schema = schema
        self._max_parts = max_parts

    def compact(self, start: int = 0) -> None:
        """Compact the parts from index ``start`` onward into one, without changing the table's contents."""
        version = self.published()
        df = self._scan(Version(version.number, version.parts[start:], version.notes))
        self._write(
            self._folded(df, is_whole=not start),
            version,
            version.notes,
            kept=version.parts[:start],
        )

    def _folded(self, df: DataFrame, is_whole: bool) -> DataFrame:
        return df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _scan(self, version: Version) -> DataFrame:
        if version.number:
            return read_materialized(
                self.spark,
                StructType.fromJson(version.notes["schema"]),
                *self.locations(version),
            )
        if self._initial_schema is None:
            raise NotPublishedError(self.path)
        return read_materialized(self.spark, self._initial_schema)

    def _write(
        self,
        df: DataFrame,
        previous: Version,
        notes: Mapping[str, Any],
        kept: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        part = self.new_part()
        self._writer(df).partitionBy(*partition_by).parquet(part.path)
        self.commit(
            previous, [*kept, part.name], **{**notes, "schema": df.schema.jsonValue()}
        )

    def _add_part(
        self, df: DataFrame, batch: Batch | None, notes: Mapping[str, Any]
    ) -> None:
        current = self.current()
        query_id = current.notes.get("stream")
        batch_id = current.notes.get("batch", -1)
        if batch:
            if query_id not in (None, batch.stream) or batch.number not in (
                batch_id,
                batch_id + 1,
            ):
                raise CheckpointMismatchError(
                    f"{self.path} ends with {Batch(query_id, batch_id)} and cannot take {batch}; "
                    "restore the matching checkpoint, or start again in a new folder"
                )
            if batch.number == batch_id:
                return
            query_id, batch_id = batch
        self._write(
            df,
            current,
            {**notes, "stream": query_id, "batch": batch_id},
            kept=current.parts,
        )
        if len(self.current().parts) > self._max_parts:
            # Skip leading parts that are larger than all newer parts combined, to limit write amplification.
            sizes = [
                Folder(self.spark, part).size_in_bytes()
                for part in self.locations(self.current())
            ]
            self.compact(
                next(
                    (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                    len(sizes) - 2,
                )
            )


class StoredTable(_ParquetTable):
    """A Parquet table that supports full overwrites and appends."""

    def read(self) -> DataFrame:
        version = self.current()
        if "key" in version.notes:
            raise TypeError(f"{self.path} holds a KeyedTable; open it with open_table")
        return self._scan(version)

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return a scan of the new version."""
        self._write(df, self.current(), notes, partition_by=partition_by)
        return self.read()

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df``. If given, ``batch`` must be the next batch; a retry of the last committed one is skipped."""
        self._add_part(df, batch, notes={})


class KeyedTable(_ParquetTable):
    """A merge-on-read Parquet table with one row per key, supporting upserts and deletes.

    A merge writes only the changes, so its cost scales with batch size rather than table size. Reads deduplicate
    by key, keeping the row with the highest ``precedence`` (SQL expressions) and breaking ties by latest merge.
    Small parts are compacted once the table has more than ``max_parts`` parts. Parts are sorted by key, so point
    lookups read only a few pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        schema: StructType | None = None,
        max_parts: int = MAX_PARTS,
    ):
        if schema is not None:
            schema = (
                StructType(list(schema))
                .add("_deleted", "boolean")
                .add("_version", "long")
            )
        super().__init__(spark, path, schema, max_parts)
        self.key = list(key)
        self._precedence = list(precedence)
        self._definition = {"key": self.key, "precedence": self._precedence}

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered by ``matching``, a DataFrame of the leading key columns."""
        version = self.current()
        df = self._scan(version)
        if matching is not None:
            df = lookup_by_keys(df, matching)
        if self._precedence or len(version.parts) > 1:
            df = self._deciding(df)
        return df.filter(~F.col("_deleted")).drop("_deleted", "_version")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        self._write(self._marked(df, False), self.current(), self._definition)

    def merge(
        self,
        changes: DataFrame,
        delete: Column | bool = False,
        batch: Batch | None = None,
    ) -> None:
        """Upsert ``changes``, deleting the keys whose row satisfies ``delete``.

        If the table has no precedence, ``changes`` must have unique keys. If given, ``batch`` must be the next
        batch; a retry of the last committed one is skipped.
        """
        self._add_part(self._marked(changes, delete), batch, self._definition)

    def _marked(self, df: DataFrame, delete: Column | bool) -> DataFrame:
        next_version = F.lit(self.current().number + 1).cast("long")
        return df.withColumns(
            {"_deleted": F.lit(delete).eqNullSafe(True), "_version": next_version}
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.sortWithinPartitions(*self.key).write.options(**SMALL_PAGES)

    def _deciding(self, df: DataFrame) -> DataFrame:
        return first_per_key(
            df,
            self.key,
            [F.expr(expr).desc() for expr in (*self._precedence, "_version")],
        )

    def _folded(self, df: DataFrame, is_whole: bool) -> DataFrame:
        # Keep tombstones while they may mask rows in older parts or take precedence over late-arriving changes.
        deduped_df = self._deciding(df.repartitionByRange(*self.key))
        return (
            deduped_df.filter(~F.col("_deleted"))
            if is_whole and not self._precedence
            else deduped_df
        )


def open_table(
    spark: SparkSession, path: str
) -> StoredTable | KeyedTable | LineFolders:
    """Open the table published at ``path``, inferring its type from the manifest metadata."""
    table = StoredTable(spark, path)
    notes = table.published().notes
    if "folders" in notes:
        return LineFolders(spark, path)
    return (
        KeyedTable(spark, path, notes["key"], notes["precedence"])
        if "key" in notes
        else table
    )


class StoredBundle(VersionedFolder):
    """A group of related tables, such as the components of a model, published atomically as one version."""

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        bucket_keys: Mapping[str, Sequence[str]] | None = None,
        buckets: int = 1,
        **notes: Any,
    ) -> None:
        """Overwrite the bundle. Given ``bucket_keys`` for every table, bucket them and record the bucket spec."""
        previous, part = self.current(), self.new_part()
        if bucket_keys:
            notes |= {"bucket_keys": bucket_keys, "buckets": buckets}

        def write_table(name: str) -> None:
            if bucket_keys:
                write_bucketed(
                    tables[name], f"{part.path}/{name}", bucket_keys[name], buckets
                )
            else:
                tables[name].write.parquet(f"{part.path}/{name}")

        run_concurrently(self.spark, write_table, tables)
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        self.commit(previous, [part.name], schemas=schemas, **notes)

    def read(self) -> tuple[dict[str, DataFrame], dict[str, Any]]:
        """Return the tables and metadata of the current version."""
        version = self.published()
        location = Folder(self.spark, *self.locations(version)).path
        notes = dict(version.notes)

        def scan(name: str, schema: StructType) -> DataFrame:
            if "buckets" not in notes:
                return read_materialized(self.spark, schema, f"{location}/{name}")
            return read_bucketed(
                self.spark,
                schema,
                f"{location}/{name}",
                notes["bucket_keys"][name],
                notes["buckets"],
            )

        return {
            name: scan(name, StructType.fromJson(schema))
            for name, schema in notes.pop("schemas").items()
        }, notes
