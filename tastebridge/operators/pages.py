"""Lists of any length as pages: rows that hold a bounded number of entries in parallel arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.operators.joins import split_join
from tastebridge.session import get_shuffle_partitions, tile_rows
from tastebridge.sources.buckets import bucket_join
from tastebridge.sources.lookup import key_filter
from tastebridge.sources.scratch import materialize

# A list with this many tiles of requests is sent to them, instead of their all going to its partition.
_BUSY_TILES = 32


def pack_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row for each value of ``keys``, which must bound a group; the other columns become parallel arrays."""
    columns = [name for name in rows.columns if name not in keys]
    entries = rows.groupBy(*keys).agg(
        F.collect_list(F.struct(*columns)).alias("_entries")
    )
    return entries.select(
        *keys, *(F.col("_entries")[name].alias(name) for name in columns)
    )


def unpack_rows(pages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row for each entry of the parallel arrays ``columns``."""
    return pages.select(
        *(name for name in pages.columns if name not in columns),
        F.inline(F.arrays_zip(*columns)),
    )


def hash_to_page(member: Column | str, pages: Column | str) -> Column:
    """Which of so many ``pages`` holds a member; null stands for one page."""
    return F.pmod(F.xxhash64(member), F.greatest(pages, F.lit(1))).cast("int")


def explode_page_numbers(pages: Column | str) -> Column:
    """Repeat a row for each of so many ``pages``; null stands for one page."""
    return F.explode(F.sequence(F.lit(0), F.greatest(pages, F.lit(1)).cast("int") - 1))


@dataclass(frozen=True)
class PagedLists:
    """A ``directory`` of ``<key>, size, pages``, and the ``pages`` as ``<key>, page, <member>, <values…>``.

    Requests are brought to them in so many ``partitions``. Tables stored in as many buckets thus stay where they are.
    """

    directory: DataFrame
    pages: DataFrame
    partitions: int

    @classmethod
    def of(
        cls, rows: DataFrame, page_rows: int, buckets: int | None = None
    ) -> PagedLists:
        """From rows of a key, a member that is unique under it, and values. They are read more than once.

        Pages that are to be stored in so many ``buckets`` are packed there, so that an entry is shuffled only once.
        """
        key, member = rows.columns[:2]
        size = F.count("*")
        directory = materialize(
            rows.groupBy(key).agg(
                size.alias("size"), F.ceil(size / page_rows).alias("pages")
            )
        )
        # Stored apart, the long lists are known to be few before any row has been shuffled to meet them.
        placed = split_join(
            rows, materialize(directory.filter(F.col("pages") > 1)), [key], "left"
        )
        placed = placed.select(
            *rows.columns, hash_to_page(member, "pages").alias("page")
        )
        pages = pack_rows(
            placed.repartition(buckets, key, "page") if buckets else placed,
            [key, "page"],
        )
        return cls(directory, pages, get_shuffle_partitions(rows.sparkSession))

    @property
    def key(self) -> str:
        return self.pages.columns[0]

    @property
    def entry(self) -> list[str]:
        return self.pages.columns[2:]

    def rows(self) -> DataFrame:
        return unpack_rows(self.pages.drop("page"), self.entry)


class ListLookup:
    """Access to some lists for one stored batch of ``requests``, each of which has the column of their key."""

    def __init__(self, lists: PagedLists, requests: DataFrame):
        self._lists = lists
        self._place = f"_{lists.key}_list"
        wanted = key_filter(requests.select(lists.key))
        demand = requests.groupBy(lists.key).agg(F.count("*").alias("requests"))
        found = bucket_join(
            demand, lists.directory.filter(wanted), [lists.key], lists.partitions
        )
        is_busy = F.col("requests") > _BUSY_TILES * tile_rows(requests.sparkSession)
        place = F.struct("size", "pages", is_busy.alias("is_busy"))
        self._places = materialize(found.select(lists.key, place.alias(self._place)))
        self._pages = lists.pages.filter(wanted)
        busy = self._places.filter(self._field("is_busy")).select(
            lists.key, self._every_page()
        )
        self._busy_pages = (
            None if busy.isEmpty() else materialize(self._go_to_pages(busy))
        )

    @property
    def size(self) -> Column:
        """The length of a located request's list."""
        return self._field("size")

    def locate(self, requests: DataFrame) -> DataFrame:
        """The requests that have a list, prepared for the other methods."""
        return split_join(requests, self._places, [self._lists.key])

    def pages(self, located: DataFrame) -> DataFrame:
        """Each request beside each page of its list."""
        return self._meet(located.select("*", self._every_page()))

    def entries(self, located: DataFrame) -> DataFrame:
        """Each request beside each entry of its list."""
        return unpack_rows(self.pages(located), self._lists.entry)

    def find(self, located: DataFrame) -> DataFrame:
        """The requests whose list holds the member that they name, with its values."""
        member, *values = self._lists.entry
        sought = F.col(member).try_cast(self._pages.schema[member].dataType.elementType)
        asking = located.withColumns(
            {"_sought": sought, "page": hash_to_page(sought, self._field("pages"))}
        ).drop(member)
        met = self._meet(asking).withColumn(
            "_at", F.array_position(member, F.col("_sought")).cast("int")
        )
        entry = {
            member: F.col("_sought"),
            **{name: F.element_at(name, F.col("_at")) for name in values},
        }
        return met.filter(F.col("_at") > 0).withColumns(entry).drop("_sought", "_at")

    def _field(self, name: str) -> Column:
        return F.col(self._place)[name]

    def _every_page(self) -> Column:
        return explode_page_numbers(self._field("pages")).alias("page")

    def _go_to_pages(self, asking: DataFrame) -> DataFrame:
        return bucket_join(
            asking, self._pages, [self._lists.key, "page"], self._lists.partitions
        )

    def _meet(self, asking: DataFrame) -> DataFrame:
        met = self._go_to_pages(asking.filter(~self._field("is_busy")))
        if self._busy_pages is not None:
            crowding = asking.filter(self._field("is_busy"))
            met = met.unionByName(
                split_join(crowding, self._busy_pages, [self._lists.key, "page"])
            )
        return met.drop("page", self._place)
