"""Cluster users who rate mostly the same items, or items with mostly the same raters, to improve data locality.

With many tasks, hash partitioning by id needs nearly one copy of an input for each id that reads it. The members of a
cluster (the ``circle`` column) share those copies. Clusters come from label propagation (Raghavan et al., 2007) and
affect only the execution plan; no result depends on them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastebridge.operators.joins import MAX_TASKS, split_join
from tastebridge.operators.pages import explode_page_numbers, hash_to_page
from tastebridge.operators.ratings import CELL_KEYS
from tastebridge.session import run_concurrently, tile_rows
from tastebridge.sources.scratch import materialize

OTHER_AXIS = dict(zip(CELL_KEYS, CELL_KEYS[::-1]))

_CELLS_PER_TASK = 500_000


@dataclass(frozen=True)
class MatrixLayout:
    """A matrix's populated ``cells`` and, for each axis, its hot keys (``crowded``) with their number of ``pages``."""

    cells: DataFrame
    crowded: dict[str, DataFrame]
    tasks: int

    @classmethod
    def of(cls, rated: DataFrame, asked: DataFrame | None = None) -> MatrixLayout:
        """Build a layout from materialized, distinct cells. Query-only (``asked``) cells link user to item, not back."""
        spark, cells = rated.sparkSession, rated.select(
            *CELL_KEYS, F.lit(1.0).alias("paths")
        )
        if asked is not None:
            cells = cells.union(asked.select(*CELL_KEYS, F.lit(0.0)))

        def find_hot_keys(axis: str) -> DataFrame:
            page_counts = cells.groupBy(axis).agg(
                F.ceil(F.count("*") / tile_rows(spark)).alias("pages")
            )
            return materialize(page_counts.filter(F.col("pages") > 1))

        num_tasks = min(
            max(
                cells.count() // _CELLS_PER_TASK, spark.sparkContext.defaultParallelism
            ),
            MAX_TASKS,
        )
        return cls(
            cells,
            dict(zip(CELL_KEYS, run_concurrently(spark, find_hot_keys, CELL_KEYS))),
            num_tasks,
        )

    def paged(self, cells: DataFrame, axis: str) -> DataFrame:
        """Add each cell's ``page`` within its ``axis`` key, and the page count ``pages`` for keys that have several."""
        with_page_counts = split_join(cells, self.crowded[axis], [axis], "left")
        return with_page_counts.withColumn(
            "page", hash_to_page(OTHER_AXIS[axis], "pages")
        )

    def for_every_page(self, df: DataFrame, axis: str) -> DataFrame:
        """Replicate each row once per ``page`` of its ``axis`` key."""
        with_page_counts = split_join(df, self.crowded[axis], [axis], "left")
        return with_page_counts.withColumn("page", explode_page_numbers("pages")).drop(
            "pages"
        )

    def circles(
        self,
        axis: str,
        steps: int,
        load_metric: str,
        max_load: float,
        warm_up_rounds: int = 0,
    ) -> DataFrame:
        """Return each ``axis`` id with its cluster (``circle``) and load, limiting a cluster to about ``max_load``.

        ``load_metric`` is ``cells`` for the id's cell count, or ``paths`` for its number of paths of ``steps`` hops
        between the axes. Paths through a hot key are estimated from one of its pages. More steps also improve the
        clusters, as do ``warm_up_rounds``, which propagate labels to the other axis and back without counting paths.
        """
        cells = self.cells.withColumn("label", F.hash(axis))
        for step, key in enumerate(
            (OTHER_AXIS[axis], axis) * (warm_up_rounds + math.ceil(steps / 2))
        ):
            page_window = Window.partitionBy(key, "page")
            label = F.mode("label", deterministic=True).over(page_window).alias("label")
            paths = F.sum("paths").over(page_window) * F.coalesce("pages", F.lit(1))
            paths = (
                paths.alias("paths")
                if step >= 2 * warm_up_rounds + steps % 2
                else "paths"
            )
            cells = (
                self.paged(cells, key)
                .repartition(self.tasks, key, "page")
                .select(*CELL_KEYS, label, paths)
            )
        load_exprs = {"cells": F.count("*"), "paths": F.avg("paths")}
        labeled_ids = materialize(
            cells.groupBy(axis).agg(
                F.min("label").alias("label"),
                load_exprs[load_metric].alias(load_metric),
            )
        )
        oversized = (
            labeled_ids.groupBy("label")
            .agg(F.ceil(F.sum(load_metric) / max_load).alias("parts"))
            .filter(F.col("parts") > 1)
        )
        cluster_id = F.xxhash64("label", hash_to_page(axis, "parts")).alias("circle")
        return split_join(labeled_ids, oversized, ["label"], "left").select(
            axis, cluster_id, load_metric
        )

    def lists_for(self, requests: DataFrame, cells: DataFrame, axis: str) -> DataFrame:
        """Join each request to every page of ``cells`` for its ``axis`` key, with pages held as parallel arrays.

        Each page is sorted by its columns in order, so that repeated values in the leading columns compress well.
        """
        page_keys = [axis, "page"]
        value_cols = [name for name in cells.columns if name != axis]
        entries = F.sort_array(F.collect_list(F.struct(*value_cols))).alias("entries")
        pages = (
            self.paged(cells, axis)
            .repartition(self.tasks, *page_keys)
            .groupBy(*page_keys)
            .agg(entries)
        )
        pages = pages.select(
            *page_keys, *(F.col("entries")[name].alias(name) for name in value_cols)
        )
        page_requests = self.for_every_page(requests, axis).repartition(
            self.tasks, *page_keys
        )
        return page_requests.join(pages.hint("merge"), page_keys).drop("page")
