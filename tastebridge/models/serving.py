"""Bucketed serving tables for a neighborhood model, so scoring shuffles only the cases and never the model.

Each item's raters and each user's incoming edges are stored as paged lists. Scoring a case reads the shorter of its two
lists and, for each entry, probes the only page of the other list that could contain it. Pages of very popular items
are distributed across all buckets like any other pages.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebridge.functions.numeric import quantize
from tastebridge.operators.blocs import (
    build_cohort_lists,
    compute_cohort_votes,
    compute_self_vote_corrections,
)
from tastebridge.operators.edges import add_reverse_edges
from tastebridge.operators.joins import split_join
from tastebridge.operators.matrix import RatingMatrix
from tastebridge.operators.pages import ListLookup, PagedLists
from tastebridge.operators.ratings import CELL_KEYS
from tastebridge.operators.scoring import (
    vote_columns,
    corrected_vote_terms,
    aggregate_vote_score,
    vote_terms,
)
from tastebridge.operators.similarity import SimilarityGraph
from tastebridge.session import run_concurrently, tile_rows
from tastebridge.sources.buckets import bucket_join
from tastebridge.sources.lookup import key_filter
from tastebridge.sources.scratch import materialize
from tastebridge.sources.tables import StoredBundle

_ENTRIES_PER_BUCKET = 4_000_000
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"
# Each lookup scans a page, so the page size is ``tile_rows`` divided by this factor.
_PAGES_PER_TILE = 4


@dataclass(frozen=True)
class ServingTables:
    """Bucketed model tables: ``means``, optional ``anchors``, and paged ``lists`` of raters, edges and any cohorts."""

    means: DataFrame
    anchors: DataFrame | None
    lists: dict[str, PagedLists]
    buckets: int
    is_complete: bool

    @staticmethod
    def write(
        path: str,
        means: DataFrame,
        matrix: RatingMatrix,
        graph: SimilarityGraph | DataFrame,
        num_buckets: int | None,
        settings: dict[str, Any],
    ) -> None:
        """Publish the model tables as a single version. The default bucket count is based on their size."""
        spark = means.sparkSession
        is_complete = isinstance(graph, SimilarityGraph)
        edges = (
            add_reverse_edges(graph.stored().pairs).drop("sim")
            if is_complete
            else materialize(graph)
        )
        if num_buckets is None:
            required_buckets = math.ceil(
                max(edges.count(), matrix.cells.count()) / _ENTRIES_PER_BUCKET
            )
            num_buckets = min(
                max(required_buckets, spark.sparkContext.defaultParallelism),
                int(spark.conf.get(_MAX_BUCKETS_SETTING)),
            )

        entries = {
            "raters": matrix.cells.selectExpr(
                "item_id", "user_id AS rater", "n", "total", "squares"
            ),
            "edges": edges.selectExpr(
                "dst AS user_id", "src AS rater", "* EXCEPT (src, dst)"
            ),
        }
        page_rows = math.ceil(tile_rows(spark) / _PAGES_PER_TILE)
        paged_lists = run_concurrently(
            spark,
            lambda df: PagedLists.of(df, page_rows, num_buckets),
            entries.values(),
        )
        lists = dict(zip(entries, paged_lists))
        tables = {"means": means}
        if is_complete and graph.anchors is not None:
            tables["anchors"], lists["blocs"] = graph.anchors, build_cohort_lists(
                matrix, graph.anchors
            )
        for name, paged in lists.items():
            tables |= {name: paged.pages, f"{name}_directory": paged.directory}
        bucket_keys = {
            name: df.columns[: 2 if name in lists else 1] for name, df in tables.items()
        }
        StoredBundle(spark, path).replace(
            tables, bucket_keys, num_buckets, is_complete=is_complete, settings=settings
        )

    @classmethod
    def read(
        cls, spark: SparkSession, path: str
    ) -> tuple[ServingTables, dict[str, Any]]:
        """Read the tables and settings of the latest published version."""
        tables, metadata = StoredBundle(spark, path).read()
        lists = {
            name: PagedLists(tables[f"{name}_directory"], pages, metadata["buckets"])
            for name, pages in tables.items()
            if f"{name}_directory" in tables
        }
        serving = cls(
            tables["means"],
            tables.get("anchors"),
            lists,
            metadata["buckets"],
            metadata["is_complete"],
        )
        return serving, metadata["settings"]

    def matrix(self) -> RatingMatrix:
        return RatingMatrix(
            self.lists["raters"]
            .rows()
            .selectExpr("rater AS user_id", "* EXCEPT (rater)")
        )

    def graph(self) -> SimilarityGraph | DataFrame:
        edges = self._with_sim(self.lists["edges"].rows())
        edges = edges.selectExpr(
            "rater AS src", "user_id AS dst", "* EXCEPT (rater, user_id)"
        )
        return (
            SimilarityGraph(edges.filter("src < dst"), self.anchors)
            if self.is_complete
            else edges
        )

    def attach(self, cases: DataFrame, table: DataFrame) -> DataFrame:
        """Join materialized cases to the means or anchors. Only the distinct join keys are shuffled to the buckets."""
        keys = cases.select(table.columns[0])
        matched = bucket_join(
            keys.distinct(), table.filter(key_filter(keys)), keys.columns, self.buckets
        )
        return split_join(cases, matched, keys.columns)

    def scores(self, cases: DataFrame) -> DataFrame:
        """Compute ``scoring.weighted_scores`` for materialized cases over all explicit and implicit edges."""
        keys = cases.select(*CELL_KEYS)
        paged_lists = (self.lists["raters"], self.lists["edges"])
        raters, edges = run_concurrently(
            keys.sparkSession, lambda lists: ListLookup(lists, keys), paged_lists
        )
        # Deduplicate last, after cases unknown to the model have been filtered out.
        located = materialize(edges.locate(raters.locate(keys)).distinct())
        scan_raters = raters.size <= edges.size
        matched = edges.find(raters.entries(located.filter(scan_raters)))
        matched = self._with_sim(
            matched.unionByName(
                raters.find(edges.entries(located.filter(~scan_raters)))
            )
        )
        if self.anchors is None:
            return matched.groupBy(*CELL_KEYS).agg(
                aggregate_vote_score(vote_terms(F.col("sim"))).alias("score")
            )

        anchored_cases = materialize(
            self.attach(keys, self.anchors).dropDuplicates(list(CELL_KEYS))
        )
        self_ratings = raters.find(
            raters.locate(anchored_cases.withColumn("rater", F.col("user_id")))
        )
        explicit_votes = matched.withColumns(corrected_vote_terms()).select(
            *CELL_KEYS, *vote_columns()
        )
        votes = explicit_votes.union(
            compute_cohort_votes(anchored_cases, self.lists["blocs"])
        ).union(compute_self_vote_corrections(self_ratings))
        return votes.groupBy(*CELL_KEYS).agg(
            aggregate_vote_score(vote_columns()).alias("score")
        )

    def _with_sim(self, edges: DataFrame) -> DataFrame:
        """Derive the rounded ``sim`` column for a complete graph, which stores only the exact ``cosine``."""
        return (
            edges.withColumn("sim", quantize(F.col("cosine")))
            if self.is_complete
            else edges
        )
