"""Top-k edges among the raters of any number of hot items, ranked within the task that computes them.

For two users who share only anchors (see ``matrix.AnchoredMatrix``), the similarity depends solely on the anchors in
their two rows. With one shared item it factorizes, which :mod:`crowd` exploits; with several it does not. The raters
of each anchor are then split into pages, and a page plus a batch of query users forms a tile. A task processes a tile
as dense matrices and emits only each user's top neighbors, so the full set of pairs is never shuffled or materialized.

Each user visits the pages with the highest upper bound first (see :mod:`tile_bounds`), and prunes every page whose
bound cannot beat the k-th best neighbor found so far.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebridge.functions.numeric import cosine, explode_signs, top_k_per_row
from tastebridge.operators import tile_bounds
from tastebridge.operators.dense import PAIRS_PER_BATCH, implied_similarities, index_in
from tastebridge.operators.edges import EDGE_KEYS, NodeSet, all_nodes, add_reverse_edges
from tastebridge.operators.joins import split_join, tiled_join
from tastebridge.operators.matrix import RatingMatrix, explode_anchors, with_anchor_sums
from tastebridge.operators.pages import explode_page_numbers, hash_to_page
from tastebridge.operators.ranking import outranks, ranking_key, top_n
from tastebridge.operators.ratings import CELL_KEYS
from tastebridge.operators.scoring import contributors
from tastebridge.session import get_shuffle_partitions, tile_rows
from tastebridge.sources.scratch import materialize

# Query users per tile, in multiples of ``tile_rows``.
_PARTY_TILES = 4
# Pages visited per user in each round. The first round sets a threshold; the last visits all that can still beat it.
_VISITS = (1, 16, None)


@dataclass(frozen=True)
class TiledImpliedGraph:
    """A graph in which ``members`` (``user_id, anchors``) who share an anchor are linked by an *implied* edge.

    The pairs in ``listed`` (``src < dst``) are excluded. The interface matches ``crowd.ImpliedGraph``. Edges with
    fewer than ``full_trust`` shared items are ranked by their similarity scaled by ``overlap / full_trust``.
    """

    members: DataFrame
    listed: DataFrame
    full_trust: int = 1

    def leading_edges(
        self, k: int, targets: NodeSet, every_side: bool, starts: NodeSet = all_nodes
    ) -> DataFrame:
        def with_side(df: DataFrame) -> DataFrame:
            return df.withColumn("side", explode_signs() if every_side else F.lit(1))

        candidates = with_side(targets(self._as("via"), "via")).withColumns(
            {"dst": F.col("via"), "factor": F.col("side")}
        )
        queries = with_side(starts(self._as("src"), "src"))
        top_edges = self._leaders(
            queries, candidates, with_side(self._not_implied()), ["side"], k
        )
        pairs = (
            top_edges.select(*EDGE_KEYS).distinct()
            if every_side
            else top_edges.select(*EDGE_KEYS)
        )
        for endpoint in EDGE_KEYS:
            pairs = split_join(
                pairs, self.members.toDF(endpoint, f"{endpoint}_anchors"), [endpoint]
            )
        exact_cosine = cosine(
            F.col("shared.dot"), F.col("shared.sq_src"), F.col("shared.sq_dst")
        )
        return with_anchor_sums(pairs).select(
            *EDGE_KEYS, "shared.overlap", exact_cosine.alias("cosine")
        )

    def leading_raters(
        self, cases: DataFrame, matrix: RatingMatrix, k: int
    ) -> DataFrame:
        queries = split_join(
            cases.select(*CELL_KEYS).distinct().toDF("src", "item_id"),
            self._as("src"),
            ["src"],
        )
        raters = split_join(
            matrix.cells.select(*CELL_KEYS).toDF("via", "item_id"),
            self._as("via"),
            ["via"],
        )
        candidates = raters.withColumns({"dst": F.col("via"), "factor": F.lit(1)})
        excluded_pairs = contributors(
            cases, matrix, self._not_implied().toDF(*EDGE_KEYS)
        ).select("user_id", "rater", "item_id")
        top_raters = self._leaders(
            queries,
            candidates,
            excluded_pairs.toDF("src", "via", "item_id"),
            ["item_id"],
            k,
        )
        top_raters = top_raters.selectExpr(
            "src AS user_id", "item_id", "dst AS rater", "score AS sim"
        )
        return split_join(top_raters, matrix.raters(), ["rater", "item_id"]).select(
            *CELL_KEYS, "rater", "n", "total", "sim"
        )

    def leading_paths(
        self, starts: NodeSet, second_hops: DataFrame, k: int
    ) -> DataFrame:
        candidates = (
            second_hops.selectExpr("hub AS via", "dst", "onward AS factor")
            .distinct()
            .join(self._as("via"), "via")
        )
        top_paths = self._leaders(
            starts(self._as("src"), "src"), candidates, self._not_implied(), [], k + 1
        )
        return top_paths.filter(F.col("src") != F.col("dst")).selectExpr(
            *EDGE_KEYS, "score AS sim"
        )

    def _as(self, id_column: str) -> DataFrame:
        """Return the members whose anchors have a nonzero norm. The rest would scan every page and find no edge."""
        return self.members.filter(F.array_max("anchors.squares") > 0).toDF(
            id_column, "anchors"
        )

    def _not_implied(self) -> DataFrame:
        return (
            add_reverse_edges(self.listed)
            .union(self.members.select("user_id", "user_id"))
            .toDF("src", "via")
        )

    def _leaders(
        self,
        seekers: DataFrame,
        offers: DataFrame,
        barred: DataFrame,
        keys: Sequence[str],
        k: int,
    ) -> DataFrame:
        """For each query user in ``seekers``, return the top ``k`` ``dst`` among the ``offers`` with matching ``keys``.

        A candidate's ``score`` is its ``factor`` times the implied similarity of ``src`` to its ``via``. Pairs in
        ``barred`` are excluded. Ties are broken by smallest ``dst``.
        """
        group_keys = [*keys, "anchor"]
        query_keys = [*keys, "src"]
        offers = explode_anchors(
            offers.withColumn("factor", F.col("factor").cast("double")), "anchors"
        )
        offers = materialize(tile_bounds.paged(offers, group_keys))
        page_summaries = materialize(
            tile_bounds.compute_page_summaries(offers, [*group_keys, "page"])
        )
        barred = materialize(
            split_join(
                barred,
                offers.select("via", *group_keys, "page").distinct(),
                ["via", *keys],
            )
        )

        best = None
        for page_limit in (
            _VISITS[-1:]
            if page_summaries.filter(F.col("page") > 0).isEmpty()
            else _VISITS
        ):
            seekers = materialize(seekers)
            if best is not None and seekers.isEmpty():
                break
            visits = _promising(seekers, page_summaries, keys, self.full_trust)
            visits = materialize(
                top_n(visits, query_keys, ["turn"], page_limit)
                if page_limit
                else visits
            )
            if best is not None and visits.isEmpty():
                break
            matches = _visit(visits, offers, barred, keys, k, self.full_trust)
            if page_limit != 1:
                combined = (
                    matches if best is None else best.union(matches)
                ).repartition(*query_keys)
                deduplicated = combined.groupBy(*query_keys, "dst").agg(
                    F.max("score").alias("score")
                )
                matches = top_n(
                    deduplicated, query_keys, [F.desc("score"), "dst"], k
                ).drop("rank")
            best = materialize(matches)
            if page_limit:
                threshold = F.when(
                    F.count("*") == k, F.max(ranking_key("score", "dst"))
                ).alias("floor")
                pending_queries = visits.filter(F.col("rank") == page_limit).selectExpr(
                    *query_keys, "anchors", "turn AS passed"
                )
                seekers = pending_queries.join(
                    best.groupBy(*query_keys).agg(threshold), query_keys, "left"
                )
        return best


def _promising(
    seekers: DataFrame, outlines: DataFrame, keys: Sequence[str], full_trust: int
) -> DataFrame:
    """Join each query user to the pages that cannot be pruned yet, with ``turn`` as the sort key for visiting them.

    After the first round, ``seekers`` also holds the threshold to beat (``floor``) and the last ``turn`` (``passed``).
    """
    query_pages = tiled_join(
        explode_anchors(seekers, "anchors"),
        outlines,
        [*keys, "anchor"],
        ("src", "page"),
    )
    bound_key = ranking_key(
        tile_bounds.score_upper_bound(full_trust), "first_end"
    ).alias("promise")
    # Wrap the bound in a generator so it is computed once; Spark would inline an alias into every filter on it.
    visit_order = F.explode(F.array(F.struct(bound_key, "anchor", "page")))
    visits = query_pages.filter(~tile_bounds.is_covered_by_other_anchor()).withColumn(
        "turn", visit_order
    )
    if "floor" in seekers.columns:
        visits = visits.filter(
            (F.col("turn") > F.col("passed"))
            & outranks(F.col("turn.promise"), F.col("floor"))
        )
    else:
        visits = visits.withColumn("floor", F.when(F.lit(False), F.col("turn.promise")))
    return visits.select(*keys, "src", "anchors", "floor", "anchor", "page", "turn")


def _visit(
    visits: DataFrame,
    offers: DataFrame,
    barred: DataFrame,
    keys: Sequence[str],
    k: int,
    full_trust: int,
) -> DataFrame:
    """Return ``keys`` and ``src, dst, score`` for each page visit's top ``k`` candidates that beat its ``floor``."""

    def rank_tile(tile: pa.Table) -> pa.Table:
        return _rank_tile(tile, keys, k, full_trust)

    spark = visits.sparkSession
    page_keys = ["page", "anchor", *keys]
    batch_counts = visits.groupBy(*page_keys).agg(
        F.ceil(F.count("*") / (_PARTY_TILES * tile_rows(spark))).alias("parties")
    )
    queries = split_join(
        visits.drop("turn", "rank"), batch_counts, page_keys
    ).withColumn("party", hash_to_page("src", "parties"))
    replicated_candidates = split_join(offers, batch_counts, page_keys).withColumn(
        "party", explode_page_numbers("parties")
    )
    excluded_pairs = split_join(
        barred, queries.select("src", *page_keys, "party"), ["src", *page_keys]
    )
    tiles = queries.unionByName(
        replicated_candidates, allowMissingColumns=True
    ).unionByName(excluded_pairs, allowMissingColumns=True)
    schema = tiles.selectExpr(
        *keys, "src", "floor", "dst", "factor AS score"
    ).schema.toNullable()
    # Set the partition count explicitly: AQE would coalesce these small but compute-heavy partitions.
    partitioned = tiles.drop("parties").repartition(
        get_shuffle_partitions(spark), *page_keys, "party"
    )
    matches = partitioned.groupBy(*page_keys, "party").applyInArrow(rank_tile, schema)
    return matches.filter(outranks(ranking_key("score", "dst"), F.col("floor"))).drop(
        "floor"
    )


def _rank_tile(
    tile: pa.Table, keys: Sequence[str], k: int, full_trust: int
) -> pa.Table:
    """Rank one tile. Query rows have a null ``via``, candidate rows a null ``src``, and excluded pairs have both set."""
    queries = tile.filter(tile["via"].is_null())
    candidates = tile.filter(tile["src"].is_null()).sort_by("dst")
    via_ids = candidates["via"].unique()
    via_indices = index_in(candidates["via"], via_ids)
    factors = candidates["factor"].to_numpy()
    dst_offsets = index_in(candidates["dst"].unique(), candidates["dst"])
    excluded = np.stack(
        [index_in(tile["src"], queries["src"]), index_in(tile["via"], via_ids)]
    )
    excluded = excluded[:, (excluded >= 0).all(axis=0)]
    excluded = excluded[:, np.argsort(excluded[0])]
    anchor_arrays = (
        queries["anchors"].combine_chunks(),
        candidates["anchors"]
        .take(index_in(via_ids, candidates["via"]))
        .combine_chunks(),
    )
    batch_results = []
    batch_size = max(PAIRS_PER_BATCH // len(candidates), 1)
    for start, sims in implied_similarities(*anchor_arrays, batch_size, full_trust):
        rows, columns = excluded[
            :, slice(*np.searchsorted(excluded[0], [start, start + batch_size]))
        ]
        sims[rows - start, columns] = np.nan
        scores = sims.take(via_indices, axis=1) * factors
        if len(dst_offsets) < len(candidates):
            scores = np.fmax.reduceat(scores, dst_offsets, axis=1)
        rows, columns = top_k_per_row(np.fmax(scores, -np.inf), k)
        batch_results.append(
            (rows + start, dst_offsets[columns], scores[rows, columns] + 0.0)
        )
    rows, columns, scores = map(np.concatenate, zip(*batch_results))
    top_matches = (
        queries.select([*keys, "src", "floor"])
        .take(rows)
        .append_column("dst", candidates["dst"].take(columns))
    )
    return top_matches.append_column("score", pa.array(scores))
