"""Find the strongest edges among the raters of a hot item without enumerating all pairs.

An item with n raters produces n^2 pairs, and nearly all of those pairs share no other item. Their similarity
is then the product of the two users' *polarities* on the item (see ``matrix.cell_polarity``). One row per
rater therefore represents the whole clique, whose strongest edges are found at the ends of one sorted list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.functions.numeric import explode_signs, quantize, sign
from tastebridge.operators.edges import EDGE_KEYS, NodeSet, all_nodes, add_reverse_edges
from tastebridge.operators.joins import split_join
from tastebridge.operators.matrix import RatingMatrix
from tastebridge.operators.ranking import assign_first_available, first_per_key
from tastebridge.operators.ratings import CELL_KEYS
from tastebridge.operators.scoring import contributors
from tastebridge.sources.scratch import materialize


@dataclass(frozen=True)
class ImpliedGraph:
    """A graph in which ``members`` (``user_id, anchor, lean``) with the same anchor share an *implied* edge.

    ``lean`` is the member's polarity. The pairs in ``listed`` (``src < dst``) are excluded: they share
    additional items, and their exact similarity is stored elsewhere.
    """

    members: DataFrame
    listed: DataFrame

    def leading_edges(
        self,
        k: int,
        dst_filter: NodeSet,
        every_side: bool,
        src_filter: NodeSet = all_nodes,
    ) -> DataFrame:
        """Return ``src, dst, overlap, cosine`` for each member's ``k`` strongest implied edges into ``dst_filter``.

        ``every_side`` adds the ``k`` weakest edges and the ``k`` edges to the smallest ids. Only nodes in
        ``src_filter`` get outgoing edges.
        """
        queries = src_filter(self._as("src"), "src")
        excluded = self._not_implied("src", "dst")
        if every_side:
            queries = queries.withColumn("side", explode_signs())
            excluded = excluded.withColumn("side", explode_signs())
        else:
            queries = queries.withColumn("side", _polarity_sign("src"))
        candidates = dst_filter(self._as("dst"), "dst").withColumn(
            "side", explode_signs()
        )
        matches = assign_first_available(
            queries,
            candidates,
            excluded,
            ["anchor", "side"],
            [_signed_sort_key(F.col("dst_lean")), "dst"],
            k,
        )
        edges = matches.select(
            *EDGE_KEYS,
            F.lit(1).alias("overlap"),
            (F.col("src_lean") * F.col("dst_lean")).alias("cosine"),
        )
        return edges.distinct() if every_side else edges

    def leading_raters(
        self, cases: DataFrame, matrix: RatingMatrix, k: int
    ) -> DataFrame:
        """For each case, return the ``k`` raters of its item with the strongest implied edges to its user."""
        member_cases = split_join(
            cases.select(*CELL_KEYS).distinct(), self._as("user_id"), ["user_id"]
        )
        queries = materialize(
            member_cases.withColumn("side", _polarity_sign("user_id"))
        )
        raters = split_join(matrix.raters(), self._as("rater"), ["rater"])
        group_keys = ["item_id", "anchor", "side"]
        candidates = split_join(
            raters, queries.select(*group_keys).distinct(), ["item_id", "anchor"]
        )
        excluded = materialize(
            contributors(cases, matrix, self._not_implied("src", "dst")).select(
                *CELL_KEYS, "rater"
            )
        )
        matches = assign_first_available(
            queries,
            candidates,
            excluded,
            group_keys,
            [_signed_sort_key(F.col("rater_lean")), "rater"],
            k,
        )
        return matches.select(
            *CELL_KEYS,
            "rater",
            "n",
            "total",
            _implied_edge_weight("user_id", "rater").alias("sim"),
        )

    def leading_paths(
        self, src_filter: NodeSet, hub_edges: DataFrame, k: int
    ) -> DataFrame:
        """Return ``src, dst, sim`` for two-hop paths: an implied edge from ``src`` to a hub, then one of its edges.

        ``hub_edges`` is the output of ``expansion.top_hub_edges``. The result includes the best path to each of a
        source's top ``k`` destinations. Each destination has one best hub, used by every source that has an implied
        edge to it; only the remaining sources fall back to the destination's lower-ranked hubs.
        """
        group_keys = ["anchor", "side"]
        hubs = (
            self._as("hub")
            .withColumn("side", explode_signs())
            .withColumn("turn", F.col("side") * _polarity_sign("hub"))
        )
        routes = materialize(
            hubs.join(
                hub_edges.withColumnRenamed("side", "turn"), ["hub", "turn"]
            ).drop("turn")
        )
        sort_key = _signed_sort_key(F.col("hub_lean") * F.col("onward"))
        best_routes = materialize(
            first_per_key(routes, [*group_keys, "dst"], [sort_key, "hub"])
        )

        queries = materialize(
            src_filter(self._as("src"), "src").withColumn("side", _polarity_sign("src"))
        )
        excluded_hubs = materialize(
            split_join(self._not_implied("src", "hub"), queries, ["src"])
        )
        fallback_queries = materialize(
            split_join(excluded_hubs, best_routes, ["hub", *group_keys]).select(
                *queries.columns, "dst"
            )
        )
        excluded_pairs = fallback_queries.select(*EDGE_KEYS).union(
            queries.select("src", "src")
        )
        primary_paths = assign_first_available(
            queries, best_routes, excluded_pairs, group_keys, [sort_key, "dst"], k
        )

        excluded_routes = split_join(
            excluded_hubs, routes, ["hub", *group_keys]
        ).select(*EDGE_KEYS, "hub")
        fallback_paths = assign_first_available(
            fallback_queries,
            routes,
            excluded_routes,
            [*group_keys, "dst"],
            [sort_key, "hub"],
            1,
        )
        paths = primary_paths.unionByName(fallback_paths).filter(
            F.col("src") != F.col("dst")
        )
        return paths.select(
            *EDGE_KEYS,
            (_implied_edge_weight("src", "hub") * F.col("onward") + 0.0).alias("sim"),
        )

    def _as(self, role: str) -> DataFrame:
        return self.members.select(
            F.col("user_id").alias(role), "anchor", F.col("lean").alias(f"{role}_lean")
        )

    def _not_implied(self, src_col: str, dst_col: str) -> DataFrame:
        """Return the ordered pairs within a clique that have no implied edge: ``listed`` pairs and self-pairs."""
        return (
            add_reverse_edges(self.listed)
            .union(self.members.select("user_id", "user_id"))
            .toDF(src_col, dst_col)
        )


def _implied_edge_weight(src_role: str, dst_role: str) -> Column:
    return quantize(F.col(f"{src_role}_lean") * F.col(f"{dst_role}_lean"))


def _polarity_sign(role: str) -> Column:
    return sign(quantize(F.col(f"{role}_lean")))


def _signed_sort_key(factor: Column) -> Column:
    """Sort factors descending by their product with any number of sign ``side``; all tie when ``side`` is 0."""
    return quantize(F.col("side") * factor, decimals=12).desc()
