"""Transfer ratings from a source domain, such as films, to a target domain, such as books.

Inputs have the columns ``product_id, customer_id, rating``. Products belong to a domain while customers
span domains, so similarity is computed between products, over their shared customers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.functions.numeric import LIKED_RATING, quantize
from tastebridge.operators.edges import (
    NodeSet,
    add_reverse_edges,
    nodes_in,
    nodes_where,
    merge_edges_by_max,
    top_k_edges,
)
from tastebridge.operators.expansion import bounded_offers, top_hub_edges, two_hop_paths
from tastebridge.operators.joins import split_join
from tastebridge.operators.matrix import RatingMatrix
from tastebridge.operators.paths import find_nearest_goals, strongest_paths
from tastebridge.operators.ranking import ranking_key, top_n
from tastebridge.operators.ratings import center, select_as_ratings, usable
from tastebridge.operators.similarity import Metric, SimilarityGraph, similar_pairs
from tastebridge.sources.scratch import materialize

PRODUCT_CELL = ("product_id", "customer_id")

# Predicate on the product id that tests domain membership.
DomainRule = Callable[[Column], Column]

_AS_LINKS = {"src": "source_id", "dst": "target_id", "sim": "link"}


def has_prefix(*prefixes: str) -> DomainRule:
    """Return a rule that matches string ids starting with any of ``prefixes``."""
    return lambda product_id: reduce(
        or_, (product_id.startswith(prefix) for prefix in prefixes)
    )


def get_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the valid ratings of a domain."""
    return usable(ratings, PRODUCT_CELL).select(*PRODUCT_CELL, "rating")


def get_distinct_products(ratings: DataFrame) -> DataFrame:
    """Return the distinct products that have a valid rating."""
    return get_valid_ratings(ratings).select("product_id").distinct()


def combine_domains(source: DataFrame, target: DataFrame) -> DataFrame:
    """Union both domains, adding each row's ``domain`` and its ``residual`` from the product's mean in that domain."""

    def center_domain(ratings: DataFrame, domain: str) -> DataFrame:
        centered = center(select_as_ratings(ratings, *PRODUCT_CELL), "user_id").toDF(
            *PRODUCT_CELL, "rating", "residual"
        )
        return centered.select(F.lit(domain).alias("domain"), "*")

    return center_domain(source, "source").union(center_domain(target, "target"))


def build_pooled_matrix(source: DataFrame, target: DataFrame) -> RatingMatrix:
    """Build one matrix from the residuals of both domains, oriented for product-to-product similarity."""
    return RatingMatrix.of(
        select_as_ratings(combine_domains(source, target), *PRODUCT_CELL, "residual")
    )


@dataclass(frozen=True)
class CrossDomainGraph:
    """A graph of Pearson similarities between products, with its source and target node sets.

    The *link* from a source to a different target is the maximum of their direct similarity and all two-hop
    path weights, each found by multiplying their similarities to a third product. A product may be in both
    domains, or in neither.
    """

    graph: SimilarityGraph
    sources: NodeSet
    targets: NodeSet

    @classmethod
    def between(
        cls,
        source: DataFrame,
        target: DataFrame,
        is_source: DomainRule | None = None,
        is_target: DomainRule | None = None,
    ) -> CrossDomainGraph:
        """Build the graph from two tables. Each domain holds the products in its table, unless a rule is given."""
        graph = SimilarityGraph.of(build_pooled_matrix(source, target)).stored()
        return cls(
            graph,
            _get_domain_nodes(source, is_source),
            _get_domain_nodes(target, is_target),
        )

    @classmethod
    def within(
        cls, ratings: DataFrame, is_source: DomainRule, is_target: DomainRule
    ) -> CrossDomainGraph:
        """Build the graph from one table that contains both domains."""
        graph = SimilarityGraph.of(
            Metric.PEARSON.matrix(select_as_ratings(ratings, *PRODUCT_CELL))
        ).stored()
        return cls(graph, nodes_where(is_source), nodes_where(is_target))

    def strongest_links(self, k: int) -> DataFrame:
        """Return ``source_id, target_id, link, rank`` for each source's top ``k`` links; ties go to the smallest target.

        Only a hub's top few edges can end such a path, and only a hub whose edge to the source is at least as strong
        as the source's ``k``-th direct target can start one. All other paths are pruned without being generated.
        """
        hub_edges = materialize(
            top_hub_edges(
                self.graph.candidates(k + 1, self.targets, every_side=True), k
            )
        )
        direct_edges = hub_edges.filter(F.col("side") == 1).selectExpr(
            "hub AS src", "dst", "onward AS sim", "place"
        )
        lower_bounds = direct_edges.filter(F.col("place") == k).select(
            "src", ranking_key("sim", "dst")
        )
        source_edges = self.sources(self.graph.listed_edges(), "dst")
        candidates = [
            self.sources(direct_edges, "src"),
            bounded_offers(source_edges, hub_edges, lower_bounds),
        ]
        if implied_graph := self.graph.crowd():
            candidates.append(
                implied_graph.leading_paths(self.sources, hub_edges.drop("place"), k)
            )
        return top_k_edges(merge_edges_by_max(*candidates), k).withColumnsRenamed(
            _AS_LINKS
        )

    def best_matches(self) -> DataFrame:
        """Return ``source_id, target_id, link`` for each source's largest link, even if it is negative."""
        return self.strongest_links(1).drop("rank")


def compute_cross_domain_links(
    source: DataFrame,
    target: DataFrame,
    is_source: DomainRule | None = None,
    is_target: DomainRule | None = None,
) -> DataFrame:
    """Return ``source_id, target_id, link`` for every linked pair (see :class:`CrossDomainGraph`)."""
    edges = add_reverse_edges(
        materialize(similar_pairs(build_pooled_matrix(source, target)).drop("overlap"))
    )
    filter_sources = _get_domain_nodes(source, is_source)
    filter_targets = _get_domain_nodes(target, is_target)
    target_edges = filter_targets(edges, "dst")
    links = merge_edges_by_max(
        filter_sources(target_edges, "src"),
        two_hop_paths(filter_sources(edges, "dst"), target_edges),
    )
    return links.withColumnsRenamed(_AS_LINKS)


def _get_domain_nodes(ratings: DataFrame, rule: DomainRule | None) -> NodeSet:
    return nodes_where(rule) if rule else nodes_in(get_distinct_products(ratings))


def transfer_ratings(source: DataFrame, matches: DataFrame) -> DataFrame:
    """Join each raw source rating to its product's match, returning ``source_id, target_id, customer_id, rating``."""
    ratings = get_valid_ratings(source).withColumnRenamed("product_id", "source_id")
    transfers = split_join(
        ratings, matches.select("source_id", "target_id"), ["source_id"]
    )
    return transfers.select("source_id", "target_id", "customer_id", "rating")


def to_observed_entries(target: DataFrame) -> DataFrame:
    """Convert target ratings to candidate entries for the enriched matrix."""
    return get_valid_ratings(target).withColumn("transferred", F.lit(False))


def to_transferred_entries(transfers: DataFrame) -> DataFrame:
    """Convert the output of :func:`transfer_ratings` to candidate entries for the enriched matrix."""
    return transfers.selectExpr(
        "target_id AS product_id", "customer_id", "rating", "true AS transferred"
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep the highest observed rating per product and customer, falling back to the highest transferred rating."""
    max_observed = F.max(F.when(~F.col("transferred"), F.col("rating")))
    aggregates = [
        F.coalesce(max_observed, F.max("rating")).alias("rating"),
        max_observed.isNull().alias("transferred"),
    ]
    return entries.groupBy(*PRODUCT_CELL).agg(*aggregates)


def enrich_target(
    source: DataFrame,
    target: DataFrame,
    is_source: DomainRule | None = None,
    is_target: DomainRule | None = None,
) -> DataFrame:
    """Fill in missing target ratings using each source product's best match, flagging them as ``transferred``."""
    matches = CrossDomainGraph.between(
        source, target, is_source, is_target
    ).best_matches()
    return deduplicate_entries(
        to_observed_entries(target).union(
            to_transferred_entries(transfer_ratings(source, matches))
        )
    )


def cold_start_recommendations(
    source: DataFrame, target: DataFrame, links: int, n: int
) -> DataFrame:
    """Recommend the top ``n`` target products to each customer who has no target ratings.

    Returns ``customer_id, product_id, score, rank``. A product's score is the sum of the positive links to it
    from the sources the customer liked, using only the top ``links`` links of each source.
    """
    positive_links = (
        CrossDomainGraph.between(source, target)
        .strongest_links(links)
        .filter(F.col("link") > 0)
    )
    target_customers = get_valid_ratings(target).select("customer_id").distinct()
    rated = split_join(
        get_valid_ratings(source), target_customers, ["customer_id"], "left_anti"
    )
    rated = rated.groupBy(*PRODUCT_CELL).agg(F.max("rating").alias("rating"))
    liked = rated.filter(F.col("rating") >= LIKED_RATING).withColumnRenamed(
        "product_id", "source_id"
    )
    scores = (
        split_join(liked, positive_links, ["source_id"])
        .groupBy("customer_id", F.col("target_id").alias("product_id"))
        .agg(quantize(F.sum("link")).alias("score"))
        .join(rated, ["customer_id", "product_id"], "left_anti")
    )
    return top_n(scores, ["customer_id"], [F.desc("score"), "product_id"], n)


def hops_to_target(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return ``source_id, hops, target_id`` for the nearest target of every source product.

    One hop connects products rated by the same customer. Ties go to the smallest target id; ``hops`` and
    ``target_id`` are null if no target is reachable.
    """
    memberships = (
        get_valid_ratings(source)
        .union(get_valid_ratings(target))
        .select(*PRODUCT_CELL)
        .toDF("node", "group")
    )
    nearest = find_nearest_goals(memberships, get_distinct_products(target)).toDF(
        "source_id", "hops", "target_id"
    )
    return (
        get_distinct_products(source)
        .toDF("source_id")
        .join(nearest, "source_id", "left")
    )


def strongest_paths_to_target(
    source: DataFrame, target: DataFrame, min_overlap: int
) -> DataFrame:
    """Return ``source_id, target_id, strength`` for the products outside the target domain that have a path into it.

    Paths use only positive similarities based on at least ``min_overlap`` shared customers.
    """
    pairs = similar_pairs(build_pooled_matrix(source, target), min_overlap).filter(
        F.col("sim") > 0
    )
    return strongest_paths(
        add_reverse_edges(pairs), get_distinct_products(target)
    ).toDF("source_id", "target_id", "strength")
