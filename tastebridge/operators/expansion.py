"""Densify a similarity graph with two-hop edges through shared neighbours.

A *hub* with edges to two different nodes generates a candidate edge between them, weighted by the product of
the two edge weights. Both edges must start at the hub; a directed chain through it generates no candidate.
All functions expect edges as returned by ``edges.clean_edges``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebridge.functions.numeric import explode_signs, sign
from tastebridge.operators.demand import may_receive_vote
from tastebridge.operators.edges import (
    EDGE_KEYS,
    add_reverse_edges,
    merge_edges_by_max,
    top_k_edges,
)
from tastebridge.operators.joins import JoinSizeEstimate, split_join, tiled_join
from tastebridge.operators.ranking import outranks, ranking_key, top_n
from tastebridge.sources.scratch import materialize


def two_hop_paths(first: DataFrame, second: DataFrame) -> DataFrame:
    """Join ``(hub, src)`` edges in ``first`` to ``(hub, dst)`` edges in ``second``.

    Returns ``hub, src, dst, sim`` for each path with ``src != dst``.
    """
    left = first.select(F.col("src").alias("hub"), F.col("dst").alias("src"), "sim")
    right = _as_second_hop(second)
    size_estimate = JoinSizeEstimate.measure(
        left, left if first is second else right, ["hub"]
    )
    return _multiply_path_weights(
        tiled_join(left, right, ["hub"], EDGE_KEYS, size_estimate)
    )


def two_hop_similarity(edges: DataFrame) -> DataFrame:
    """Return all two-hop candidate edges as ``hub, src, dst, sim``."""
    edges = materialize(edges)
    return two_hop_paths(edges, edges)


def merge_two_hop(edges: DataFrame) -> DataFrame:
    """Expand once and return each pair's ``direct_sim``, best candidate ``two_hop_sim`` and their maximum ``sim``."""
    edges = materialize(edges)
    return _merged(
        edges, two_hop_paths(edges, edges).filter(F.col("src") < F.col("dst"))
    )


def expansion_round(
    graph: DataFrame, user_item_lists: DataFrame | None = None
) -> DataFrame:
    """Run one expansion round, flagging new edges and edges whose weight increased as ``fresh``.

    Two edges unchanged by the previous round have already contributed their candidate. If the input has the flag,
    only fresh edges are therefore joined to the others (semi-naive evaluation; Bancilhon 1986).

    Given ``user_item_lists`` from ``demand.collect_user_item_lists``, candidates that cannot affect the cases being
    scored are dropped in the task that generates them. The result gives the same scores for those cases as the full
    graph, but must not be used as input to another round.
    """
    graph = materialize(graph)
    if user_item_lists is not None:
        merged = _merged(graph, _relevant_two_hop_candidates(graph, user_item_lists))
    else:
        merged = (
            _merged(graph, _incremental_two_hop_candidates(graph))
            if "fresh" in graph.columns
            else merge_two_hop(graph)
        )
    return merged.select(
        *EDGE_KEYS,
        "sim",
        (~F.col("sim").eqNullSafe(F.col("direct_sim"))).alias("fresh"),
    )


def expand(edges: DataFrame, iterations: int = 1) -> DataFrame:
    """Expand the graph for ``iterations`` rounds or until it converges.

    Each round sets a pair's weight to the signed maximum of its direct edge and its two-hop candidates.
    """
    if iterations < 1:
        return edges
    graph = expansion_round(edges.drop("fresh") if "fresh" in edges.columns else edges)
    for _ in range(iterations - 1):
        graph = materialize(graph)
        if has_converged(graph):
            break
        graph = expansion_round(graph)
    return graph.drop("fresh")


def has_converged(graph: DataFrame) -> bool:
    """Return whether a round's materialized result has no changed edges, meaning it is a fixed point."""
    return "fresh" in graph.columns and graph.filter("fresh").isEmpty()


def expand_pruned(edges: DataFrame, iterations: int, k: int) -> DataFrame:
    """Expand ``iterations`` times, keeping each node's top ``k`` edges after each round, and add their ``rank``.

    Equivalent to expanding fully and then pruning, at a cost linear in the number of edges.
    """
    if iterations < 1 or k < 1:
        return top_k_edges(expand(edges, iterations), k)
    for _ in range(iterations):
        edges = materialize(edges.select(*EDGE_KEYS, "sim"))
        edges = top_k_edges(
            merge_edges_by_max(edges, leading_offers(edges, top_hub_edges(edges, k))), k
        )
    return edges


def top_hub_edges(edges: DataFrame, k: int) -> DataFrame:
    """Return ``hub, side, dst, onward, place`` for the edges that can be the second hop of a top-``k`` path.

    A first hop with a positive weight (``side`` 1) scores highest with the hub's largest weights, and a
    negative one with its smallest. With weight 0, all products tie and the smallest ids rank first.
    Keeps ``k + 1`` edges per hub and side, because a path cannot return to its source node.
    """
    edges_by_sign = _as_second_hop(edges).withColumn("side", explode_signs())
    top_edges = top_n(
        edges_by_sign,
        ["hub", "side"],
        [(F.col("side") * F.col("onward")).desc(), "dst"],
        k + 1,
    )
    return top_edges.withColumnRenamed("rank", "place")


def leading_offers(first: DataFrame, leaders: DataFrame, *kept: str) -> DataFrame:
    """Like :func:`two_hop_paths`, but restrict the second hop to each hub's top edges in ``leaders``."""
    first_hops = first.select(
        F.col("src").alias("hub"), F.col("dst").alias("src"), "sim", *kept
    )
    return _multiply_path_weights(
        split_join(
            first_hops.withColumn("side", sign(F.col("sim"))), leaders, ["hub", "side"]
        ),
        *kept,
    )


def bounded_offers(
    first: DataFrame, leaders: DataFrame, floors: DataFrame
) -> DataFrame:
    """Return the candidates from :func:`leading_offers` that outrank their source node's ``floor``, if it has one.

    The floor is a ``ranking.ranking_key``. Weights must lie between -1 and 1, so that a path's magnitude is bounded
    by that of its first hop. First hops whose absolute weight is below the floor are pruned (branch and bound).
    Those equal to the floor are kept because they could still win the tie-break.
    """
    first_hops = split_join(first, floors.toDF("dst", "floor"), ["dst"], "left")
    is_below_floor = F.abs("sim") < -F.col("floor.shortfall")
    candidates = leading_offers(
        first_hops.filter(~is_below_floor.eqNullSafe(True)), leaders, "floor"
    )
    return candidates.filter(outranks(ranking_key("sim", "dst"), F.col("floor"))).drop(
        "floor"
    )


def _incremental_two_hop_candidates(graph: DataFrame) -> DataFrame:
    """Return one candidate (``src < dst``, ``sim``) per pair of a hub's edges in which at least one is fresh."""
    fresh_edges = graph.filter("fresh").selectExpr("src AS hub", "dst AS src", "sim")
    joined = tiled_join(
        fresh_edges,
        graph.selectExpr("src AS hub", "dst", "sim AS onward", "fresh"),
        ["hub"],
        EDGE_KEYS,
    )
    candidates = _multiply_path_weights(
        joined.filter(~F.col("fresh") | (F.col("src") < F.col("dst")))
    )
    return candidates.select(
        F.least(*EDGE_KEYS).alias("src"), F.greatest(*EDGE_KEYS).alias("dst"), "sim"
    )


def _relevant_two_hop_candidates(
    graph: DataFrame, user_item_lists: DataFrame
) -> DataFrame:
    """Return the candidates (``src < dst``, ``sim``) that link a user being scored to a rater of a requested item."""
    edges = graph.selectExpr("src AS hub", "dst AS user_id", "sim")
    edges_with_items = split_join(edges, user_item_lists, ["user_id"])
    raters = edges_with_items.selectExpr("hub", "user_id AS src", "sim", "rated")
    query_users = edges_with_items.filter("NOT array_size(asked) <=> 0").selectExpr(
        "hub", "user_id AS dst", "sim AS onward", "asked"
    )
    joined = tiled_join(
        raters,
        query_users,
        ["hub"],
        EDGE_KEYS,
        JoinSizeEstimate.measure(edges, edges, ["hub"]),
    )
    candidates = _multiply_path_weights(
        joined.filter(may_receive_vote("asked", "rated"))
    )
    return candidates.select(
        F.least(*EDGE_KEYS).alias("src"), F.greatest(*EDGE_KEYS).alias("dst"), "sim"
    )


def _merged(edges: DataFrame, offers: DataFrame) -> DataFrame:
    """Merge direct edges with two-hop candidates, keeping the maximum similarity per pair.

    Candidates are symmetric, so only those with ``src < dst`` are shuffled, along with the edges in both directions.
    """
    is_ascending = F.col("src") <= F.col("dst")
    direct = edges.select(
        F.least(*EDGE_KEYS).alias("src"),
        F.greatest(*EDGE_KEYS).alias("dst"),
        F.when(is_ascending, F.col("sim")).alias("direct_sim"),
        F.when(~is_ascending, F.col("sim")).alias("reverse_sim"),
    )
    combined = direct.unionByName(
        offers.selectExpr(*EDGE_KEYS, "sim AS two_hop_sim"), allowMissingColumns=True
    )
    max_exprs = [
        F.max(name).alias(name) for name in ("direct_sim", "reverse_sim", "two_hop_sim")
    ]
    merged = add_reverse_edges(
        combined.groupBy(*EDGE_KEYS).agg(*max_exprs), ("direct_sim", "reverse_sim")
    ).drop("reverse_sim")
    return merged.withColumn("sim", F.greatest("direct_sim", "two_hop_sim")).filter(
        F.col("sim").isNotNull()
    )


def _as_second_hop(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("hub"), "dst", F.col("sim").alias("onward"))


def _multiply_path_weights(paths: DataFrame, *kept: str) -> DataFrame:
    product = F.col("sim") * F.col("onward") + 0.0
    return paths.filter(F.col("src") != F.col("dst")).select(
        "hub", *EDGE_KEYS, product.alias("sim"), *kept
    )
