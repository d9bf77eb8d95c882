"""User-user similarities and nearest neighbors.

Every metric is the cosine over the items that two users both rated, rounded to 9 decimals. The metrics
differ in how the ratings are centered first. Similarity is undefined for a pair with a zero norm.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebridge.functions.numeric import cosine, is_finite, quantize
from tastebridge.operators.blocs import (
    build_cohort_lists,
    compute_cohort_votes,
    compute_self_vote_corrections,
)
from tastebridge.operators.circles import MatrixLayout
from tastebridge.operators.crowd import ImpliedGraph
from tastebridge.operators.demand import collect_user_item_lists, may_receive_vote
from tastebridge.operators.edges import (
    EDGE_KEYS,
    NodeSet,
    all_nodes,
    add_reverse_edges,
    check_neighbor_count,
    nodes_in,
    top_k_edges,
)
from tastebridge.operators.joins import JoinSizeEstimate, split_join, tiled_join
from tastebridge.operators.matrix import (
    AnchoredMatrix,
    RatingMatrix,
    centered_cell,
    cell_polarity,
    pair_terms,
    aggregate_cells,
)
from tastebridge.operators.perfect import perfect_neighbors
from tastebridge.operators.products import PAIRS_PER_CIRCLE, block_join_aggregate
from tastebridge.operators.ranking import top_n
from tastebridge.operators.ratings import CELL_KEYS, mean_ratings, usable
from tastebridge.operators.scoring import (
    vote_columns,
    contributors,
    corrected_vote_terms,
    aggregate_vote_score,
    vote_terms,
)
from tastebridge.operators.tiled_crowd import TiledImpliedGraph
from tastebridge.operators.vicinity import NeighborhoodBlocks, cast_to_matrix_id_types
from tastebridge.sources.scratch import materialize

# Shuffling and materializing one pair costs about as much as ranking this many pairs within a task.
_LISTED_PAIR_COST = 100
# Finding the pairs that the cases need shuffles about this many rows per cell.
_DEMAND_COST = 4


class Metric(StrEnum):
    COSINE = "cosine"
    PEARSON = "pearson"
    ADJUSTED_COSINE = "adjusted_cosine"

    @property
    def center_on(self) -> str | None:
        """The id column to mean-center by. The mean covers all of an id's ratings, not only the co-rated ones."""
        return {Metric.PEARSON: "user_id", Metric.ADJUSTED_COSINE: "item_id"}.get(self)

    def matrix(
        self, ratings: DataFrame, raw_cells: DataFrame | None = None
    ) -> RatingMatrix:
        return RatingMatrix.of(ratings, self.center_on, raw_cells)


def with_similarity(sums: DataFrame) -> DataFrame:
    """Replace the pair sums with the exact ``cosine`` and the rounded ``sim``, dropping undefined pairs."""
    exact_cosine = cosine(F.col("dot"), F.col("sq_src"), F.col("sq_dst"))
    valid_pairs = sums.withColumn("cosine", exact_cosine).filter(
        is_finite(F.col("cosine"))
    )
    return valid_pairs.withColumn("sim", quantize(F.col("cosine"))).drop(
        "pairs", "dot", "sq_src", "sq_dst"
    )


@dataclass(frozen=True)
class SimilarityGraph:
    """The complete similarity graph, represented so that hot items do not cause a quadratic number of rows.

    ``pairs`` holds each explicit edge once, as ``src < dst`` with ``overlap``, ``cosine`` and ``sim``. If hot items
    would account for most pairs, pairs of users who share only hot items are omitted.
    Their ``anchors`` imply those edges, and every method accounts for them: scoring through
    :mod:`blocs`, and ranking through :mod:`crowd` if ``single_anchor`` is set or :mod:`tiled_crowd` otherwise.
    Until it is materialized, the graph keeps its ``source`` so that scoring can aggregate only the pairs it needs.
    Scoring reuses ``vicinities``, the neighborhood blocks precomputed for its cases, if provided.
    """

    pairs: DataFrame
    anchors: DataFrame | None = None
    single_anchor: bool = False
    source: AnchoredMatrix | RatingMatrix | None = None
    vicinities: NeighborhoodBlocks | None = None

    @classmethod
    def of(cls, matrix: RatingMatrix) -> SimilarityGraph:
        """Build the graph with the anchor count that minimizes ranking cost."""
        graph = cls.for_scoring(matrix, anchors_for_ranking(matrix))
        return graph if graph.anchors is None else graph.stored()

    @classmethod
    def for_scoring(
        cls,
        matrix: RatingMatrix,
        max_anchors: int | None = None,
        users: DataFrame | None = None,
    ) -> SimilarityGraph:
        """Build the graph with up to ``max_anchors`` per user; ``None`` (no limit) gives the fewest explicit pairs.

        If ``users`` is given, the graph is complete only for edges incident to those users.
        """
        source = (
            AnchoredMatrix.of(matrix.cells, matrix.size, max_anchors)
            if matrix.size.lopsided
            else matrix
        )
        pairs = with_similarity(source.pair_sums(users))
        if users is not None:
            pairs = pairs.withColumns(
                {"src": F.least(*EDGE_KEYS), "dst": F.greatest(*EDGE_KEYS)}
            )
        if source is matrix:
            return cls(pairs, source=matrix if users is None else None)
        return cls(
            pairs,
            source.anchors,
            1 in (max_anchors, matrix.size.crowded_keys),
            source if users is None else None,
        )

    def crowd(self, full_trust: int = 1) -> ImpliedGraph | TiledImpliedGraph | None:
        """Return the implied graph, if any. Its rankings discount edges with an overlap below ``full_trust``."""
        if self.anchors is None:
            return None
        explicit_pairs = self.pairs.filter(F.col("implied").isNotNull()).select(
            *EDGE_KEYS
        )
        if not self.single_anchor:
            return TiledImpliedGraph(self.anchors, explicit_pairs, full_trust)
        anchor = F.col("anchors")[0]
        members = self.anchors.select(
            "user_id",
            anchor["item_id"].alias("anchor"),
            cell_polarity(anchor).alias("lean"),
        )
        return ImpliedGraph(members.dropna(), explicit_pairs)

    def stored(self) -> SimilarityGraph:
        """Return a materialized copy of the graph for repeated use."""
        pairs = self.pairs
        if self._suits_vicinities() and (blocks := NeighborhoodBlocks.of(self.source)):
            pairs = (
                blocks.edges().filter(F.col("src") < F.col("dst")).select(pairs.columns)
            )
        return replace(self, pairs=materialize(pairs), source=None)

    def listed_edges(self) -> DataFrame:
        return add_reverse_edges(
            self.pairs.select(*EDGE_KEYS, "overlap", "cosine", "sim")
        )

    def candidates(
        self,
        k: int,
        targets: NodeSet = all_nodes,
        every_side: bool = False,
        full_trust: int = 1,
        starts: NodeSet = all_nodes,
    ) -> DataFrame:
        """Return candidate edges from ``starts`` to ``targets``, including each source node's ``k`` strongest.

        Edge strength is the similarity, scaled by ``overlap / full_trust`` if the overlap is below ``full_trust``.
        With ``every_side``, also include each node's ``k`` weakest edges and its edges to the ``k`` smallest ids.
        """
        explicit_edges = starts(targets(self.listed_edges(), "dst"), "src")
        if self.anchors is None:
            return explicit_edges
        implied_edges = self.crowd(full_trust).leading_edges(
            k, targets, every_side, starts
        )
        return explicit_edges.unionByName(
            implied_edges.withColumn("sim", quantize(F.col("cosine")))
        )

    def nearest(self, k: int, starts: NodeSet = all_nodes) -> DataFrame:
        """Return ``src, dst, sim, rank`` for each source's top ``k`` signed similarities; ``k`` must be positive."""
        return top_n(
            self.candidates(k, starts=starts).select(*EDGE_KEYS, "sim"),
            ["src"],
            [F.desc("sim"), "dst"],
            k,
        )

    def contributors(self, cases: DataFrame, matrix: RatingMatrix) -> DataFrame:
        """Compute ``scoring.contributors`` over the explicit edges."""
        if self.source is matrix and self.vicinities:
            return replace(self.vicinities, matrix=matrix).contributors(
                cast_to_matrix_id_types(matrix, cases).distinct()
            )
        if self.source is matrix and self._suits_vicinities():
            query_cells = materialize(cast_to_matrix_id_types(matrix, cases).distinct())
            if blocks := NeighborhoodBlocks.of(matrix, asked=query_cells):
                return blocks.contributors(query_cells)
        return contributors(
            cases, matrix, self._pairs_heard_by(cases, matrix), undirected=True
        )

    def votes(self, cases: DataFrame, matrix: RatingMatrix) -> DataFrame:
        """Return ``user_id, item_id`` and ``scoring.vote_terms`` rows that sum to each case's votes over all edges."""
        contributions = self.contributors(cases, matrix)
        if self.anchors is None:
            return contributions.withColumns(vote_terms(F.col("sim"))).select(
                *CELL_KEYS, *vote_columns()
            )
        anchored_cases = split_join(
            cases.select(*CELL_KEYS).distinct(), self.anchors, ["user_id"]
        )
        explicit_votes = contributions.withColumns(corrected_vote_terms()).select(
            *CELL_KEYS, *vote_columns()
        )
        implied_votes = compute_cohort_votes(
            anchored_cases, build_cohort_lists(matrix, self.anchors)
        )
        return explicit_votes.union(implied_votes).union(
            compute_self_vote_corrections(
                anchored_cases.join(matrix.cells, list(CELL_KEYS))
            )
        )

    def scores(self, cases: DataFrame, matrix: RatingMatrix) -> DataFrame:
        """Compute ``scoring.weighted_scores`` over all edges."""
        return (
            self.votes(cases, matrix)
            .groupBy(*CELL_KEYS)
            .agg(aggregate_vote_score(vote_columns()).alias("score"))
        )

    def nearest_raters(
        self, cases: DataFrame, matrix: RatingMatrix, k: int
    ) -> DataFrame:
        """For each case, return the ``k`` raters of its item with the highest positive similarity to its user."""
        raters = contributors(cases, matrix, self.pairs, undirected=True).select(
            *CELL_KEYS, "rater", "n", "total", "sim"
        )
        if self.anchors is not None:
            raters = raters.unionByName(self.crowd().leading_raters(cases, matrix, k))
        return top_n(
            raters.filter(F.col("sim") > 0), CELL_KEYS, [F.desc("sim"), "rater"], k
        )

    def _suits_vicinities(self) -> bool:
        return isinstance(self.source, RatingMatrix) and NeighborhoodBlocks.pay_off(
            self.source
        )

    def _pairs_heard_by(self, cases: DataFrame, matrix: RatingMatrix) -> DataFrame:
        """Return a superset of the explicit pairs in which one user rated an item to be scored for the other."""
        explicit_pair_count = matrix.size.pairs - matrix.size.crowded_pairs
        if (
            not isinstance(self.source, AnchoredMatrix)
            or explicit_pair_count <= _DEMAND_COST * matrix.cell_count
        ):
            return self.pairs
        item_lists = collect_user_item_lists(cases, matrix.cells)
        rated_count = F.array_size("rated")
        payload_size = (
            item_lists.agg(
                F.sum(rated_count * (rated_count + F.array_size("asked")))
            ).first()[0]
            or 0
        )
        # Each cell gets a copy of its user's item lists, so pruning only helps if they are shorter than the rater lists.
        if payload_size > explicit_pair_count:
            return self.pairs
        source = replace(
            self.source,
            cells=materialize(split_join(self.source.cells, item_lists, ["user_id"])),
        )
        is_needed = may_receive_vote("src_asked", "dst_rated") | may_receive_vote(
            "dst_asked", "src_rated"
        )
        return with_similarity(source.pair_sums(only_if=is_needed))


def anchors_for_ranking(matrix: RatingMatrix) -> int | None:
    """Choose the anchor limit for ranking: 1 if the hottest item dominates the rest, otherwise ``None`` (no limit).

    One anchor ranks that item's raters in linear time but enumerates all other hot pairs; ``None`` searches tiles instead.
    """
    size = matrix.size
    return (
        None
        if (size.crowded_pairs - size.peak_pairs) * _LISTED_PAIR_COST
        > size.crowded_pairs
        else 1
    )


def co_rating_stats(ratings: DataFrame) -> DataFrame:
    """Compute ``pairs, dot, sq_src, sq_dst`` from raw ratings for each ordered pair of users who share an item."""
    return add_reverse_edges(
        RatingMatrix.of(ratings).finished_sums().drop("overlap"), ("sq_src", "sq_dst")
    )


def similar_pairs(matrix: RatingMatrix, min_overlap: int = 1) -> DataFrame:
    """Return ``overlap`` and ``sim`` for all pairs ``src < dst`` that share at least ``min_overlap`` items."""
    return with_similarity(matrix.overlapping_pair_sums(min_overlap)).select(
        *EDGE_KEYS, "overlap", "sim"
    )


def similarities(
    ratings: DataFrame, metric: Metric | str = Metric.PEARSON
) -> DataFrame:
    """Return every edge of the similarity graph, in both directions.

    The output size is quadratic in the number of raters per item. Models use :class:`SimilarityGraph` instead.
    """
    return add_reverse_edges(
        similar_pairs(Metric(metric).matrix(ratings)).drop("overlap")
    )


def similarities_by_metric(ratings: DataFrame) -> DataFrame:
    """Compute one column per metric (null if undefined) for each ordered pair sharing an item, in a single self-join."""
    cells = aggregate_cells(ratings)
    for key in CELL_KEYS:
        cells = split_join(
            cells,
            mean_ratings(ratings, key).select(key, F.col("mean").alias(f"{key}_mean")),
            [key],
        )

    def center_values(metric: Metric, endpoint: str):
        mean = (
            F.col(f"{endpoint}_{metric.center_on}_mean")
            if metric.center_on
            else F.lit(0.0)
        )
        return centered_cell(mean, prefix=f"{endpoint}_")

    def aggregate_similarity(metric: Metric):
        terms = pair_terms(*(center_values(metric, endpoint) for endpoint in EDGE_KEYS))
        return quantize(
            cosine(*(F.sum(terms[name]) for name in ("dot", "sq_src", "sq_dst")))
        ).alias(metric.value)

    # Shuffle raw cells and center them after the join: they compress far better than three sets of deviations.
    cells = materialize(cells)
    left, right = (
        cells.toDF(
            endpoint, "item_id", *(f"{endpoint}_{name}" for name in cells.columns[2:])
        )
        for endpoint in EDGE_KEYS
    )
    join_size = JoinSizeEstimate.measure(cells, cells, ["item_id"])
    is_ascending = F.col("src") < F.col("dst")
    if join_size.pairs > PAIRS_PER_CIRCLE:
        clusters = MatrixLayout.of(cells).circles(
            "user_id", 2, "paths", PAIRS_PER_CIRCLE
        )
        left = split_join(
            left, materialize(clusters.selectExpr("user_id AS src", "circle")), ["src"]
        )
    return add_reverse_edges(
        block_join_aggregate(
            left,
            right,
            "item_id",
            EDGE_KEYS,
            list(map(aggregate_similarity, Metric)),
            is_ascending,
            join_size,
        )
    )


def top_k_neighbors(
    ratings: DataFrame, metric: Metric | str = Metric.PEARSON, k: int = 0
) -> DataFrame:
    """Return ``src, dst, sim, rank`` for each user's top ``k`` neighbors (0 for all), breaking ties by smallest id."""
    check_neighbor_count(k)
    if not k:
        return top_k_edges(similarities(ratings, metric), k)
    matrix = Metric(metric).matrix(ratings)
    return (
        _top_k_with_hot_items(matrix, k)
        if matrix.size.lopsided
        else SimilarityGraph.of(matrix).nearest(k)
    )


def _top_k_with_hot_items(matrix: RatingMatrix, k: int) -> DataFrame:
    """Resolve most users from ties at similarity 1 (see :mod:`perfect`), then build and rank the graph for the rest."""
    resolved_users = materialize(perfect_neighbors(matrix, k))
    exploded = resolved_users.select("user_id", F.posexplode("neighbors"))
    perfect_edges = exploded.selectExpr(
        "user_id AS src", "col AS dst", "1D AS sim", "pos + 1 AS rank"
    )
    nonzero_users = (
        matrix.cells.filter(F.col("squares") > 0).select("user_id").distinct()
    )
    remaining_users = materialize(
        nonzero_users.join(resolved_users, "user_id", "left_anti")
    )
    if remaining_users.isEmpty():
        return perfect_edges
    graph = SimilarityGraph.for_scoring(
        matrix, anchors_for_ranking(matrix), remaining_users
    ).stored()
    return perfect_edges.unionByName(graph.nearest(k, nodes_in(remaining_users)))


def top_k_with_min_overlap(
    matrix: RatingMatrix,
    k: int,
    min_overlap: int,
    positive_only: bool = False,
    vicinities: NeighborhoodBlocks | None = None,
) -> DataFrame:
    """Return each user's top ``k`` neighbors among users who share at least ``min_overlap`` items with them.

    Pass the matrix's neighborhood blocks as ``vicinities`` to avoid recomputing them.
    """
    if vicinities is None and NeighborhoodBlocks.pay_off(matrix):
        vicinities = NeighborhoodBlocks.of(matrix)
    if vicinities:
        edges = vicinities.edges(min_overlap).drop("cosine")
    else:
        edges = add_reverse_edges(similar_pairs(matrix, min_overlap))
    return top_k_edges(edges.filter(F.col("sim") > 0) if positive_only else edges, k)


def overlap_weighted_neighbors(
    matrix: RatingMatrix, k: int, full_trust: int
) -> DataFrame:
    """Return each user's top ``k`` neighbors by ``weight``: similarity, discounted below ``full_trust`` shared items.

    This is the significance weighting of Herlocker et al. (SIGIR 1999).
    """
    weight = quantize(
        F.col("cosine") * F.least("overlap", F.lit(full_trust)) / full_trust
    )
    candidates = SimilarityGraph.of(matrix).candidates(k, full_trust=full_trust)
    return top_n(
        candidates.select(*EDGE_KEYS, "overlap", weight.alias("weight")),
        ["src"],
        [F.desc("weight"), "dst"],
        k,
    )


def full_vector_cosine_pairs(ratings: DataFrame, threshold: float) -> DataFrame:
    """Return ``sim`` for the pairs ``src < dst`` whose full rating vectors have a cosine of at least ``threshold``.

    Unrated cells count as 0, and repeated ratings are averaged.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    values = (
        usable(ratings)
        .groupBy(*CELL_KEYS)
        .agg(F.avg("rating").alias("value"))
        .filter(F.col("value") != 0)
    )
    norms = values.groupBy("user_id").agg(
        F.sqrt(F.sum(F.col("value") ** 2)).alias("norm")
    )
    normalized = F.try_divide("value", "norm")
    cells = split_join(values, norms, ["user_id"]).withColumns(
        {"n": F.lit(1), "total": normalized, "squares": normalized * normalized}
    )
    matrix = RatingMatrix(materialize(cells.drop("value", "norm")))
    dot_products = (
        _dot_products_with_hot_items(matrix, threshold)
        if matrix.size.lopsided
        else matrix.pair_sums()
    )
    return dot_products.select(*EDGE_KEYS, quantize(F.col("dot")).alias("sim")).filter(
        F.col("sim") >= threshold
    )


def _dot_products_with_hot_items(
    unit_vectors: RatingMatrix, threshold: float
) -> DataFrame:
    """Return ``src, dst, dot`` for a superset of the pairs that reach ``threshold``.

    Unit vectors that share only their anchor can reach it only if both magnitudes in that coordinate do.
    """
    anchored = AnchoredMatrix.of(unit_vectors.cells, unit_vectors.size, count=1)
    eligible_anchors = anchored.anchors.select("user_id", F.inline("anchors")).filter(
        quantize(F.abs("total")) >= threshold
    )
    left, right = (
        eligible_anchors.select(*CELL_KEYS, "total").toDF(
            endpoint, "item_id", f"{endpoint}_total"
        )
        for endpoint in EDGE_KEYS
    )
    product = F.col("src_total") * F.col("dst_total")
    anchor_pairs = tiled_join(left, right, ["item_id"], EDGE_KEYS).filter(
        F.col("src") < F.col("dst")
    )
    anchor_products = anchor_pairs.filter(quantize(product) >= threshold).select(
        *EDGE_KEYS, product.alias("on_anchor")
    )
    return (
        anchored.pair_sums()
        .join(anchor_products, list(EDGE_KEYS), "full")
        .withColumn("dot", F.coalesce("dot", "on_anchor"))
    )


def similarity_percentiles(edges: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return ``percent, sim`` for percentiles 1-99, with relative rank error up to ``1 / accuracy``; empty if no edges."""
    fractions = [percent / 100 for percent in range(1, 100)]
    percentiles = edges.agg(
        F.percentile_approx("sim", fractions, accuracy).alias("sims")
    ).select(F.posexplode("sims"))
    return percentiles.select(
        (F.col("pos") + 1).alias("percent"), F.col("col").alias("sim")
    )
