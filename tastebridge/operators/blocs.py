"""Aggregate weighted votes among the raters of hot items without shuffling or materializing user pairs.

When two users share only anchor items (see ``matrix.AnchoredMatrix``), their similarity depends only on their anchor
cells. An item's raters with identical anchor cells are therefore grouped into one *cohort*, and the query users for
that item with identical anchor cells into one *audience*. With a single hot item, there are only a few of each.

With several hot items, few users have identical anchor cells. Each item's audiences and cohorts are therefore split
into pages, and each pair of pages forms a tile. A task computes a tile's similarities by matrix multiplication,
multiplies them by the cohorts' ratings, and returns one sum per audience.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastebridge.operators.dense import PAIRS_PER_BATCH, implied_similarities
from tastebridge.operators.joins import split_join, tiled_join
from tastebridge.operators.matrix import (
    RatingMatrix,
    implied_similarity,
    cell_polarity,
    explode_anchors,
    with_anchor_sums,
)
from tastebridge.operators.pages import ListLookup, PagedLists
from tastebridge.operators.ratings import CELL_KEYS
from tastebridge.operators.scoring import sum_aggregates, vote_terms
from tastebridge.session import tile_rows
from tastebridge.sources.scratch import materialize

# Tile side length, in units of ``tile_rows``. A pair costs far less in a matrix multiplication than in a join.
_TILE_SIDE = 4
_VOTE_SCHEMA = "weighted double, weight double, voters bigint"


def build_cohort_lists(matrix: RatingMatrix, anchors: DataFrame) -> PagedLists:
    """Build each item's paged list of cohorts: ``src_anchors`` with the members' summed ``n`` and ``total``."""
    return PagedLists.of(
        _build_cohorts(matrix, _normalize_single_anchors(anchors)),
        _TILE_SIDE * tile_rows(anchors.sparkSession),
    )


def compute_cohort_votes(queries: DataFrame, cohorts: PagedLists) -> DataFrame:
    """Compute the votes for each distinct ``user_id, item_id, anchors``, assuming users share only anchors.

    A user who rated the queried item is counted in one of its cohorts; :func:`compute_self_vote_corrections`
    cancels that self-vote.
    """
    queries = materialize(_normalize_single_anchors(queries))
    audience_keys = ["item_id", "anchors"]
    audiences = queries.groupBy(*audience_keys).agg(F.min("user_id").alias("audience"))
    audiences = materialize(audiences.select("item_id", "audience", "anchors"))
    requests = materialize(
        PagedLists.of(
            audiences, _TILE_SIDE * tile_rows(queries.sparkSession)
        ).pages.drop("page")
    )
    lookup = ListLookup(cohorts, requests)
    vote_schema = StructType.fromDDL(_VOTE_SCHEMA)
    tiles = lookup.pages(lookup.locate(requests))
    partial_sums = tiles.mapInArrow(
        _compute_tile_votes,
        StructType([*audiences.drop("anchors").schema, *vote_schema]),
    )
    totals = partial_sums.groupBy("item_id", "audience").agg(
        *(F.sum(name).alias(name) for name in vote_schema.names)
    )
    return split_join(
        queries, totals.join(audiences, ["item_id", "audience"]), audience_keys
    ).select(*CELL_KEYS, *vote_schema.names)


def compute_self_vote_corrections(rated_cells: DataFrame) -> DataFrame:
    """Return negated votes that remove each user from their own cohort, given cells with the user's ``anchors``."""
    negated_terms = [
        (-value).alias(name) for name, value in vote_terms(F.col("sim")).items()
    ]
    return with_self_similarity(rated_cells).select(*CELL_KEYS, *negated_terms)


def with_self_similarity(users: DataFrame) -> DataFrame:
    """Add ``sim``, each row's similarity to a user with identical ``anchors``."""
    self_pairs = users.withColumns(
        {f"{endpoint}_anchors": F.col("anchors") for endpoint in ("src", "dst")}
    )
    return _with_sim(with_anchor_sums(self_pairs))


def compute_audience_votes(
    matrix: RatingMatrix, anchors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute the votes of :func:`compute_cohort_votes` for all items, per audience rather than per user.

    Returns the ``user_id`` to ``audience`` mapping, where an audience is identified by its smallest member id,
    and the votes for each ``audience, item_id``.
    """
    members = _normalize_single_anchors(anchors).toDF("user_id", "dst_anchors")
    audiences = materialize(
        members.groupBy("dst_anchors").agg(F.min("user_id").alias("audience"))
    )
    pairs = _join_cohorts(
        audiences, _build_cohorts(matrix, members), "audience", [], matrix
    )
    return (
        split_join(members, audiences, ["dst_anchors"]).drop("dst_anchors"),
        pairs.groupBy("audience", "item_id").agg(
            *sum_aggregates(vote_terms(F.col("sim")))
        ),
    )


def compute_cohort_effects(
    cases: DataFrame,
    matrix: RatingMatrix,
    anchors: DataFrame,
    effects: Mapping[str, Column],
) -> DataFrame:
    """Return rows that sum to each ``rater``'s ``effects`` over all cases, assuming users share only anchors.

    An effect is an expression over the columns of a case and the ``sim``, ``n`` and ``total`` of one rater. Raters
    with identical anchors and an identical cell for the item have equal effects, which are computed once.
    """
    anchors = _normalize_single_anchors(anchors)
    queries = materialize(
        split_join(cases, anchors.toDF("user_id", "dst_anchors"), ["user_id"])
    )
    cohort_keys = ["item_id", "src_anchors", "n", "total"]
    raters = split_join(
        matrix.raters(), anchors.toDF("rater", "src_anchors"), ["rater"]
    )
    pairs = _join_cohorts(
        queries,
        materialize(raters.select(*cohort_keys).distinct()),
        "user_id",
        ["item_id"],
        matrix,
    )
    rater_effects = split_join(
        raters, pairs.groupBy(*cohort_keys).agg(*sum_aggregates(effects)), cohort_keys
    ).select("rater", *effects)
    self_pairs = with_self_similarity(
        queries.withColumnRenamed("dst_anchors", "anchors").join(
            matrix.cells, list(CELL_KEYS)
        )
    )
    return rater_effects.union(
        self_pairs.select("user_id", *(-effect for effect in effects.values()))
    )


def _compute_tile_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sums = []
        for tile in zip(
            *(batch[name] for name in ("anchors", "src_anchors", "n", "total"))
        ):
            audiences, cohorts, n, total = (page.values for page in tile)
            n = n.to_numpy().astype(float)
            total = total.to_numpy()
            for _, sims in implied_similarities(
                audiences, cohorts, max(PAIRS_PER_BATCH // len(cohorts), 1)
            ):
                sims[~np.isfinite(sims)] = 0
                sums.append([sims @ total, np.abs(sims) @ n, (sims != 0) @ n])
        weighted, weight, voters = np.concatenate(sums, axis=1)
        tile_indices = np.repeat(
            np.arange(len(batch)), batch["audience"].value_lengths()
        )
        keys = {
            "item_id": batch["item_id"].take(tile_indices),
            "audience": batch["audience"].flatten(),
        }
        yield pa.record_batch(
            keys
            | {
                "weighted": weighted,
                "weight": weight,
                "voters": voters.astype(np.int64),
            }
        )


def _build_cohorts(matrix: RatingMatrix, anchors: DataFrame) -> DataFrame:
    raters = split_join(
        matrix.cells, anchors.toDF("user_id", "src_anchors"), ["user_id"]
    )
    cohorts = raters.groupBy("item_id", "src_anchors")
    return materialize(
        cohorts.agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )


def _join_cohorts(
    queries: DataFrame,
    cohorts: DataFrame,
    query_col: str,
    join_keys: Sequence[str],
    matrix: RatingMatrix,
) -> DataFrame:
    """Join each query to the cohorts that match on ``join_keys`` and share an anchor with it, adding ``sim``."""
    sides = explode_anchors(queries, "dst_anchors"), explode_anchors(
        cohorts, "src_anchors"
    )
    first_shared_anchor = F.get(
        F.array_intersect("src_anchors.item_id", "dst_anchors.item_id"), 0
    )
    pairs = tiled_join(*sides, [*join_keys, "anchor"], (query_col, "src_anchors"))
    return _with_sim(
        with_anchor_sums(
            pairs.filter(F.col("anchor") == first_shared_anchor),
            matrix.size.crowded_keys,
        )
    )


def _with_sim(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("sim", implied_similarity(F.col("shared")))


def _normalize_single_anchors(users: DataFrame) -> DataFrame:
    """Reduce each single-anchor user's cell to its polarity, so that nearly all such users fall into a few groups."""
    first_anchor = F.col("anchors")[0]
    unit_cell = first_anchor.withField("n", F.lit(1).cast("bigint")).withField(
        "squares", F.lit(1.0)
    )
    normalized = F.array(
        unit_cell.withField("total", F.zeroifnull(cell_polarity(first_anchor)))
    )
    return users.withColumn(
        "anchors",
        F.when(F.size("anchors") == 1, normalized).otherwise(F.col("anchors")),
    )
