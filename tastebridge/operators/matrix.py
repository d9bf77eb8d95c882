"""The sparse rating matrix and the sums over co-rated items used to compute all similarities."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.functions.arrays import let
from tastebridge.functions.numeric import cosine, deviation, power_of_two, quantize
from tastebridge.operators.joins import JoinSizeEstimate, split_join, tiled_join
from tastebridge.operators.products import block_join_aggregate
from tastebridge.operators.ranking import top_n
from tastebridge.operators.ratings import CELL_KEYS, mean_ratings, usable
from tastebridge.session import tile_rows
from tastebridge.sources.scratch import materialize

Cell = Column | Mapping[str, Column]

_MEASURES = ("n", "total", "squares")
_SUM_TYPES = {
    "overlap": "bigint",
    "pairs": "bigint",
    "dot": "double",
    "sq_src": "double",
    "sq_dst": "double",
}
_SIGNATURE_WORDS = 4
_UNROLLED_ANCHORS = 4


def aggregate_cells(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings per cell into a count ``n``, sum ``total`` and sum of squared deviations ``scatter``.

    Repeated ratings of a cell all count, but enter every join as a single row.
    """
    n = F.count("*")
    rating = F.col("rating").cast("double")
    measures = [
        n.alias("n"),
        F.sum(rating).alias("total"),
        (F.var_pop(rating) * n).alias("scatter"),
    ]
    return usable(ratings).groupBy(*CELL_KEYS).agg(*measures)


def centered_cell(mean: Column, prefix: str = "") -> dict[str, Column]:
    """Return a raw cell's ``n``, ``total`` and sum of ``squares`` after subtracting ``mean`` from each rating."""
    n, total, scatter = (F.col(prefix + name) for name in ("n", "total", "scatter"))
    total = deviation(total, n * mean)
    return {"n": n, "total": total, "squares": scatter + total * total / n}


def pair_terms(src: Cell, dst: Cell) -> dict[str, Column]:
    """Return one co-rated item's contribution to a user pair's sums, over all pairs of their ratings of it."""
    return {
        "overlap": F.when(
            src["n"].isNotNull() & dst["n"].isNotNull(), F.lit(1).cast("bigint")
        ),
        "pairs": src["n"] * dst["n"],
        "dot": src["total"] * dst["total"],
        "sq_src": src["squares"] * dst["n"],
        "sq_dst": dst["squares"] * src["n"],
    }


def cell_polarity(cell: Cell) -> Column:
    """Return the signed consistency of a cell's values: 1 or -1 if all are equal, null if all are 0.

    The cosine similarity of two users with a single co-rated item is the product of their polarities for it.
    """
    return cosine(cell["total"], cell["n"], cell["squares"])


@dataclass(frozen=True)
class RatingMatrix:
    """A sparse matrix of materialized ``cells`` with the columns ``user_id, item_id, n, total, squares``."""

    cells: DataFrame

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        center_on: str | None = None,
        raw_cells: DataFrame | None = None,
    ) -> RatingMatrix:
        """Build the matrix from the usable ratings, optionally mean-centered by ``user_id`` or ``item_id``.

        Pass ``raw_cells`` to reuse a materialized result of :func:`aggregate_cells`.
        """
        cells = aggregate_cells(ratings) if raw_cells is None else raw_cells
        mean = F.lit(0.0)
        if center_on:
            cells = split_join(
                cells, mean_ratings(ratings, center_on).drop("n"), [center_on]
            )
            mean = F.col("mean")
        return cls(
            materialize(
                cells.withColumns(centered_cell(mean)).select(*CELL_KEYS, *_MEASURES)
            )
        )

    @cached_property
    def size(self) -> JoinSizeEstimate:
        """The size estimate for a self-join of the cells on ``item_id``."""
        return JoinSizeEstimate.measure(self.cells, self.cells, ["item_id"])

    @property
    def cell_count(self) -> int:
        return self.size.input_rows // 2

    def raters(self) -> DataFrame:
        """Return the cells as ``rater, item_id, n, total``, to avoid a ``user_id`` name collision in joins."""
        return self.cells.withColumnRenamed("user_id", "rater").drop("squares")

    def pair_sums(self, users: DataFrame | None = None) -> DataFrame:
        """Sum :func:`pair_terms` for every user pair ``src < dst`` with a co-rated item.

        If ``users`` is given, only pairs that include one of them are generated, each once in either direction.
        """
        left, right, dedup_condition = _prepare_self_join(self.cells, users)
        joined = tiled_join(
            left,
            right,
            ["item_id"],
            ("src", "dst"),
            self.size if users is None else None,
        )
        return joined.filter(dedup_condition).groupBy("src", "dst").agg(*_pair_totals())

    def finished_sums(self) -> DataFrame:
        """Compute :meth:`pair_sums` as a block product. Pairs are not shuffled, but a later join on them will shuffle."""
        return self._product(F.col("src") < F.col("dst"))

    def directed_sums(self) -> DataFrame:
        """Compute :meth:`finished_sums` in both directions, with all pairs of a ``src`` in one partition."""
        return self._product(F.col("src") != F.col("dst"))

    def _product(self, only_if: Column) -> DataFrame:
        sides = _alias_join_side(self.cells, "src"), _alias_join_side(self.cells, "dst")
        return block_join_aggregate(
            *sides, "item_id", ("src", "dst"), _pair_totals(), only_if, self.size
        )

    def overlapping_pair_sums(self, min_overlap: int) -> DataFrame:
        """Compute :meth:`pair_sums` for the pairs with at least ``min_overlap`` co-rated items.

        Such a pair still matches after each user excludes ``min_overlap - 1`` items, so the self-join can skip
        the most popular items (prefix filtering; Chaudhuri et al., ICDE 2006). Matched pairs whose bit
        signatures rule out the required overlap are dropped before the shuffle.
        """
        if min_overlap > 1 and self.size.crowded_keys:
            cells = split_join(
                self.cells,
                _compute_bit_signatures(self.cells).filter(
                    F.col("items") >= min_overlap
                ),
                ["user_id"],
            )
            anchored = AnchoredMatrix.of(cells, self.size, min_overlap - 1)
            sums = anchored.pair_sums(only_if=_overlap_upper_bound() >= min_overlap)
        else:
            # Packing into blocks costs more than it saves when the join fits in a single task.
            sums = self.finished_sums() if self.size.tasks > 1 else self.pair_sums()
        return sums.filter(F.col("overlap") >= min_overlap).drop("implied")


@dataclass(frozen=True)
class AnchoredMatrix:
    """A rating matrix that handles some of each user's hot items, their *anchors*, outside the self-join.

    ``anchors`` holds ``user_id, anchors`` for each user who has any: an array of their cells, most popular item first.
    Two users are not joined on an item that is an anchor for both. Instead, each row of ``cells`` includes its user's
    anchors, so a pair that matches on any other item can add the terms for its shared anchors. Only pairs that share
    nothing but anchors are omitted, and the sums for all others are complete. An item that is an anchor for all its
    raters has no rows in ``cells``.
    """

    cells: DataFrame
    anchors: DataFrame
    most_anchors: int

    @classmethod
    def of(
        cls,
        cells: DataFrame,
        size_estimate: JoinSizeEstimate,
        count: int | None = None,
        exempt_users: DataFrame | None = None,
    ) -> AnchoredMatrix:
        """Select each user's ``count`` most popular hot items as anchors, skipping ``exempt_users``.

        Without ``count``, select every hot item that has at least as many raters as the user has cells. Including
        such an anchor costs less than the pairs it avoids, and array lengths are bounded by the square root of the
        cell count.
        """
        cells = split_join(
            cells,
            size_estimate.crowded.selectExpr("item_id", "left_rows AS raters"),
            ["item_id"],
            "left",
        )
        anchor_cells = cells.dropna(subset="raters")
        if exempt_users is not None:
            anchor_cells = split_join(
                anchor_cells, exempt_users, ["user_id"], "left_anti"
            )
        if count:
            anchor_cells = top_n(
                anchor_cells, ["user_id"], [F.desc("raters"), "item_id"], count
            )
        else:
            user_cell_counts = (
                cells.groupBy("user_id")
                .count()
                .filter(F.col("count") > tile_rows(cells.sparkSession))
            )
            anchor_cells = split_join(
                anchor_cells, user_cell_counts, ["user_id"], "left"
            ).filter(F.col("raters") >= F.zeroifnull("count"))
        entry = F.struct(
            -F.col("raters"), F.struct("item_id", *_MEASURES).alias("cell")
        )
        sorted_anchors = F.sort_array(F.collect_list(entry))["cell"]
        anchors = materialize(
            anchor_cells.groupBy("user_id").agg(sorted_anchors.alias("anchors"))
        )

        anchor_counts = (
            anchors.select(F.explode("anchors.item_id").alias("item_id"))
            .groupBy("item_id")
            .count()
        )
        joinable_cells = split_join(
            cells,
            anchor_counts.toDF("item_id", "raters"),
            ["item_id", "raters"],
            "left_anti",
        )
        flags = {
            "is_crowded": F.col("raters").isNotNull(),
            "is_anchor": F.array_contains(
                "anchors.item_id", F.col("item_id")
            ).eqNullSafe(True),
        }
        cells_with_anchors = (
            split_join(joinable_cells, anchors, ["user_id"], "left")
            .withColumns(flags)
            .drop("raters")
        )
        return cls(
            materialize(cells_with_anchors),
            anchors,
            min(count or math.inf, size_estimate.crowded_keys),
        )

    def pair_sums(
        self, users: DataFrame | None = None, only_if: Column | bool = True
    ) -> DataFrame:
        """Like :meth:`RatingMatrix.pair_sums`, for the pairs that share more than anchors and satisfy ``only_if``.

        ``implied`` is the similarity computed from the pair's shared anchors alone, if it has any.
        """
        # Including the other side's anchor flag in the join key prevents two anchor cells from matching.
        matching_flags = F.when(
            F.col("src_is_crowded") & ~F.col("src_is_anchor"),
            F.array(F.lit(False), F.lit(True)),
        )
        left, right, dedup_condition = _prepare_self_join(self.cells, users)
        left = left.withColumn(
            "dst_is_anchor", F.explode(matching_flags.otherwise(F.array(F.lit(False))))
        )
        join_keys = ["item_id", "dst_is_anchor"]
        pair_keys = ("src", "dst")
        add_anchor_sums = partial(with_anchor_sums, most_anchors=self.most_anchors)

        terms = pair_terms(_cell_columns("src"), _cell_columns("dst"))
        # Every row of a pair has the same anchor sums, so use max to count them once.
        anchor_sums = {
            name: F.zeroifnull(F.max(F.col("shared")[name])) for name in terms
        }
        sums = [
            (F.sum(term) + anchor_sums[name]).alias(name)
            for name, term in terms.items()
        ]
        sums.append(implied_similarity(anchor_sums).alias("implied"))
        if users is None:
            return (
                add_anchor_sums(
                    tiled_join(left, right, join_keys, pair_keys).filter(
                        dedup_condition & only_if
                    )
                )
                .groupBy(*pair_keys)
                .agg(*sums)
            )
        # Co-locate the rater lists with the selected users so their pairs are aggregated without a shuffle.
        composite_key = F.struct(*join_keys).cast(
            left.select(*join_keys).schema.toNullable()
        )
        left, right = (
            side.withColumn("key", composite_key).drop(*join_keys)
            for side in (left, right)
        )
        return block_join_aggregate(
            left,
            right,
            "key",
            pair_keys,
            sums,
            dedup_condition & only_if,
            prepare=add_anchor_sums,
        )


def explode_anchors(df: DataFrame, column: str) -> DataFrame:
    """Explode an array of anchors into one row per item, with the item id as ``anchor``."""
    return df.withColumn("anchor", F.explode(F.col(column)["item_id"]))


def with_anchor_sums(pairs: DataFrame, most_anchors: float = math.inf) -> DataFrame:
    """Add ``shared``, the sums of :func:`pair_terms` over the items in both ``src_anchors`` and ``dst_anchors``.

    Spark interprets higher-order array functions, so the loop is unrolled to allow code generation when no user has
    more than a few anchors.
    """
    dst_item_ids = F.col("dst_anchors.item_id")

    def find_dst_cell(src_cell: Column, item_ids: Column) -> Column:
        return F.get(
            "dst_anchors",
            F.array_position(item_ids, src_cell["item_id"]).cast("int") - 1,
        )

    def add_terms(sums: Cell, src_cell: Column, dst_cell: Column) -> dict[str, Column]:
        return {
            name: sums[name] + F.zeroifnull(term)
            for name, term in pair_terms(src_cell, dst_cell).items()
        }

    def as_struct(sums: Mapping[str, Column]) -> Column:
        return F.struct(*(value.alias(name) for name, value in sums.items()))

    def aggregate_anchors(item_ids: Column) -> Column:
        def accumulate(acc: Column, src_cell: Column) -> Column:
            return let(
                find_dst_cell(src_cell, item_ids),
                lambda dst_cell: as_struct(add_terms(acc, src_cell, dst_cell)),
            )

        return F.aggregate("src_anchors", as_struct(totals), accumulate)

    totals = {name: F.lit(0).cast(data_type) for name, data_type in _SUM_TYPES.items()}
    if most_anchors > _UNROLLED_ANCHORS:
        return pairs.withColumn(
            "shared",
            F.when(
                F.col("dst_anchors").isNotNull(), let(dst_item_ids, aggregate_anchors)
            ),
        )
    src_cells = {f"_match_{i}": F.get("src_anchors", i) for i in range(most_anchors)}
    for name, src_cell in src_cells.items():
        totals = add_terms(totals, src_cell, F.col(name))
    matched = pairs.withColumns(
        {
            name: find_dst_cell(src_cell, dst_item_ids)
            for name, src_cell in src_cells.items()
        }
    )
    return matched.withColumn("shared", as_struct(totals)).drop(*src_cells)


def implied_similarity(anchor_sums: Cell) -> Column:
    """Return the rounded cosine similarity over two users' shared anchors, or null if a norm is 0."""
    return quantize(
        cosine(anchor_sums["dot"], anchor_sums["sq_src"], anchor_sums["sq_dst"])
    )


def _compute_bit_signatures(cells: DataFrame) -> DataFrame:
    """Return each user's count of ``items`` and a signature of 64-bit words in which each item sets one bit."""
    word_index = F.pmod(F.xxhash64("item_id"), _SIGNATURE_WORDS)
    bit_mask = power_of_two(F.pmod(F.hash("item_id"), 64))
    words = [
        F.bit_or(F.when(word_index == i, bit_mask).otherwise(0)).alias(f"bits_{i}")
        for i in range(_SIGNATURE_WORDS)
    ]
    return cells.groupBy("user_id").agg(F.count("*").alias("items"), *words)


def _overlap_upper_bound() -> Column:
    """Return an upper bound on co-rated items: each differing signature bit implies an item only one user rated."""
    hamming_distance = sum(
        F.expr(f"bit_count(src_bits_{i} ^ dst_bits_{i})")
        for i in range(_SIGNATURE_WORDS)
    )
    return (F.col("src_items") + F.col("dst_items") - hamming_distance) / 2


def _prepare_self_join(
    cells: DataFrame, users: DataFrame | None
) -> tuple[DataFrame, DataFrame, Column]:
    """Return both self-join sides, the left limited to ``users`` if given, and a condition that deduplicates pairs."""
    is_ascending = F.col("src") < F.col("dst")
    if users is None:
        return (
            _alias_join_side(cells, "src"),
            _alias_join_side(cells, "dst"),
            is_ascending,
        )
    selected_users = materialize(
        users.select("user_id", F.lit(True).alias("chosen")).distinct()
    )
    cells = split_join(cells, selected_users, ["user_id"], "left")
    return (
        _alias_join_side(cells.filter("chosen"), "src"),
        _alias_join_side(cells, "dst"),
        F.col("dst_chosen").isNull() | is_ascending,
    )


def _alias_join_side(cells: DataFrame, side: str) -> DataFrame:
    """Rename ``user_id`` to ``side`` and prefix the value columns with it, for one side of a self-join."""
    return cells.toDF(
        *(
            {"user_id": side, "item_id": "item_id"}.get(name, f"{side}_{name}")
            for name in cells.columns
        )
    )


def _cell_columns(side: str) -> dict[str, Column]:
    return {name: F.col(f"{side}_{name}") for name in _MEASURES}


def _pair_totals() -> list[Column]:
    return [
        F.sum(term).alias(name)
        for name, term in pair_terms(_cell_columns("src"), _cell_columns("dst")).items()
    ]
