"""Matrix factorization by alternating least squares (ALS), supporting user and item ids of any type.

Users are partitioned into blocks using the clusters from ``circles``, and items are co-located with their raters.
Each block's ratings are materialized once and stay in their bucket, as do its factors. An ALS half-step shuffles one
copy of a factor vector to each *other* block that reads it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastebridge.functions.numeric import dot_product
from tastebridge.functions.vectors import as_matrix, as_vectors, vector_sum
from tastebridge.operators.circles import OTHER_AXIS, MatrixLayout
from tastebridge.operators.dense import index_in
from tastebridge.operators.joins import split_join
from tastebridge.operators.patch import distinct_pairs
from tastebridge.operators.ratings import CELL_KEYS
from tastebridge.session import run_concurrently
from tastebridge.sources.buckets import MAX_BUCKETS, materialize_bucketed
from tastebridge.sources.scratch import materialize, release

_CELLS_PER_BLOCK = 20_000
_CIRCLES_PER_BLOCK = 4
_BLOCKS_PER_BUCKET = 16


@dataclass(frozen=True)
class LatentFactors:
    """Fitted user factors (``user_id, user_vector``) and item factors (``item_id, item_vector``).

    Implicit-feedback models also provide ``picks``: ``user_id, item_vector, weight`` rows whose weighted mean per
    user equals the confidence-weighted mean of all that user's item vectors.
    """

    users: DataFrame
    items: DataFrame
    picks: DataFrame | None = None

    def with_affinity(self, df: DataFrame) -> DataFrame:
        """Add ``affinity``, the dot product of each row's user and item vectors, or 0 if either is missing."""
        joined = split_join(
            split_join(df, self.users, ["user_id"], "left"),
            self.items,
            ["item_id"],
            "left",
        )
        affinity = F.zeroifnull(dot_product(F.col("user_vector"), F.col("item_vector")))
        return joined.select(*df.columns, affinity.alias("affinity"))


@dataclass(frozen=True)
class _SideFactors:
    """User or item factors as ``id, readers, vector``. ``local`` is bucketed by ``block``; ``loose`` holds split ids."""

    local: DataFrame
    loose: DataFrame | None = None

    def all(self) -> DataFrame:
        """Return the union of ``local`` and ``loose``, assigning block -1 to the latter."""
        return (
            self.local
            if self.loose is None
            else self.local.unionByName(self.loose.withColumn("block", F.lit(-1)))
        )

    def at_readers(self, buckets: int) -> DataFrame:
        """Replicate each vector to at least the blocks that read it.

        Returns ``block, id, vector`` in ``buckets`` partitions.
        """
        remote_blocks = F.explode(F.array_remove("readers", F.col("block"))).alias(
            "block"
        )
        replicas = (
            self.all()
            .select(remote_blocks, "id", "vector")
            .repartition(buckets, "block")
        )
        # Spark unions co-partitioned DataFrames bucket by bucket, without another shuffle.
        return replicas.union(self.local.select(replicas.columns))


@dataclass(frozen=True)
class _RatingBlocks:
    """Ratings as ``id, other, value``, bucketed by the ``block`` of their ``id``.

    ``is_split`` marks skewed ids that are spread over several blocks. ``reader`` is the rating's block on the opposite
    axis, which needs the vector of its ``id``.
    """

    cells: DataFrame
    buckets: int
    has_split_ids: bool

    @classmethod
    def both(cls, cells: DataFrame) -> list[_RatingBlocks]:
        """Materialize and return the rating blocks by user and by item."""
        spark = cells.sparkSession
        layout = MatrixLayout.of(cells)
        num_blocks = cells.count() // _CELLS_PER_BLOCK + 1
        buckets = min(
            max(
                num_blocks // _BLOCKS_PER_BUCKET, spark.sparkContext.defaultParallelism
            ),
            num_blocks,
            MAX_BUCKETS,
        )

        cells = materialize(_assign_blocks(cells, layout, num_blocks))

        def build_blocks(axis: str) -> _RatingBlocks:
            other_axis = OTHER_AXIS[axis]
            ratings = cells.select(
                axis,
                other_axis,
                "value",
                f"{axis}_block",
                f"{axis}_is_split",
                f"{other_axis}_block",
            )
            ratings = ratings.toDF(
                "id", "other", "value", "block", "is_split", "reader"
            ).repartition(buckets, "block")
            return cls(
                materialize_bucketed(ratings, ["block"], buckets),
                buckets,
                not layout.crowded[axis].isEmpty(),
            )

        return run_concurrently(spark, build_blocks, CELL_KEYS)

    def beside(
        self,
        copies: DataFrame,
        block_func: Callable[[pa.Table], pa.Table],
        output_ddl: str,
    ) -> DataFrame:
        """Apply ``block_func`` to each block's sorted ratings, joined to the ``vector`` of their ``other`` id.

        ``copies`` supplies the vectors as ``block, id, vector``. Returns ``block, id`` and the ``output_ddl`` columns.
        """

        def process_block(cells: pa.Table, vectors: pa.Table) -> pa.Table:
            cells = cells.sort_by([("id", "ascending"), ("other", "ascending")])
            matched_vectors = vectors["vector"].take(
                index_in(cells["other"], vectors["id"])
            )
            results = block_func(cells.append_column("vector", matched_vectors))
            return results.add_column(
                0, "block", pa.repeat(cells["block"][0], len(results))
            )

        schema = StructType(
            [*self.cells.select("block", "id").schema, *StructType.fromDDL(output_ddl)]
        )
        return (
            self.cells.groupBy("block")
            .cogroup(copies.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


@dataclass(frozen=True)
class Factorization:
    """ALS hyperparameters. ``implicit`` treats values as confidence that an entry is 1, and unobserved entries as 0.

    Each id's penalty is ``regularization`` times its number of ratings (Zhou et al., AAIM 2008).
    """

    rank: int = 16
    iterations: int = 8
    regularization: float = 0.15
    implicit: bool = False
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations, self.regularization) <= 0:
            raise ValueError("rank, iterations and regularization must be positive")

    def fit(self, cells: DataFrame) -> LatentFactors:
        """Fit latent factors to distinct ``user_id, item_id, value`` ratings.

        Each vector solves the normal equations over all ratings of its id. For a skewed id, partial sums from multiple
        tasks are aggregated and solved once, so the result does not depend on partitioning.
        """
        by_user, by_item = _RatingBlocks.both(materialize(cells))
        scale = math.sqrt(3 / self.rank) / 2**63
        initial_vector = F.array(
            *(
                F.xxhash64(F.lit(self.seed), F.lit(index), "id") * scale
                for index in range(self.rank)
            )
        )
        # Initial vectors are derived from the id, so each block generates the ones it reads locally.
        users = (
            by_user.cells.select("id").distinct().withColumn("vector", initial_vector)
        )
        user_copies = (
            by_item.cells.select("block", "other")
            .toDF("block", "id")
            .distinct()
            .withColumn("vector", initial_vector)
        )
        materialized_dfs = []
        for _ in range(self.iterations):
            previous_dfs = materialized_dfs
            materialized_dfs = []
            factors = self._best_response(by_item, users, user_copies, materialized_dfs)
            items = factors.all()
            item_copies = factors.at_readers(by_user.buckets)
            factors = self._best_response(by_user, items, item_copies, materialized_dfs)
            users = factors.all()
            user_copies = factors.at_readers(by_item.buckets)
            for df in previous_dfs:
                release(df)
        item_means = by_user.beside(
            item_copies, _weighted_means, "item_vector array<double>, weight double"
        )
        return LatentFactors(
            users.selectExpr("id AS user_id", "vector AS user_vector"),
            items.selectExpr("id AS item_id", "vector AS item_vector"),
            (
                item_means.drop("block").withColumnRenamed("id", "user_id")
                if self.implicit
                else None
            ),
        )

    def _best_response(
        self,
        blocks: _RatingBlocks,
        fixed: DataFrame,
        copies: DataFrame,
        materialized_dfs: list[DataFrame],
    ) -> _SideFactors:
        """Solve one side's factors, given the other side's ``fixed`` factors and their per-block ``copies``.

        Appends each DataFrame it materializes to ``materialized_dfs`` so the caller can release it.
        """
        solver = _LeastSquaresSolver(
            self.rank,
            self.regularization,
            _compute_gram_matrix(fixed, self.rank) if self.implicit else None,
        )

        @F.arrow_udf("array<double>")
        def solve_sums(sums: pa.Array) -> pa.Array:
            return as_vectors(solver.solve(as_matrix(sums)))

        output_ddl = "is_split boolean, readers array<int>, vector array<double>"
        results = materialize_bucketed(
            blocks.beside(copies, solver.solve_block, output_ddl),
            ["block"],
            blocks.buckets,
        )
        materialized_dfs.append(results)
        if not blocks.has_split_ids:
            return _SideFactors(results.drop("is_split"))
        readers = F.array_distinct(F.flatten(F.collect_list("readers"))).alias(
            "readers"
        )
        merged_sums = (
            results.filter("is_split")
            .groupBy("id")
            .agg(readers, vector_sum(F.col("vector")).alias("vector"))
        )
        materialized_dfs.append(
            materialize(merged_sums.withColumn("vector", solve_sums("vector")))
        )
        return _SideFactors(
            results.filter("NOT is_split").drop("is_split"), materialized_dfs[-1]
        )


@dataclass(frozen=True)
class _LeastSquaresSolver:
    """Builds and solves the normal equations on executors.

    For implicit feedback, ``unrated`` is the Gram matrix: the contribution of all entries when treated as zeros.
    """

    rank: int
    regularization: float
    unrated: np.ndarray | None

    def solve_block(self, cells: pa.Table) -> pa.Table:
        """Return ``id, is_split, readers, vector``. For a split id, ``vector`` holds this block's partial sums."""
        ids, sums = self._normal_equations(cells.sort_by("id"))
        is_complete = ~ids["is_split"].to_numpy()
        solved = ids.filter(is_complete).append_column(
            "vector", as_vectors(self.solve(sums[is_complete]))
        )
        return pa.concat_tables(
            [
                solved,
                ids.filter(~is_complete).append_column(
                    "vector", as_vectors(sums[~is_complete])
                ),
            ]
        )

    def solve(self, sums: np.ndarray) -> np.ndarray:
        matrices, rhs, counts = np.split(sums, [self.rank**2, -1], axis=1)
        penalties = self.regularization * counts[:, :, None] * np.eye(self.rank)
        lhs = (
            matrices.reshape(-1, self.rank, self.rank)
            + penalties
            + (0 if self.unrated is None else self.unrated)
        )
        return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]

    def _normal_equations(self, cells: pa.Table) -> tuple[pa.Table, np.ndarray]:
        """Return the ids of sorted ratings, and one row per id of flattened matrix, right-hand side and rating count."""
        offsets = _starts(cells)
        counts = np.diff(offsets, append=len(cells))
        vectors = as_matrix(cells["vector"])
        values = cells["value"].to_numpy()[:, None]
        weighted, targets = (
            (vectors, values)
            if self.unrated is None
            else (vectors * values, values + 1)
        )
        matrices = [
            weighted[start : start + n].T @ vectors[start : start + n]
            for start, n in zip(offsets, counts)
        ]
        sums = [
            np.reshape(matrices, (len(offsets), -1)),
            np.add.reduceat(vectors * targets, offsets),
            counts[:, None],
        ]
        id_indices, blocks, _ = distinct_pairs(
            np.repeat(np.arange(len(offsets)), counts), cells["reader"].to_numpy()
        )
        readers = pa.ListArray.from_arrays(
            np.searchsorted(id_indices, np.arange(len(offsets) + 1)),
            blocks.astype(np.int32),
        )
        return cells.select(["id", "is_split"]).take(offsets).append_column(
            "readers", readers
        ), np.hstack(sums)


def _assign_blocks(
    cells: DataFrame, layout: MatrixLayout, num_blocks: int
) -> DataFrame:
    """Add each rating's ``<axis>_block`` and ``<axis>_is_split`` columns for both axes.

    Each page (shard) of an item is assigned to the user block holding the majority of its ratings. Without a majority,
    it goes to the block of a rater chosen by hash, so blocks receive items in proportion to their rating counts.
    """
    if num_blocks > 1:
        clusters = layout.circles(
            "user_id", 4, "cells", _CELLS_PER_BLOCK / _CIRCLES_PER_BLOCK
        )
        cells = split_join(
            cells,
            clusters.select(
                "user_id", F.pmod("circle", F.lit(num_blocks)).alias("home")
            ),
            ["user_id"],
        )
    else:
        cells = cells.withColumn("home", F.lit(0))
    is_split = F.col("pages").isNotNull()
    user_block = ((F.col("home") + F.col("page")) % num_blocks).cast("int")
    cells = layout.paged(cells, "user_id").withColumns(
        {"user_id_block": user_block, "user_id_is_split": is_split}
    )
    cells = layout.paged(cells.drop("home", "page", "pages"), "item_id")
    block = F.col("user_id_block")
    if num_blocks > 1:
        page_window = Window.partitionBy("item_id", "page")
        cells = cells.repartition(layout.tasks, "item_id", "page")
        cells = cells.withColumn(
            "usual", F.mode(block, deterministic=True).over(page_window)
        )
        is_majority = 2 * F.count_if(block == F.col("usual")).over(
            page_window
        ) > F.count("*").over(page_window)
        block = F.when(is_majority, F.col("usual")).otherwise(
            F.min_by(block, F.xxhash64(*CELL_KEYS)).over(page_window)
        )
    return cells.withColumns(
        {"item_id_block": block, "item_id_is_split": is_split}
    ).drop("usual", "page", "pages")


def _starts(cells: pa.Table) -> np.ndarray:
    """Return the offset of each id's first row in ratings sorted by id."""
    return np.flatnonzero(
        np.diff(cells["id"].combine_chunks().dictionary_encode().indices, prepend=-1)
    )


def _weighted_means(cells: pa.Table) -> pa.Table:
    """Return each id's ``value``-weighted mean vector and total weight, given ratings sorted by id."""
    offsets = _starts(cells)
    values = cells["value"].to_numpy()[:, None]
    sums, weights = (
        np.add.reduceat(terms, offsets)
        for terms in (as_matrix(cells["vector"]) * values, values)
    )
    means = as_vectors(sums / weights)
    weights = weights[:, 0].astype(float)
    return pa.table(
        {"id": cells["id"].take(offsets), "item_vector": means, "weight": weights}
    )


def _compute_gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Compute the Gram matrix as the sum of all vectors' outer products."""

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch["vector"])
            yield pa.record_batch(
                {
                    "place": np.arange(rank * rank),
                    "product": (matrix.T @ matrix).ravel(),
                }
            )

    gram = np.zeros(rank * rank)
    partial_grams = vectors.select("vector").mapInArrow(
        compute_partial_grams, "place long, product double"
    )
    for flat_index, total in (
        partial_grams.groupBy("place").agg(F.sum("product")).collect()
    ):
        gram[flat_index] = total
    return gram.reshape(rank, rank)
