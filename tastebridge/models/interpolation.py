"""Item-item interpolation weights learned from ratings rather than a similarity metric (Bell and Koren, ICDM 2007)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.functions.numeric import clamp
from tastebridge.models.biases import Biases, fit_baseline_biases
from tastebridge.operators.edges import add_reverse_edges, top_k_edges
from tastebridge.operators.joins import split_join
from tastebridge.operators.matrix import RatingMatrix
from tastebridge.operators.patch import LocalMatrix, find_pairs, top_n_indices
from tastebridge.operators.ratings import CELL_KEYS, select_as_ratings, swap_roles
from tastebridge.operators.scoring import PREDICTION_COLUMNS, as_cases, contributors
from tastebridge.operators.similarity import similar_pairs
from tastebridge.operators.vicinity import NeighborhoodBlocks
from tastebridge.sources.scratch import materialize

# Shrinkage for neighbor selection: a correlation based on this many co-raters is halved.
_OVERLAP_SHRINKAGE = 10


@dataclass(frozen=True)
class InterpolationModel:
    """Predicts a baseline plus a weighted sum of the user's residuals on the item's neighbors.

    ``weights`` has the columns ``src, dst, weight``, where ``weight`` is the coefficient of item ``src`` when
    predicting item ``dst``. ``deviations`` holds the residuals, transposed so that items are the compared axis.
    """

    biases: Biases
    deviations: RatingMatrix
    weights: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, k: int = 10, ridge: float = 5.0
    ) -> InterpolationModel:
        """Fit a joint ridge regression of each item's residuals on those of its ``k`` most correlated items.

        Neighbor selection and fitting run in the task that receives the item's rater profiles. If those would not fit
        in a task, Spark aggregates the normal equations over raters, so even a very popular item needs only k^2 values.
        """
        if k < 1 or ridge <= 0:
            raise ValueError(
                "the neighbour count and the ridge penalty must be positive"
            )
        matrix = RatingMatrix.of(ratings)
        biases = fit_baseline_biases(matrix)
        residuals = RatingMatrix.of(
            select_as_ratings(biases.residuals(matrix), "item_id", "user_id", "value")
        )
        if NeighborhoodBlocks.pay_off(residuals) and (
            blocks := NeighborhoodBlocks.of(residuals)
        ):
            return cls(biases, residuals, _fit_local_weights(blocks, k, ridge))

        shrunk_sim = _shrink_correlation(F.abs("sim"), F.col("overlap"))
        edges = add_reverse_edges(
            similar_pairs(residuals, min_overlap=2).withColumn("sim", shrunk_sim)
        )
        slots = materialize(
            top_k_edges(edges, k).selectExpr("dst AS src", "src AS dst", "rank AS slot")
        )

        solutions = _normal_equations(residuals, slots).select(
            "dst", _make_ridge_solver(k, ridge)("sums").alias("weights")
        )
        weights = slots.join(solutions, "dst").select(
            "src", "dst", F.element_at("weights", F.col("slot")).alias("weight")
        )
        return cls(biases, residuals, weights)

    def predict(self, held_out: DataFrame) -> DataFrame:
        """Predict a rating, clamped to the rating scale, for each valid case whose item was seen in training."""
        cases = split_join(
            as_cases(held_out), self.biases.items, ["item_id"], "left_semi"
        )
        neighbors = contributors(swap_roles(cases), self.deviations, self.weights)
        offsets = swap_roles(
            neighbors.groupBy(*CELL_KEYS).agg(
                F.sum(F.col("weight") * F.col("total")).alias("lift")
            )
        )
        scored = split_join(
            self.biases.with_baseline(cases), offsets, CELL_KEYS, "left"
        )
        return scored.withColumn(
            "prediction", clamp(F.col("baseline") + F.zeroifnull("lift"))
        ).select(*PREDICTION_COLUMNS)


def _shrink_correlation(
    correlation: Column | np.ndarray, overlap: Column | np.ndarray
) -> Column | np.ndarray:
    return correlation * overlap / (overlap + _OVERLAP_SHRINKAGE)


def _fit_local_weights(blocks: NeighborhoodBlocks, k: int, ridge: float) -> DataFrame:
    """Fit ``src, dst, weight`` per block. The matrix is transposed: its users are items and its items are raters."""

    def fit_block(matrix: LocalMatrix, items: np.ndarray, rows: pa.Table) -> list:
        edges = matrix.edges_from(items, min_overlap=2)
        top_k_idx = np.sort(
            top_n_indices(
                edges.src, _shrink_correlation(np.abs(edges.sim), edges.overlap), k
            )[0]
        )
        item = edges.src[top_k_idx]
        neighbor = edges.dst[top_k_idx]
        targets, offsets, system_idx = np.unique(
            item, return_index=True, return_inverse=True
        )
        slot = np.arange(len(item)) - offsets[system_idx] + 1

        target_idx, target_cells = matrix.cells_of(targets)
        sample_idx, co_rated_cells = matrix.cells_on(matrix.item[target_cells])
        matched, edge_idx = find_pairs(
            (targets[target_idx[sample_idx]], matrix.user[co_rated_cells]),
            (item, neighbor),
        )
        samples = np.zeros((len(target_cells), slot.max(initial=1) + 1))
        samples[:, 0], samples[sample_idx[matched], slot[edge_idx]] = (
            matrix.total[target_cells],
            matrix.total[co_rated_cells[matched]],
        )
        grams = [
            x.T @ x
            for x in np.split(samples, np.flatnonzero(np.diff(target_idx, prepend=-1)))
        ]
        weights = _solve_ridge(np.array(grams)[1:], ridge)
        return [
            matrix.users.take(neighbor),
            matrix.users.take(item),
            weights[system_idx, slot - 1],
        ]

    return blocks.among_co_raters(
        fit_block, "user_id AS src", "user_id AS dst", "total AS weight"
    )


def _solve_ridge(gram: np.ndarray, ridge: float) -> np.ndarray:
    """Solve the ridge regression of slot 0 on the remaining slots for each Gram matrix."""
    return np.linalg.solve(
        gram[:, 1:, 1:] + ridge * np.eye(gram.shape[1] - 1), gram[:, 1:, :1]
    )[:, :, 0]


def _normal_equations(residuals: RatingMatrix, slots: DataFrame) -> DataFrame:
    """Aggregate the Gram matrix ``sums`` for each item ``dst`` from its residuals (slot 0) and its neighbors'."""
    targets = residuals.cells.select(*CELL_KEYS, F.lit(0).alias("slot"), "total")
    neighbors = contributors(residuals.cells, residuals, slots).select(targets.columns)
    samples = (
        targets.union(neighbors)
        .groupBy(*CELL_KEYS)
        .agg(F.collect_list(F.struct("slot", "total")).alias("entries"))
    )
    products = samples.withColumn("a", F.explode("entries")).withColumn(
        "b", F.explode("entries")
    )
    return (
        products.filter(F.col("a.slot") <= F.col("b.slot"))
        .groupBy(
            F.col("user_id").alias("dst"),
            F.col("a.slot").alias("row"),
            F.col("b.slot").alias("column"),
        )
        .agg(F.sum(F.col("a.total") * F.col("b.total")).alias("value"))
        .groupBy("dst")
        .agg(F.collect_list(F.struct("row", "column", "value")).alias("sums"))
    )


def _make_ridge_solver(k: int, ridge: float):
    """Build an Arrow UDF that solves for the ``k`` weights given the ``sums`` from :func:`_normal_equations`."""

    @F.arrow_udf("array<double>")
    def solve(sums: pa.Array) -> pa.Array:
        item_idx = np.repeat(np.arange(len(sums)), sums.value_lengths().to_numpy())
        row, column, value = (field.to_numpy() for field in sums.flatten().flatten())
        gram = np.zeros((len(sums), k + 1, k + 1))
        gram[item_idx, row, column] = gram[item_idx, column, row] = value
        weights = _solve_ridge(gram, ridge)
        return pa.ListArray.from_arrays(
            np.arange(len(sums) + 1, dtype=np.int32) * k, weights.ravel()
        )

    return solve
