"""Gradient-boosted trees for two classes (Friedman 2001): fitted on a bounded sample, applied as an expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.llm.selection import sample_training_rows


class Split(NamedTuple):
    """An inner node; a leaf is its contribution to the log-odds."""

    feature: str
    threshold: float
    at_most: Split | float
    above: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    base_log_odds: float
    trees: tuple[Split | float, ...]

    @classmethod
    def from_lists(
        cls, base_log_odds: float, trees: Sequence[list | float]
    ) -> BoostedTrees:
        """Rebuild trees that were stored as JSON, where each split is a list."""

        def rebuilt(node: list | float) -> Split | float:
            return (
                Split(*node[:2], *map(rebuilt, node[2:]))
                if isinstance(node, list)
                else node
            )

        return cls(base_log_odds, tuple(map(rebuilt, trees)))

    def probability(self) -> Column:
        """The chance of the positive class, from the feature columns."""

        def sql(node: Split | float) -> str:
            if not isinstance(node, Split):
                return f"{node!r}D"
            return f"IF(`{node.feature}` <= {node.threshold!r}D, {sql(node.at_most)}, {sql(node.above)})"

        return 1 / (
            1 + F.exp(-F.expr(" + ".join(map(sql, (self.base_log_odds, *self.trees)))))
        )


@dataclass(frozen=True)
class Boosting:
    """Newton boosting of the logistic loss on at most ``max_rows`` rows, with splits at ``bins`` quantiles."""

    trees: int = 30
    depth: int = 3
    learning_rate: float = 0.3
    ridge: float = 1.0
    bins: int = 32
    max_rows: int = 50_000

    def fit(
        self, labelled: DataFrame, features: Sequence[str], label: str
    ) -> BoostedTrees:
        """Fit on numeric ``features`` and a boolean ``label``, all free of nulls. No rows give even odds."""
        sample = (
            sample_training_rows(labelled, self.max_rows)
            .groupBy(*features, label)
            .count()
            .collect()
        )
        table = np.array(sorted(sample), float).reshape(-1, len(features) + 2)
        values = table[:, :-2].T
        positive = table[:, -2]
        weights = table[:, -1]
        cuts = {name: self._cuts(column) for name, column in zip(features, values)}
        binned = {
            name: np.searchsorted(cuts[name], column)
            for name, column in zip(features, values)
        }
        base = float(
            np.log((weights @ positive + 0.5) / (weights @ (1 - positive) + 0.5))
        )
        log_odds = np.full(len(table), base)

        def grow(
            rows: np.ndarray, slope: np.ndarray, curvature: np.ndarray, depth: int
        ) -> Split | float:
            offers = (
                (
                    *self._best_cut(binned[name][rows], slope[rows], curvature[rows]),
                    name,
                )
                for name in features
            )
            gain, cut, name = max(offers) if depth else (0.0, 0, "")
            if gain <= 1e-9:
                step = float(
                    -self.learning_rate
                    * slope[rows].sum()
                    / (curvature[rows].sum() + self.ridge)
                )
                log_odds[rows] += step
                return step
            low = binned[name][rows] <= cut
            branches = (
                grow(side, slope, curvature, depth - 1)
                for side in (rows[low], rows[~low])
            )
            return Split(name, float(cuts[name][cut]), *branches)

        trees = []
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-log_odds))
            slope, curvature = weights * (chance - positive), weights * chance * (
                1 - chance
            )
            trees.append(grow(np.arange(len(table)), slope, curvature, self.depth))
        return BoostedTrees(base, tuple(trees))

    def _cuts(self, values: np.ndarray) -> np.ndarray:
        distinct = np.unique(values)
        if len(distinct) > self.bins:
            distinct = np.unique(np.quantile(values, np.linspace(0, 1, self.bins + 1)))
        return (distinct[:-1] + distinct[1:]) / 2

    def _best_cut(
        self, bins: np.ndarray, slope: np.ndarray, curvature: np.ndarray
    ) -> tuple[float, int]:
        """The largest drop in the second-order loss from cutting after one bin, and that bin."""
        slopes, curvatures = (
            np.cumsum(np.bincount(bins, each, 1)) for each in (slope, curvature)
        )
        fit = slopes**2 / (curvatures + self.ridge)
        gains = (
            fit
            + (slopes[-1] - slopes) ** 2 / (curvatures[-1] - curvatures + self.ridge)
            - fit[-1]
        )
        return float(gains.max()), int(gains.argmax())
