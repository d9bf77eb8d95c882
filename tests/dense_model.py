"""A dense, all-pairs NumPy reference implementation of the Pearson model, and synthetic rating generators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator

import numpy as np


def blockbuster_ratings(
    num_users: int, num_popular_items: int, share: float = 0.8, seed: int = 0
) -> list[tuple]:
    """Generate ratings skewed toward popular items, which have negative IDs.

    Each user rates each popular item with probability ``share``, a few twice, plus an item shared with one other user.
    """
    rng = random.Random(seed)
    pairs = [
        (user, item)
        for user in range(num_users)
        for item in range(-num_popular_items, 0)
        if rng.random() < share
    ]
    pairs += rng.sample(pairs, len(pairs) // 50) + [
        (user, user // 2) for user in range(num_users)
    ]
    return [(user, item, rng.randint(2, 10) / 2) for user, item in pairs]


def clustered_ratings(
    clubs: int = 2, members: int = 500, items: int = 10, picks: int = 4, seed: int = 0
) -> list[tuple]:
    """Generate ratings for ``clubs`` user clusters, each sampling from its own items with replacement.

    With the defaults, user pairs far outnumber rated cells.
    """
    rng = random.Random(seed)
    raters = [user for user in range(clubs * members) for _ in range(picks)]
    return [
        (user, user // members * items + rng.randrange(items), rng.randint(2, 10) / 2)
        for user in raters
    ]


class DenseModel:
    def __init__(self, ratings: list[tuple]):
        users, items, values = zip(*ratings)
        (self.users, rows), (self.items, columns) = (
            np.unique(ids, return_inverse=True) for ids in (users, items)
        )
        self.means = np.bincount(rows, values) / np.bincount(rows)
        n, total, squares = np.zeros((3, len(self.users), len(self.items)))
        for power, sums in enumerate((n, total, squares)):
            np.add.at(sums, (rows, columns), (values - self.means[rows]) ** power)
        with np.errstate(invalid="ignore", divide="ignore"):
            self.sims = np.round(
                total @ total.T / np.sqrt((squares @ n.T) * (n @ squares.T)), 9
            )
            np.fill_diagonal(self.sims, np.nan)
            weights = np.nan_to_num(self.sims)
            self.lifts = weights @ total / (np.abs(weights) @ n)

    def scores(self, cases: Iterable[tuple]) -> Iterator[tuple]:
        """Yield ``user_id, item_id, score`` per case with a known user; the score is None if no neighbor contributes."""
        user_index, item_index = (
            {value: i for i, value in enumerate(ids.tolist())}
            for ids in (self.users, self.items)
        )
        for user, item, _ in (case for case in cases if case[0] in user_index):
            score = (
                self.lifts[user_index[user], item_index[item]]
                if item in item_index
                else np.nan
            )
            yield user, item, None if np.isnan(score) else float(score)

    def nearest(self, k: int) -> Iterator[tuple]:
        return self._leading(self.sims, self.users, k)

    def lists(self, excluded: Iterable[tuple], n: int) -> Iterator[tuple]:
        scores = np.round(self.means[:, None] + self.lifts, 9)
        for user, item in excluded:
            scores[np.ix_(self.users == user, self.items == item)] = np.nan
        return self._leading(scores, self.items, n)

    def _leading(self, scores: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
        for user, row in zip(self.users.tolist(), scores):
            top_indices = [
                i for i in np.argsort(-row, kind="stable")[:k] if not np.isnan(row[i])
            ]
            yield from (
                (user, ids[i].item(), float(row[i]), rank)
                for rank, i in enumerate(top_indices, 1)
            )
