"""Exact top-k over impact-ordered lists by the Best Position Algorithm (Akbarinia, Pacitti and Valduriez, VLDB 2007).

Scoring a document marks its position in every posting list as seen. A list's *best position* is the end of its
contiguous prefix of seen positions, which can be far beyond the last position read. The weighted sum of the impacts
just past the best positions is an upper bound on any unseen document's score, and those positions are read next.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Ranking(NamedTuple):
    """The top ``documents`` in rank order, their ``scores``, and the number of documents ``scored`` by the search."""

    documents: np.ndarray
    scores: np.ndarray
    scored: int


class ImpactLists:
    """Concatenated posting lists of the given ``sizes``, holding zero-based ``documents`` and integer ``impacts``."""

    def __init__(self, sizes: np.ndarray, documents: np.ndarray, impacts: np.ndarray):
        self._ends = np.cumsum(sizes, dtype=np.int64)
        self._starts = self._ends - sizes
        self._list_at = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        order = np.lexsort((-impacts, self._list_at))
        self._document_at = documents[order]
        self._impact_at = impacts[order]
        self._positions = np.argsort(self._document_at, kind="stable")
        self._entries = np.bincount(documents)
        self._first_entry = np.cumsum(self._entries) - self._entries

    def top(self, list_ids: np.ndarray, weights: np.ndarray, k: int) -> Ranking:
        """Return the top ``k`` documents by sum of weight times impact over the distinct ``list_ids``.

        Only positive scores are returned, and ties go to the lowest document id. The search stops only when the upper
        bound is strictly below the k-th score, since an unseen document could still win a tie.
        """
        list_weights = np.zeros(len(self._ends), np.int64)
        list_weights[list_ids] = weights
        seen = np.zeros(len(self._impact_at), bool)
        frontier = self._starts[list_ids]
        ends = self._ends[list_ids]
        documents = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        num_scored = 0
        depth = 1
        while len(frontier):
            upper_bound = (
                list_weights[self._list_at[frontier]] @ self._impact_at[frontier]
            )
            if upper_bound < (scores[-1] if len(scores) == k else 1):
                break
            positions = _concat_ranges(frontier, np.minimum(ends - frontier, depth))
            new_docs = np.unique(self._document_at[positions[~seen[positions]]])
            documents = np.append(documents, new_docs)
            scores = np.append(scores, self._score(new_docs, list_weights, seen))
            top_k = np.lexsort((documents, -scores))[: min(k, np.count_nonzero(scores))]
            documents = documents[top_k]
            scores = scores[top_k]
            num_scored = num_scored + len(new_docs)
            # Double the read depth so there are logarithmically many rounds, each only a few array operations.
            depth *= 2
            frontier, ends = _find_first_unseen(seen, frontier, ends, depth)
        return Ranking(documents, scores, num_scored)

    def _score(
        self, documents: np.ndarray, list_weights: np.ndarray, seen: np.ndarray
    ) -> np.ndarray:
        """Score the documents across all lists and mark their positions as seen."""
        entry_counts = self._entries[documents]
        positions = self._positions[
            _concat_ranges(self._first_entry[documents], entry_counts)
        ]
        seen[positions] = True
        weighted_impacts = (
            list_weights[self._list_at[positions]] * self._impact_at[positions]
        )
        return np.add.reduceat(weighted_impacts, np.cumsum(entry_counts) - entry_counts)


def _find_first_unseen(
    seen: np.ndarray, starts: np.ndarray, ends: np.ndarray, lookahead: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first unseen position and the end offset of each list that still has unseen entries."""
    frontier = starts.copy()
    active = np.arange(len(starts))
    while len(active):
        lengths = np.minimum(ends[active] - frontier[active], lookahead)
        limits = frontier[active] + lengths
        positions = _concat_ranges(frontier[active], lengths)
        first_unseen = np.minimum.reduceat(
            np.where(seen[positions], len(seen), positions),
            np.cumsum(lengths) - lengths,
        )
        frontier[active] = np.minimum(first_unseen, limits)
        active = active[(first_unseen >= limits) & (limits < ends[active])]
        lookahead = 2 * lookahead
    return frontier[frontier < ends], ends[frontier < ends]


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
