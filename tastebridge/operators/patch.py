"""Task-local sparse matrix of the cells in the neighbourhood of a block of users."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastebridge.functions.numeric import quantize_array
from tastebridge.operators.circles import OTHER_AXIS
from tastebridge.operators.dense import index_in


class LocalEdges(NamedTuple):
    """Edges between local user indices, sorted by ``src`` and ``dst``."""

    src: np.ndarray
    dst: np.ndarray
    overlap: np.ndarray
    cosine: np.ndarray
    sim: np.ndarray


class LocalMatrix:
    """A sparse matrix built from pages keyed by ``axis``.

    ``user`` and ``item`` hold each cell's indices into the sorted ``users`` and ``items``.
    """

    def __init__(self, pages: pa.Table, axis: str):
        page_indices = np.repeat(
            np.arange(len(pages)), pc.list_value_length(pages["n"])
        )
        ids = {
            axis: pages[axis],
            OTHER_AXIS[axis]: pc.list_flatten(pages[OTHER_AXIS[axis]]),
        }
        unique_ids = {name: column.unique().sort() for name, column in ids.items()}
        indices = {
            name: index_in(column, unique_ids[name]).astype(np.int64)
            for name, column in ids.items()
        }
        indices[axis] = indices[axis][page_indices]
        self.users = unique_ids["user_id"]
        self.items = unique_ids["item_id"]
        self.user = indices["user_id"]
        self.item = indices["item_id"]
        self.n, self.total, squares = (
            pc.list_flatten(pages[name]).to_numpy()
            for name in ("n", "total", "squares")
        )
        self.squares = np.where(np.isnan(squares), self.total * self.total, squares)
        self.cells_of, self.cells_on = _AdjacencyLists(
            self.user, self.item
        ), _AdjacencyLists(self.item, self.user)

    def edges_from(self, users: np.ndarray, min_overlap: int = 1) -> LocalEdges:
        """Compute the similarities from ``users``, which must be distinct, to all other users.

        Pairs with an undefined similarity or fewer than ``min_overlap`` co-rated items are dropped.
        """
        _, src_cells = self.cells_of(users)
        src_positions, dst_cells = self.cells_on(self.item[src_cells])
        src_cells = src_cells[src_positions]
        src, dst, pair_indices = distinct_pairs(
            self.user[src_cells], self.user[dst_cells]
        )
        dot = np.bincount(pair_indices, self.total[src_cells] * self.total[dst_cells])
        sq_src, sq_dst = (
            np.bincount(pair_indices, self.squares[a] * self.n[b])
            for a, b in ((src_cells, dst_cells), (dst_cells, src_cells))
        )
        overlap = np.bincount(pair_indices)
        cosine = dot / np.sqrt(sq_src * sq_dst)
        is_valid = np.isfinite(cosine) & (src != dst) & (overlap >= min_overlap)
        return LocalEdges(
            src[is_valid],
            dst[is_valid],
            overlap[is_valid],
            cosine[is_valid],
            quantize_array(cosine[is_valid]),
        )


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate and sort index pairs, returning both sides and each input pair's position in the result."""
    pairs, inverse = np.unique(left << 32 | right, return_inverse=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, inverse


def find_pairs(
    query_pairs: tuple[np.ndarray, np.ndarray],
    sorted_pairs: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, ...]:
    """Look up ``query_pairs`` in ``sorted_pairs`` and return the positions of the matching index pairs in each."""
    query_keys, sorted_keys = (
        left << 32 | right for left, right in (query_pairs, sorted_pairs)
    )
    positions = np.searchsorted(sorted_keys, query_keys)
    matched_indices = np.flatnonzero(
        np.append(sorted_keys, -1)[positions] == query_keys
    )
    return matched_indices, positions[matched_indices]


def top_n_indices(
    groups: np.ndarray, scores: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of the top ``n`` scores per group.

    ``groups`` must be sorted. Ties are broken by the lowest index.
    """
    start_offsets = np.flatnonzero(np.diff(groups, prepend=-1))
    thresholds = [
        np.partition(group_scores, -n)[-n] if len(group_scores) > n else -np.inf
        for group_scores in np.split(scores, start_offsets)[1:]
    ]
    candidates = np.flatnonzero(
        ~(scores < np.repeat(thresholds, np.diff(start_offsets, append=len(groups))))
    )
    order = candidates[np.lexsort((-scores[candidates], groups[candidates]))]
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(groups[order], groups[order])
    return order[ranks <= n], ranks[ranks <= n].astype(np.int32)


class _AdjacencyLists:
    """Cell indices grouped by key and sorted by member, so that sums do not depend on input order."""

    def __init__(self, keys: np.ndarray, members: np.ndarray):
        self._order = np.argsort(keys << 32 | members)
        self._counts = np.bincount(keys)
        self._ends = np.cumsum(self._counts)

    def __call__(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every cell matching one of ``keys``, return the key's position in ``keys`` and the cell index."""
        counts = self._counts[keys]
        key_positions = np.repeat(np.arange(len(keys)), counts)
        return (
            key_positions,
            self._order[
                np.arange(len(key_positions))
                + (self._ends[keys] - np.cumsum(counts))[key_positions]
            ],
        )
