"""Compute anchor-based similarities between two groups of users within a task, using dense matrix multiplication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastebridge.functions.numeric import quantize_array

PAIRS_PER_BATCH = 1 << 18

_ITEMS_PER_MATMUL = 64


def implied_similarities(
    left_anchors: pa.Array,
    right_anchors: pa.Array,
    batch_size: int,
    significance_threshold: int = 1,
) -> Iterator[tuple[int, np.ndarray]]:
    """For each batch of ``batch_size`` left users, yield its start offset and its similarities to all right users.

    A similarity is NaN where no anchor is shared or a norm is 0. If the overlap is below ``significance_threshold``,
    it is scaled by ``overlap / significance_threshold``. Memory use does not depend on the number of distinct anchors.
    """
    items = left_anchors.flatten().field("item_id").unique()
    # Multiplying corresponding measures gives the dot product, the two squared norms and the overlap.
    left = _SparseAnchorMatrix(left_anchors, items, ("total", "squares", "n"))
    right = _SparseAnchorMatrix(right_anchors, items, ("total", "n", "squares"))
    num_measures = 4 if significance_threshold > 1 else 3
    for start in range(0, len(left_anchors), batch_size):
        users = range(start, min(start + batch_size, len(left_anchors)))
        batch_items = left.items_of(users)
        sums = np.zeros((num_measures, len(users), len(right_anchors)))
        for chunk in np.split(
            batch_items, range(_ITEMS_PER_MATMUL, len(batch_items), _ITEMS_PER_MATMUL)
        ):
            sums += (
                left.dense(users, chunk)[:num_measures].swapaxes(1, 2)
                @ right.dense(right.users, chunk)[:num_measures]
            )
        with np.errstate(invalid="ignore", divide="ignore"):
            sims = sums[0] / np.sqrt(sums[1] * sums[2])
        if significance_threshold > 1:
            sims = (
                sims
                * np.minimum(sums[3], significance_threshold)
                / significance_threshold
            )
        yield start, quantize_array(sims)


def index_in(
    values: pa.Array | pa.ChunkedArray, value_set: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each value's first occurrence in ``value_set``, or -1 if it is absent."""
    return pc.index_in(values, value_set, skip_nulls=True).fill_null(-1).to_numpy()


class _SparseAnchorMatrix:
    """A sparse matrix of users' anchor cells, with items indexed by their position in ``items``."""

    def __init__(self, anchors: pa.Array, items: pa.Array, measures: tuple[str, ...]):
        cells = anchors.flatten()
        self.users = range(len(anchors))
        self._user = np.repeat(np.arange(len(anchors)), anchors.value_lengths())
        self._item = index_in(cells.field("item_id"), items)
        self._item_count = len(items)
        self._measures = np.array(
            [*(cells.field(name).to_numpy() for name in measures), np.ones(len(cells))]
        )

    def items_of(self, users: range) -> np.ndarray:
        return np.unique(self._item[self._span(users)])

    def dense(self, users: range, items: np.ndarray) -> np.ndarray:
        """Return a (measure, item, user) array with 0 for unrated cells. The last measure is 1 for every rated cell."""
        item_to_row = np.full(self._item_count + 1, -1)
        span = self._span(users)
        item_to_row[items] = np.arange(len(items))
        cell_indices = np.flatnonzero(item_to_row[self._item[span]] >= 0) + span.start
        dense = np.zeros((len(self._measures), len(items), len(users)))
        dense[
            :,
            item_to_row[self._item[cell_indices]],
            self._user[cell_indices] - users.start,
        ] = self._measures[:, cell_indices]
        return dense

    def _span(self, users: range) -> slice:
        return slice(*np.searchsorted(self._user, [users.start, users.stop]))
