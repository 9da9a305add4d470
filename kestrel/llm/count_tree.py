"""A bulk-loaded R-tree over count vectors, for finding pairs of sets that may overlap enough.

Each set is a point: its elements are hashed into groups and a coordinate is the number of elements
in one group. Two sets share at most the sum, over all groups, of the smaller of their two counts.
An inner node keeps the largest count of each coordinate and the smallest set size below it, so the
same sum bounds every pair under two nodes and whole subtrees are passed over at once.
"""

from __future__ import annotations

import numpy as np

_FAN_OUT = 16
_CELLS = 1 << 24  # counts compared at a time


def _order(points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Bulk-load order: by set size in slabs, then by the most spread coordinates within a slab."""
    spread = np.argsort(-points.astype(np.float32).var(axis=0), kind="stable")[:2]
    slab = np.argsort(np.argsort(sizes, kind="stable"), kind="stable") // (_FAN_OUT * _FAN_OUT)
    return np.lexsort((points[:, spread[-1]], points[:, spread[0]], slab))


def _bounds(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = np.empty(len(a), np.int64)
    step = max(1, _CELLS // max(1, left.shape[1]))
    for i in range(0, len(a), step):
        out[i:i + step] = np.minimum(left[a[i:i + step]], right[b[i:i + step]]).sum(axis=1, dtype=np.int64)
    return out


def pairs_within(points: np.ndarray, sizes: np.ndarray, percent: int,
                 split: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs i, j of rows that may reach ``percent`` Jaccard similarity, and their overlap bounds.

    A pair needs (100 + percent) * overlap >= percent * (size_i + size_j). No pair that reaches it is
    missed. With ``split``, only pairs with different values of it are returned.
    """
    order = _order(points, sizes)
    levels = [(points[order], sizes[order].astype(np.int64))]
    while len(levels[-1][0]) > _FAN_OUT:
        tops, least = levels[-1]
        starts = np.arange(0, len(tops), _FAN_OUT)
        levels.append((np.maximum.reduceat(tops, starts, axis=0), np.minimum.reduceat(least, starts)))
    a, b = np.triu_indices(len(levels[-1][0]))
    for depth in range(len(levels) - 1, -1, -1):
        tops, least = levels[depth]
        if depth == 0:
            keep = a != b
            if split is not None:
                keep &= split[order[a]] != split[order[b]]
            a, b = a[keep], b[keep]
        most = _bounds(tops, tops, a, b)
        keep = (100 + percent) * most >= percent * (least[a] + least[b])
        a, b, most = a[keep], b[keep], most[keep]
        if depth:
            below = len(levels[depth - 1][0])
            i, j = (x.ravel() for x in np.meshgrid(np.arange(_FAN_OUT), np.arange(_FAN_OUT), indexing="ij"))
            a, b = (a[:, None] * _FAN_OUT + i).ravel(), (b[:, None] * _FAN_OUT + j).ravel()
            keep = (a <= b) & (b < below)
            a, b = a[keep], b[keep]
    return order[a], order[b], most
