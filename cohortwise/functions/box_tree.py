"""A k-d tree of bounding boxes for batched radius queries."""

from collections.abc import Callable, Iterator

import numpy as np

from cohortwise.functions.vectors import TILE_SIZE, indices_by_value, squared_norms

BoxPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Small enough that entries are split on the jitter axis only when all their other coordinates are equal.
_JITTER_SCALE = 1e-12

_ROOT = 0
_NO_CHILD = -1


class BoxTree:
    """A spatial index over boxes or points. Nodes larger than ``leaf_size`` are split at the mean of their widest axis.

    ``draws`` are tie-breaking values in [0, 1) for identical entries, so that even a large group of duplicates
    is split into small leaves.
    """

    def __init__(
        self,
        low: np.ndarray,
        high: np.ndarray | None = None,
        leaf_size: int = TILE_SIZE,
        draws: np.ndarray | None = None,
    ):
        high = low if high is None else high
        draws = np.arange(len(low)) / max(len(low), 1) if draws is None else draws
        coords = np.column_stack([(low + high) / 2, draws * _JITTER_SCALE])
        # Each node is a span of ``_order``. ``spans`` is also the breadth-first queue, with siblings stored adjacently.
        self._order = np.arange(len(low))
        spans, splits = [(0, len(low))], []
        for start, stop in spans:
            entry_ids = self._order[start:stop]
            if stop - start <= leaf_size:
                splits.append((_NO_CHILD, 0, 0.0))
                continue
            axis, threshold = _choose_split(coords[entry_ids])
            is_above = coords[entry_ids, axis] > threshold
            middle = stop - is_above.sum()
            self._order[start:stop] = np.concatenate(
                [entry_ids[~is_above], entry_ids[is_above]]
            )
            splits.append((len(spans), axis, threshold))
            spans += [(start, middle), (middle, stop)]
        self._spans = np.array(spans)
        self._boxes = np.empty((len(spans), 2, low.shape[1]))
        self._first_child, self._axis, self._cut = map(np.array, zip(*splits))
        self._leaves = np.flatnonzero(self._first_child == _NO_CHILD)
        for node in reversed(range(len(spans))):
            entry_ids = self._order[slice(*spans[node])]
            child = self._first_child[node]
            if child == _NO_CHILD:
                lows, highs = low[entry_ids], high[entry_ids]
            else:
                lows, highs = self._boxes[child : child + 2].swapaxes(0, 1)
            self._boxes[node] = lows.min(axis=0, initial=np.inf), highs.max(
                axis=0, initial=-np.inf
            )

    @property
    def n_leaves(self) -> int:
        """The number of leaves."""
        return len(self._leaves)

    def leaf_of(
        self, points: np.ndarray, draws: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf index for each point."""
        draws = np.zeros(len(points)) if draws is None else draws
        coords = np.column_stack([points, draws * _JITTER_SCALE])
        nodes = np.zeros(len(points), dtype=int)
        while len(active_ids := np.flatnonzero(self._first_child[nodes] != _NO_CHILD)):
            parents = nodes[active_ids]
            nodes[active_ids] = self._first_child[parents] + (
                coords[active_ids, self._axis[parents]] > self._cut[parents]
            )
        return np.searchsorted(self._leaves, nodes)

    def near(
        self,
        points: np.ndarray,
        radii: np.ndarray,
        predicate: BoxPredicate | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of each leaf's entries and of the query points closer to its box than their radius.

        Each point visits its own leaf first, where a match is most likely. The caller may shrink ``radii``
        in place between yields. ``predicate(entry_ids, query_ids)`` prunes the search by selecting the query
        points that still need to be compared with those entries.
        """
        if not len(points) or not len(self._order):
            return
        own_leaves, active_ids = np.full(len(points), _ROOT), np.flatnonzero(radii > 0)
        if predicate:
            active_ids = active_ids[predicate(self._order, active_ids)]
        own_leaves[active_ids] = self._leaves[self.leaf_of(points[active_ids])]
        # Push the root first so that the full traversal starts only after every point has visited its own leaf.
        stack = [(_ROOT, active_ids, False)]
        stack += [
            (node, active_ids[rows], True)
            for node, rows in indices_by_value(own_leaves[active_ids]).items()
        ]
        while stack:
            node, query_ids, is_own_leaf = stack.pop()
            entry_ids, child = (
                self._order[slice(*self._spans[node])],
                self._first_child[node],
            )
            if child == _NO_CHILD and not is_own_leaf:
                query_ids = query_ids[own_leaves[query_ids] != node]
            if predicate:
                query_ids = query_ids[predicate(entry_ids, query_ids)]
            queries = points.take(query_ids, axis=0)
            query_ids = query_ids[
                squared_norms(queries - queries.clip(*self._boxes[node]))
                < radii[query_ids] ** 2
            ]
            if child == _NO_CHILD:
                yield from (
                    (entry_ids, query_ids[start : start + TILE_SIZE])
                    for start in range(0, len(query_ids), TILE_SIZE)
                )
            elif len(query_ids):
                stack += [(child, query_ids, False), (child + 1, query_ids, False)]


def _choose_split(coords: np.ndarray) -> tuple[int, float]:
    """Return the axis with the largest mean absolute deviation and a threshold that leaves neither side empty."""
    offsets = coords - coords[0]
    axis = int(np.abs(offsets - offsets.mean(axis=0)).sum(axis=0).argmax())
    values = coords[:, axis]
    return axis, float(
        np.clip(values.mean(), values.min(), np.nextafter(values.max(), -np.inf))
    )
