"""Lloyd's algorithm for K-Means, implemented as a ``Fit`` over shared passes.

Blocks hold one column per customer: the z-scores, then a uniform value in [0, 1) that drives all random sampling.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from cohortwise.functions.columns import array, uniform
from cohortwise.functions.vectors import squared_norms
from cohortwise.operators.passes import Blocks, Fit
from cohortwise.operators.scaling import Scaler

WeightFunction = Callable[[np.ndarray], np.ndarray]

# Process point-centre pairs in tiles of this size, so that task memory does not grow with k.
_PAIRS_PER_TILE = 1 << 17

# Centres whose squared distances to a point differ by less than this are tied.
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Partition:
    """The result of assigning customers to their nearest centre, with each cluster's mean and size.

    ``inertia`` is the sum of squared distances to the cluster means, and ``moves`` is the iteration count.
    Means and centres are equal at full convergence.
    """

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: float
    moves: int

    @classmethod
    def empty(cls, centres: np.ndarray) -> "Partition":
        """Create a result with the given centres and no assigned customers."""
        return cls(centres, centres, np.zeros(len(centres)), 0.0, 0)

    @property
    def inertia_at_centres(self) -> float:
        """The sum of squared distances to the centres."""
        return self.inertia + float(
            self.sizes @ squared_norms(self.means - self.centres)
        )

    def take(self, clusters: Sequence[int]) -> "Partition":
        """Select the given clusters and renumber them in that order."""
        clusters = np.array(clusters, dtype=int)
        return Partition(
            self.centres[clusters],
            self.means[clusters],
            self.sizes[clusters],
            self.inertia,
            self.moves,
        )


def cached_points(
    customers: DataFrame, scaler: Scaler
) -> AbstractContextManager[Blocks]:
    """Return a context manager that caches the customers as input blocks for ``lloyd``."""
    return Blocks.pack(
        customers, array([*scaler.z_scores(), uniform("customer_id", "'resample'")])
    ).cached()


def rehash_uniform(block: np.ndarray, seed: Sequence[int]) -> np.ndarray:
    """Rehash each customer's uniform value with ``seed`` to get a new value in [0, 1)."""
    multiplier = np.random.default_rng(seed).integers(1 << 63, dtype=np.uint64) * 2 + 1
    return ((block[-1] * 2.0**53).astype(np.uint64) * multiplier >> 11) / 2.0**53


def nearest_centre(
    centres: np.ndarray, points: np.ndarray, other_than: np.ndarray | None = None
) -> np.ndarray:
    """Return the nearest centre for each point (column), excluding ``other_than``. Ties go to the lowest index."""
    clusters = np.empty(points.shape[1], np.int32)
    for tile in _tiles(centres, points):
        scores = points[:, tile].T @ centres.T - squared_norms(centres) / 2
        if other_than is not None:
            scores[np.arange(len(scores)), other_than[tile]] = -np.inf
        clusters[tile] = (
            scores >= scores.max(axis=1, keepdims=True) - _TIE_TOLERANCE
        ).argmax(axis=1)
    return clusters


def lloyd(
    centres: np.ndarray,
    max_moves: int,
    settled_share: float = 0.0,
    weigh: WeightFunction | None = None,
) -> Fit[Partition]:
    """Update each centre to the mean of its points until convergence. Empty clusters keep their centres."""
    prev_centres = None
    for iteration in itertools.count():
        totals = yield partial(_aggregate_block, centres, prev_centres, weigh)
        sizes, sums, (sum_squares, n_reassigned) = np.split(totals, [len(centres), -2])
        means = np.divide(
            sums.reshape(centres.shape),
            sizes[:, None],
            out=centres.copy(),
            where=sizes[:, None] > 0,
        )
        if n_reassigned <= settled_share * sizes.sum() or iteration == max_moves:
            return Partition(
                centres,
                means,
                sizes,
                max(float(sum_squares - sizes @ squared_norms(means)), 0.0),
                iteration,
            )
        prev_centres, centres = centres, means


def _tiles(centres: np.ndarray, points: np.ndarray) -> Iterator[slice]:
    tile_size = max(_PAIRS_PER_TILE // len(centres), 256)
    return (
        slice(start, start + tile_size)
        for start in range(0, points.shape[1], tile_size)
    )


def _membership_mask(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return ``nearest_centre`` as a one-hot mask with a row per centre, so cluster sums take one matrix product."""
    scores = centres @ points
    scores -= squared_norms(centres)[:, None] / 2
    mask = scores >= scores.max(axis=0) - _TIE_TOLERANCE
    unassigned = ~mask[0]
    for row in mask[1:]:
        row &= unassigned
        unassigned ^= row
    return mask


def _aggregate_block(
    centres: np.ndarray,
    prev_centres: np.ndarray | None,
    weigh: WeightFunction | None,
    block: np.ndarray,
) -> np.ndarray:
    """Compute per-cluster sizes and coordinate sums, the sum of squares, and the number of reassigned points."""
    return sum(
        _aggregate_tile(centres, prev_centres, weigh, block[:, tile])
        for tile in _tiles(centres, block)
    )


def _aggregate_tile(
    centres: np.ndarray,
    prev_centres: np.ndarray | None,
    weigh: WeightFunction | None,
    tile: np.ndarray,
) -> np.ndarray:
    points = tile[:-1]
    weights = weigh(tile) if weigh else np.ones(tile.shape[1])
    mask = _membership_mask(centres, points)
    n_reassigned = (
        weights.sum()
        if prev_centres is None
        else weights @ ~(mask & _membership_mask(prev_centres, points)).any(axis=0)
    )
    weighted_mask = mask * weights
    sum_squares = np.einsum("ij,ij->j", points, points) @ weights
    return np.concatenate(
        [
            weighted_mask.sum(axis=1),
            (weighted_mask @ points.T).ravel(),
            [sum_squares, n_reassigned],
        ]
    )
