"""Initialize K-Means centres from the full dataset with k-means|| (Bahmani et al., 2012).

A few passes oversample candidate centres, favouring customers far from the existing candidates. A final pass assigns
every customer to the nearest candidate. Each initialization then reduces these weighted micro-clusters to k centres.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from cohortwise.functions.vectors import squared_norms
from cohortwise.operators.lloyd import (
    WeightFunction,
    lloyd,
    nearest_centre,
    rehash_uniform,
)
from cohortwise.operators.passes import Blocks, run_on_block

N_ROUNDS = 3
MIN_DRAWS_PER_ROUND = 512

# Passes only support sum aggregation, so sampled customers are hashed into slots and collisions are averaged.
_SLOTS_PER_DRAW = 4


@dataclass(frozen=True)
class MicroClusters:
    """A summary of all customers as the ``means`` and ``sizes`` of small groups of nearby points."""

    means: np.ndarray
    sizes: np.ndarray

    def start(self, k: int, max_moves: int, rng: np.random.Generator) -> np.ndarray:
        """Return ``k`` initial centres, or fewer if there are not enough micro-clusters."""
        seeds = np.array(list(itertools.islice(self._spread_out(rng), k)))
        block = np.vstack([self.means.T, self.sizes])
        return run_on_block(
            lloyd(seeds, max_moves, weigh=lambda cluster_block: cluster_block[-1]),
            block,
        ).means

    def _spread_out(self, rng: np.random.Generator) -> Iterator[np.ndarray]:
        """Yield greedy k-means++ seeds (Arthur and Vassilvitskii, 2007), taking the best of three weighted samples."""
        sq_distances, weights, n_trials = (
            np.full(len(self.means), np.inf),
            self.sizes,
            1,
        )
        while weights.any():
            candidates = rng.choice(
                len(self.means), n_trials, p=weights / weights.sum()
            )
            trial_sq_distances = np.array(
                [
                    np.minimum(sq_distances, squared_norms(self.means - self.means[i]))
                    for i in candidates
                ]
            )
            best = (trial_sq_distances @ self.sizes).argmin()
            yield self.means[candidates[best]]
            sq_distances, weights, n_trials = (
                trial_sq_distances[best],
                trial_sq_distances[best] * self.sizes,
                3,
            )


def build_micro_clusters(
    blocks: Blocks,
    shape: tuple[int, int],
    max_clusters: int,
    seed: int,
    weight_fns: Sequence[WeightFunction | None] = (None,),
) -> list[MicroClusters]:
    """Build one set of micro-clusters per weight function. ``shape`` is ``(n_customers, n_features)``."""
    n_customers, n_features = shape
    n_draws = max(MIN_DRAWS_PER_ROUND, 2 * max_clusters)
    candidates = np.zeros((1, n_features))
    cost = float(n_customers * n_features)
    for round_index in range(N_ROUNDS):
        # Sample using the cost from the previous pass to avoid an extra pass to recompute it.
        [totals] = blocks.add_up(
            [
                (
                    0,
                    partial(
                        _sample_candidates,
                        candidates,
                        n_draws,
                        cost,
                        [seed, round_index],
                    ),
                )
            ]
        )
        slot_sums = totals[:-1].reshape(n_features + 1, -1)
        cost = totals[-1]
        candidates = np.vstack([candidates, _micro_clusters_from_sums(slot_sums).means])
    [totals] = blocks.add_up(
        [(0, partial(_aggregate_by_candidate, candidates, weight_fns))]
    )
    return [
        _micro_clusters_from_sums(sums)
        for sums in totals.reshape(len(weight_fns), n_features + 1, -1)
    ]


def _sample_candidates(
    candidates: np.ndarray,
    n_draws: int,
    cost: float,
    seed: Sequence[int],
    block: np.ndarray,
) -> np.ndarray:
    """Return per-slot sums of sampled customers, then the block's total squared distance to the nearest candidates."""
    points = block[:-1]
    n_slots = _SLOTS_PER_DRAW * n_draws
    sq_distances = squared_norms(
        points.T - candidates[nearest_centre(candidates, points)]
    )
    sampled = block[
        :, rehash_uniform(block, [*seed, 1]) * cost < n_draws * sq_distances
    ]
    slots = (rehash_uniform(sampled, [*seed, 2]) * n_slots).astype(int)
    return np.append(
        _weighted_group_sums(slots, n_slots, sampled[:-1], np.ones(len(slots))),
        sq_distances.sum(),
    )


def _aggregate_by_candidate(
    candidates: np.ndarray,
    weight_fns: Sequence[WeightFunction | None],
    block: np.ndarray,
) -> np.ndarray:
    assignments = nearest_centre(candidates, block[:-1])
    weight_arrays = (
        weight_fn(block) if weight_fn else np.ones(len(assignments))
        for weight_fn in weight_fns
    )
    return np.concatenate(
        [
            _weighted_group_sums(assignments, len(candidates), block[:-1], weights)
            for weights in weight_arrays
        ]
    )


def _weighted_group_sums(
    groups: np.ndarray, n_groups: int, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the per-group weighted sums of each coordinate, followed by the per-group total weights."""
    return np.concatenate(
        [np.bincount(groups, row, n_groups) for row in (*(points * weights), weights)]
    )


def _micro_clusters_from_sums(sums: np.ndarray) -> MicroClusters:
    sums = sums[:, sums[-1] > 0]
    return MicroClusters((sums[:-1] / sums[-1]).T, sums[-1])
