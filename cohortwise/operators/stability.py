"""Measure cluster stability with bootstrap resampling (Hennig, 2007)."""

from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from cohortwise.functions.columns import named_exprs
from cohortwise.functions.frames import create_small_df, repartition_across_cores
from cohortwise.operators.kmeans import (
    MAX_ITERATIONS,
    N_STARTS,
    SEED,
    CONVERGENCE_FRACTION,
    KMeansModel,
)
from cohortwise.operators.lloyd import (
    WeightFunction,
    cached_points,
    lloyd,
    nearest_centre,
    rehash_uniform,
)
from cohortwise.operators.seeding import build_micro_clusters
from cohortwise.schemas import CUSTOMER_ID

# Inclusive Jaccard similarity bounds: the minimum for a recovered cluster and the maximum for a dissolved one.
RECOVERED_THRESHOLD = 0.75
DISSOLVED_THRESHOLD = 0.5

_POISSON_CDF = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 16)]))


def compute_cluster_stability(
    customers: DataFrame,
    model: KMeansModel,
    n_resamples: int = 20,
    seed: int = SEED,
    n_starts: int = N_STARTS,
    settled_share: float = CONVERGENCE_FRACTION,
) -> DataFrame:
    """Summarize each cluster's Jaccard similarity to its best match in every bootstrap resample.

    Each resample is clustered like the original data, using the best of ``n_starts`` initializations on all its
    customers. Resamples with no members of a cluster are uninformative and excluded from its ``n_resamples``.

    Resamples are represented by Poisson weights that tasks derive from the customer id, so they are never
    materialized and can all be reclustered in the same passes.
    """
    similarities = np.empty((0, len(model.partition.sizes)))
    if model.scaler.n_customers:
        similarities = _similarities(
            customers, model, n_resamples, seed, n_starts, settled_share
        )
    rows = [
        (cluster, int(size), jaccard_scores[~np.isnan(jaccard_scores)].tolist())
        for cluster, (size, jaccard_scores) in enumerate(
            zip(model.partition.sizes, similarities.T)
        )
    ]
    verdict_sql = f"""CASE
        WHEN count(jaccard) = 0 THEN 'not drawn'
        WHEN avg(jaccard) >= {RECOVERED_THRESHOLD} THEN 'stable'
        WHEN avg(jaccard) > {DISSOLVED_THRESHOLD} THEN 'doubtful'
        ELSE 'unstable' END"""
    return (
        create_small_df(
            customers.sparkSession,
            rows,
            "cluster INT, n_customers BIGINT, found ARRAY<DOUBLE>",
        )
        .selectExpr("*", "explode_outer(found) AS jaccard")
        .groupBy("cluster", "n_customers")
        .agg(
            *named_exprs(
                n_resamples="count(jaccard)",
                n_recovered=f"count_if(jaccard >= {RECOVERED_THRESHOLD})",
                n_dissolved=f"count_if(jaccard <= {DISSOLVED_THRESHOLD})",
                mean_jaccard="avg(jaccard)",
                min_jaccard="min(jaccard)",
                verdict=verdict_sql,
            )
        )
    )


def bootstrap_weights(seed: int, resample_index: int, block: np.ndarray) -> np.ndarray:
    """Return the number of times each customer in the block appears in the resample."""
    return np.searchsorted(
        _POISSON_CDF, rehash_uniform(block, [seed, resample_index])
    ).astype(float)


def _similarities(
    customers: DataFrame,
    model: KMeansModel,
    n_resamples: int,
    seed: int,
    n_starts: int,
    settled_share: float,
) -> np.ndarray:
    """Return best-match Jaccard similarities, with one row per non-empty resample and one column per cluster."""
    centres = model.partition.centres
    rng = np.random.default_rng(seed)
    k = len(centres)
    weight_fns = [
        partial(bootstrap_weights, seed, resample_index)
        for resample_index in range(n_resamples)
    ]
    with cached_points(
        repartition_across_cores(customers, CUSTOMER_ID), model.scaler
    ) as blocks:
        micro_cluster_sets = build_micro_clusters(
            blocks, model.scaler.shape, k, seed, weight_fns
        )
        resamples = [
            (weigh, clusters)
            for weigh, clusters in zip(weight_fns, micro_cluster_sets)
            if len(clusters.sizes)
        ]
        fits = [
            lloyd(
                clusters.start(k, MAX_ITERATIONS, rng),
                MAX_ITERATIONS,
                settled_share,
                weigh,
            )
            for weigh, clusters in resamples
            for _ in range(n_starts)
        ]
        best_fits = (
            min(restarts, key=lambda fit: fit.inertia)
            for restarts in batched(blocks.run(fits), n_starts)
        )
        aggregations = [
            (0, partial(_compute_contingency_matrix, centres, fit.centres, weigh))
            for fit, (weigh, _) in zip(best_fits, resamples)
        ]
        contingency_matrices = blocks.add_up(aggregations)
    return np.reshape(
        [_best_jaccard(matrix.reshape(k, -1)) for matrix in contingency_matrices],
        (-1, k),
    )


def _compute_contingency_matrix(
    centres: np.ndarray,
    resample_centres: np.ndarray,
    weigh: WeightFunction,
    block: np.ndarray,
) -> np.ndarray:
    """Count the distinct sampled customers in each (original cluster, resample cluster) pair, as a flat array."""
    points = block[:-1, weigh(block) > 0]
    pair_indices = nearest_centre(centres, points) * len(
        resample_centres
    ) + nearest_centre(resample_centres, points)
    return np.bincount(pair_indices, minlength=len(centres) * len(resample_centres))


def _best_jaccard(contingency: np.ndarray) -> np.ndarray:
    """Return each original cluster's highest Jaccard similarity, or NaN if none of its members were sampled."""
    union = (
        contingency.sum(axis=1, keepdims=True) + contingency.sum(axis=0) - contingency
    )
    return np.where(
        contingency.any(axis=1), (contingency / union.clip(min=1)).max(axis=1), np.nan
    )
