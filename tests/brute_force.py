"""Brute-force NumPy reference implementations that share no code with the library."""

from collections.abc import Iterator

import numpy as np


def z_scores(values: np.ndarray, like: np.ndarray | None = None) -> np.ndarray:
    like = values if like is None else like
    return (values - like.mean(axis=0)) / scales(like)


def scales(values: np.ndarray) -> np.ndarray:
    return np.where(np.ptp(values, axis=0) == 0, 1, values.std(axis=0))


def distances_from_each(
    origins: np.ndarray, points: np.ndarray
) -> Iterator[np.ndarray]:
    columns = np.ascontiguousarray(points.T, dtype=float)
    offsets = np.empty_like(columns)
    for origin in origins:
        np.subtract(columns, origin[:, None], out=offsets)
        yield np.sqrt(np.einsum("ij,ij->j", offsets, offsets))


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.reshape(
        list(distances_from_each(other_points, points)),
        (len(other_points), len(points)),
    ).T


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def lloyd(
    points: np.ndarray, centres: np.ndarray, max_moves: int = 300
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run Lloyd's k-means algorithm and return the labels, centres and iteration count."""
    labels = pairwise_distances(points, centres).argmin(axis=1)
    n_iter = 0
    while n_iter < max_moves:
        centres = centres.copy()
        centres[np.unique(labels)] = cluster_means(points, labels)
        previous_labels = labels
        labels = pairwise_distances(points, centres).argmin(axis=1)
        n_iter = n_iter + 1
        if (previous_labels == labels).all():
            break
    return labels, centres, n_iter


def median_inertia(points: np.ndarray, k: int, n_starts: int = 21) -> float:
    """Return the median inertia over ``n_starts`` runs, each with a single k-means++ initialization."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_starts):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            sq_distances = pairwise_distances(points, centres).min(axis=1) ** 2
            centres = np.vstack(
                [
                    centres,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        labels, centres, _ = lloyd(points, centres)
        inertias.append(((points - centres[labels]) ** 2).sum())
    return float(np.median(inertias))


def dbscan(
    points: np.ndarray, radius: float, min_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return DBSCAN labels and a core point mask, expanding clusters from core points in row order."""
    neighbourhoods = [
        np.flatnonzero(distances <= radius)
        for distances in distances_from_each(points, points)
    ]
    is_core = np.array(
        [len(neighbours) >= min_points for neighbours in neighbourhoods], dtype=bool
    )
    labels = np.full(len(points), -1)
    for seed_index in np.flatnonzero(is_core):
        if labels[seed_index] < 0:
            labels[seed_index], stack = labels.max() + 1, [seed_index]
            while stack:
                neighbours = neighbourhoods[stack.pop()]
                neighbours = neighbours[labels[neighbours] < 0]
                labels[neighbours] = labels[seed_index]
                stack.extend(neighbours[is_core[neighbours]])
    return labels, is_core


def mean_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each point's mean distance to each cluster, in ascending label order, excluding the point itself."""
    _, codes, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    sums = np.array(
        [
            np.bincount(codes, distances)
            for distances in distances_from_each(points, points)
        ]
    )
    return sums / np.maximum(sizes - np.eye(len(sizes))[codes], 1)


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    _, codes, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    means = mean_distances(points, labels)
    is_own_cluster = np.eye(len(sizes), dtype=bool)[codes]
    intra_dist = means[is_own_cluster]
    inter_dist = np.where(is_own_cluster, np.inf, means).min(axis=1)
    return np.where(
        sizes[codes] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist).clip(min=1e-300),
        0,
    )


def davies_bouldin(points: np.ndarray, labels: np.ndarray) -> float:
    centres = cluster_means(points, labels)
    scatter = np.array(
        [
            pairwise_distances(points[labels == j], c[None]).mean()
            for j, c in zip(np.unique(labels), centres)
        ]
    )
    separation = pairwise_distances(centres, centres)
    return float(
        ((scatter[:, None] + scatter) / np.where(separation == 0, np.inf, separation))
        .max(axis=1)
        .mean()
    )


def principal_components(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the loadings and explained variance ratios of the first two principal components."""
    _, singular_values, loadings = np.linalg.svd(points, full_matrices=False)
    components = [row * np.sign(row[np.abs(row).argmax()]) for row in loadings[:2]]
    return np.array(components), (singular_values**2 / (singular_values**2).sum())[:2]


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, c: float = 1.0
) -> np.ndarray:
    """Fit by damped iteratively reweighted least squares, and return the intercept followed by the coefficients."""
    design = np.column_stack([np.ones(len(features)), z_scores(features)])
    weights = len(labels) / (
        2 * np.where(labels == 1, labels.sum(), (1 - labels).sum())
    )
    ridge = np.diag([0, *[1 / c] * features.shape[1]])
    params = np.zeros(design.shape[1])
    for _ in range(80):
        probs = _sigmoid(design @ params)
        gradient = design.T @ (weights * (probs - labels)) + ridge @ params
        params -= (
            np.linalg.solve(
                design.T * (weights * probs * (1 - probs)) @ design + ridge, gradient
            )
            / 2
        )
    assert np.abs(gradient).max() < 1e-6
    return params


def predict(
    train_features: np.ndarray,
    labels: np.ndarray,
    test_features: np.ndarray,
    c: float = 1.0,
) -> np.ndarray:
    intercept, *coefficients = fit_logistic_regression(train_features, labels, c)
    return _sigmoid(
        intercept
        + (z_scores(test_features, like=train_features) * coefficients).sum(axis=1)
    )


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    if len(set(labels)) < 2:
        return np.nan
    negatives = scores[labels == 0]
    return float(
        np.mean(
            [
                (score > negatives).mean() + (score == negatives).mean() / 2
                for score in scores[labels == 1]
            ]
        )
    )


def quantile_bins(values: np.ndarray, n_bins: int = 10) -> np.ndarray:
    ranks = np.searchsorted(np.sort(values), values)
    return np.maximum(-(-n_bins * ranks // max(len(values) - 1, 1)), 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds.clip(min=-700)))
