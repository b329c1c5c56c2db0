"""Class-balanced, L2-regularised logistic regression using Newton's method, as a ``Fit`` over shared passes.

Blocks hold one column per labelled customer: the label, the fold, then the unscaled features.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np

from cohortwise.operators.passes import Fit
from cohortwise.operators.scaling import safe_scales

NO_FOLD = -1
MAX_ITERATIONS = 500

# Newton's method converges quadratically, so after a step this small the error is about 1e-10.
_STEP_TOLERANCE = 1e-5


@dataclass(frozen=True)
class ModelVariant:
    """A model's held-out fold and inverse regularisation strength ``c``."""

    held_out: int = NO_FOLD
    c: float = 1.0


def logistic_regression(variant: ModelVariant) -> Fit[dict | None]:
    """Minimise ``sum(weight * logloss) + sum(coefficient ** 2) / (2 * c)`` on features standardised per fit.

    Each class gets half of the total weight, and the intercept is not regularised. Return a row of the model
    table, or None if the training data contains only one class.
    """
    n_rows, n_responders, *sums = yield partial(_compute_counts_and_sums, variant)
    if not 0 < n_responders < n_rows:
        return None
    means = np.array(sums) / n_rows
    correction, mean_squares = np.split(
        (yield partial(_sum_deviations, variant, means)) / n_rows, 2
    )
    means = means + correction
    scales = safe_scales(means, np.sqrt((mean_squares - correction**2).clip(min=0)))

    class_weights = n_rows / (2 * np.array([n_rows - n_responders, n_responders]))
    penalty = np.array([0, *[1 / variant.c] * len(means)])
    params = np.zeros(len(penalty))
    step = np.zeros(len(penalty))
    best_loss = np.inf
    for _ in range(MAX_ITERATIONS):
        trial = params + step
        terms = yield partial(
            _compute_newton_terms, variant, means, scales, class_weights, trial
        )
        [loss], gradient, hessian = np.split(terms, [1, 1 + len(trial)])
        loss += penalty @ trial**2 / 2
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        params, best_loss = trial, loss
        step = -np.linalg.solve(
            hessian.reshape(len(trial), -1) + np.diag(penalty),
            gradient + penalty * trial,
        )
        if np.abs(step).max() < _STEP_TOLERANCE:
            intercept, *coefficients = params + step
            return {
                "held_out": variant.held_out,
                "c": variant.c,
                "n_labelled": int(n_rows),
                "n_responders": int(n_responders),
                "means": means,
                "scales": scales,
                "coefficients": coefficients,
                "intercept": intercept,
            }
    raise ArithmeticError(
        f"Logistic regression did not converge in {MAX_ITERATIONS} steps."
    )


def _select_training_data(
    variant: ModelVariant, block: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the labels and features, excluding the variant's held-out fold."""
    if variant.held_out != NO_FOLD:
        block = block.compress(block[1] != variant.held_out, axis=1)
    return block[0], block[2:]


def _compute_counts_and_sums(variant: ModelVariant, block: np.ndarray) -> np.ndarray:
    labels, features = _select_training_data(variant, block)
    return np.array([len(labels), labels.sum(), *features.sum(axis=1)])


def _sum_deviations(
    variant: ModelVariant, means: np.ndarray, block: np.ndarray
) -> np.ndarray:
    deviations = _select_training_data(variant, block)[1] - means[:, None]
    return np.concatenate([deviations.sum(axis=1), (deviations**2).sum(axis=1)])


def _compute_newton_terms(
    variant: ModelVariant,
    means: np.ndarray,
    scales: np.ndarray,
    class_weights: np.ndarray,
    model: np.ndarray,
    block: np.ndarray,
) -> np.ndarray:
    """Compute the weighted loss, gradient and Hessian for ``model``."""
    labels, features = _select_training_data(variant, block)
    design = np.vstack(
        [np.ones(len(labels)), (features - means[:, None]) / scales[:, None]]
    )
    log_odds = model @ design
    softplus = log_odds.clip(min=0) + np.log1p(np.exp(-np.abs(log_odds)))
    probabilities = np.exp(log_odds - softplus)
    weights = class_weights[labels.astype(int)]
    loss = weights @ (softplus - labels * log_odds)
    gradient = design @ (weights * (probabilities - labels))
    hessian = (design * (weights * probabilities * (1 - probabilities))) @ design.T
    return np.concatenate([[loss], gradient, hessian.ravel()])
