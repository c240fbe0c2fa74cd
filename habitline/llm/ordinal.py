"""Cumulative-link ordinal regression on sparse binary features.

All grades share one score, the sum of an example's feature weights. Ordered thresholds map the
score to grades: ``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

import numpy as np
import pyarrow as pa

L1_PENALTY = 0.3
STEPS = 200

_MAX_STEP = 1.0
_MIN_GAP = 0.01


def fit_ordinal(
    examples: pa.ListArray,
    grades: np.ndarray,
    n_features: int,
    l1_penalty: float = L1_PENALTY,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to feature index lists and zero-based grades.

    Maximises the L1-penalised likelihood, which leaves most weights at zero. Weights are
    non-negative, so benign words cannot offset toxic ones. Each parameter has its own step size,
    which grows while its gradient keeps the same sign (Rprop), because common and rare features
    differ too much for a single learning rate.
    """
    rows = examples.value_parent_indices().to_numpy()
    features = examples.flatten().to_numpy()
    n_thresholds = max(grades.max(initial=0), 1)
    # Parameter layout: the weights, the first threshold, then the gaps between thresholds.
    lower_bounds = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(n_thresholds - 1, _MIN_GAP)]
    )

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return parameters[:n_features], np.cumsum(parameters[n_features:])

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights, thresholds = unpack(parameters)
        scores = np.bincount(rows, weights[features], len(grades))
        score_grad, threshold_grad = compute_loss_gradients(scores, grades, thresholds)
        weight_grad = np.bincount(features, score_grad[rows], n_features) + l1_penalty
        return np.concatenate([weight_grad, np.cumsum(threshold_grad[::-1])[::-1]])

    parameters = np.concatenate([np.zeros(n_features), np.ones(n_thresholds)])
    step_sizes = np.full(len(lower_bounds), 0.1)
    prev_sign = np.zeros(len(lower_bounds))
    for _ in range(STEPS):
        grad_sign = np.sign(compute_gradient(parameters))
        sign_changed = grad_sign * prev_sign < 0
        step_sizes = np.minimum(
            step_sizes * np.where(sign_changed, 0.5, 1.2), _MAX_STEP
        )
        prev_sign = np.where(sign_changed, 0, grad_sign)
        parameters = np.maximum(parameters - prev_sign * step_sizes, lower_bounds)
    return unpack(parameters)


def compute_loss_gradients(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = bounds[grades], bounds[grades + 1]
    prob_above = _sigmoid(scores - upper)
    prob_below = _sigmoid(lower - scores)
    gap_term = 1 / np.expm1(upper - lower)
    lower_terms = np.bincount(grades, prob_below + gap_term, len(bounds))
    upper_terms = np.bincount(grades + 1, prob_above + gap_term, len(bounds))
    return prob_above - prob_below, (lower_terms - upper_terms)[1:-1]


def sum_weights(examples: pa.ListArray, weights: np.ndarray) -> np.ndarray:
    """Score each example by summing the weights at its feature indices."""
    rows = examples.value_parent_indices().to_numpy()
    features = examples.flatten().to_numpy()
    return np.bincount(rows, weights[features], len(examples)).astype(np.float64)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
