"""In-memory logistic regression for datasets that are small by construction."""

import numpy as np

_NEWTON_STEPS = 100
_MIN_STEP_SIZE = 1e-9
_GRADIENT_STEPS = 150


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def logit(probability: np.ndarray) -> np.ndarray:
    """Convert probabilities to log-odds."""
    return np.log(probability / (1 - probability))


def fit_dense(features: np.ndarray, targets: np.ndarray, ridge: float) -> np.ndarray:
    """Fit weights for a few dense features to target probabilities using damped Newton steps."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (predicted - targets) + ridge * weights
        hessian = features.T * (predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        while np.abs(step).max() > _MIN_STEP_SIZE and compute_loss(
            weights - step
        ) >= compute_loss(weights):
            step /= 2
        if np.abs(step).max() <= _MIN_STEP_SIZE:
            break
        weights -= step
    return weights


def fit_sparse(
    buckets: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    bias: float,
    ridge: float,
) -> np.ndarray:
    """Fit one weight per bucket with a fixed ``bias``, given each row's active bucket indices.

    Uses Nesterov accelerated gradient descent, with per-weight step sizes set by curvature bounds.
    """
    buckets_per_row = buckets.shape[1]

    def sum_by_bucket(row_values: np.ndarray) -> np.ndarray:
        return np.bincount(buckets.ravel(), np.repeat(row_values, buckets_per_row))

    max_curvature = sum_by_bucket(sample_weights * buckets_per_row / 4) + ridge
    weights = lookahead = np.zeros(len(max_curvature))
    for step in range(_GRADIENT_STEPS):
        errors = sigmoid(bias + lookahead[buckets].sum(axis=1)) - targets
        prev_weights = weights
        weights = (
            lookahead
            - (sum_by_bucket(sample_weights * errors) + ridge * lookahead)
            / max_curvature
        )
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
