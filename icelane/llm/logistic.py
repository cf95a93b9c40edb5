"""Logistic regression on a bounded sample."""

from __future__ import annotations

import numpy as np

# Fitting stops when the predicted loss reduction of a Newton step is at most this.
TOLERANCE = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def compute_logits(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the logit for each row of `features`. The last weight is the intercept."""
    return features.astype(np.float64) @ weights[:-1] + weights[-1]


def _newton_direction(
    design_matrix: np.ndarray,
    curvature: np.ndarray,
    penalty: float,
    gradient: np.ndarray,
) -> np.ndarray:
    """Approximate the Newton step by conjugate gradients, without forming the Hessian."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    for _ in range(len(gradient)):
        residual_sq_norm = residual @ residual
        if residual_sq_norm <= 1e-3 * (gradient @ gradient):
            break
        weighted_projection = curvature * (design_matrix @ direction.astype(np.float32))
        hessian_product = weighted_projection @ design_matrix + penalty * direction
        step_size = residual_sq_norm / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_sq_norm * direction
    return step


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit weights that minimise log loss with an L2 `penalty` centred on `prior` (default zero)."""
    design_matrix = np.ones((len(features), features.shape[1] + 1), np.float32)
    design_matrix[:, :-1] = features
    prior = np.zeros(design_matrix.shape[1]) if prior is None else prior

    def loss(weights: np.ndarray) -> float:
        logits = (design_matrix @ weights.astype(np.float32)).astype(np.float64)
        log_loss = np.logaddexp(0, logits).sum() - labels @ logits
        return log_loss + penalty / 2 * ((weights - prior) ** 2).sum()

    weights = prior
    while True:
        probs = sigmoid(design_matrix @ weights.astype(np.float32))
        gradient = (probs - labels).astype(np.float32) @ design_matrix + penalty * (
            weights - prior
        )
        step = _newton_direction(design_matrix, probs * (1 - probs), penalty, gradient)
        current_loss = loss(weights)
        while (
            gradient @ step > TOLERANCE
            and loss(weights - step) > current_loss - gradient @ step / 4
        ):
            step = step / 2
        if gradient @ step <= TOLERANCE:
            return weights
        weights = weights - step
