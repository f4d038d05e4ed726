"""Ridge logistic regression on a bounded training set with many sparse binary features and a few dense ones."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

NEWTON_STEPS = 50
CONJUGATE_GRADIENT_STEPS = 50
TOLERANCE = 1e-3


class Design(NamedTuple):
    """A design matrix of ``width`` binary columns in COO format (``rows``, ``columns``), followed by ``dense``."""

    rows: np.ndarray
    columns: np.ndarray
    width: int
    dense: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.rows, weights[self.columns], len(self.dense))
            + self.dense @ weights[self.width :]
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(self.columns, values[self.rows], self.width),
                values @ self.dense,
            ]
        )

    def with_column(self, values: np.ndarray) -> "Design":
        return self._replace(dense=np.column_stack([self.dense, values]))

    def keeping(self, column_mask: np.ndarray) -> "Design":
        """Return a copy with the binary columns outside ``column_mask`` set to 0."""
        entry_mask = column_mask[self.columns]
        return self._replace(
            rows=self.rows[entry_mask], columns=self.columns[entry_mask]
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    design: Design, labels: np.ndarray, train_mask: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit weights to ``labels`` on the rows in ``train_mask``, constraining binary feature weights to be non-negative.

    Takes truncated Newton steps in the free variables (weights not fixed at 0) and projects each step onto the bounds.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = design.times(weights)
        return (
            train_mask @ (np.logaddexp(0, logits) - labels * logits)
            + ridge / 2 * weights @ weights
        )

    squared_design = design._replace(dense=design.dense**2)
    lower_bounds = np.concatenate(
        [np.zeros(design.width), np.full(design.dense.shape[1], -np.inf)]
    )
    weights = np.zeros(len(lower_bounds))
    loss = compute_loss(weights)
    for _ in range(NEWTON_STEPS):
        probabilities = sigmoid(design.times(weights))
        neg_gradient = (
            design.transposed_times(train_mask * (labels - probabilities))
            - ridge * weights
        )
        is_free = (weights > lower_bounds) | (neg_gradient > 0)
        if np.abs(is_free * neg_gradient).max() < TOLERANCE:
            break
        curvature = train_mask * probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            lambda vector: is_free
            * design.transposed_times(curvature * design.times(vector))
            + ridge * vector,
            squared_design.transposed_times(curvature) + ridge,
            is_free * neg_gradient,
        )
        while (
            new_loss := compute_loss(np.maximum(weights + step, lower_bounds))
        ) > loss:
            step /= 2
        weights, loss = np.maximum(weights + step, lower_bounds), new_loss
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system using conjugate gradients with a Jacobi preconditioner."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    for _ in range(CONJUGATE_GRADIENT_STEPS):
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / diagonal)
        if norm_sq < TOLERANCE * initial_norm_sq:
            break
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return solution
