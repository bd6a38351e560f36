"""Sparse logistic regression for bounded samples small enough to fit in milliseconds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 50
_CONJUGATE_STEPS = 100
_TOLERANCE = 1e-6
# Minimal regularisation to keep the intercept finite when all examples have the same label.
_INTERCEPT_PENALTY = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.width)

    def scaled(self, factors: np.ndarray) -> SparseRows:
        """Return a copy with each column multiplied by its scale factor."""
        values = self.values * factors[self.columns]
        coo_arrays = (array[values != 0] for array in (self.rows, self.columns, values))
        return SparseRows(*coo_arrays, self.height, self.width)

    def with_column(self, values: np.ndarray) -> SparseRows:
        return SparseRows(
            np.append(self.rows, np.arange(self.height)),
            np.append(self.columns, np.full(self.height, self.width)),
            np.append(self.values, values),
            self.height,
            self.width + 1,
        )


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    intercept: float

    def probabilities(self, features: SparseRows) -> np.ndarray:
        return _sigmoid(features.times(self.weights) + self.intercept)


def fit_logistic(
    features: SparseRows,
    labels: np.ndarray,
    l2_penalty: float,
    sample_weight: np.ndarray | float = 1.0,
) -> LogisticModel:
    """Minimise log loss plus `l2_penalty * ||weights||^2 / 2` using Newton's method.

    `sample_weight` scales each example's loss; a weight of 0 excludes the example from the fit.
    """
    design = features.with_column(np.ones(features.height))
    penalties = np.append(np.full(features.width, l2_penalty), _INTERCEPT_PENALTY)

    def compute_loss(weights: np.ndarray) -> float:
        logits = design.times(weights)
        losses = np.logaddexp(0, logits) - labels * logits
        return np.sum(sample_weight * losses) + np.sum(penalties * weights**2) / 2

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        probabilities = _sigmoid(design.times(weights))
        curvature = sample_weight * probabilities * (1 - probabilities)
        return _solve_conjugate_gradient(
            lambda v: design.transposed_times(curvature * design.times(v))
            + penalties * v,
            design.transposed_times(sample_weight * (labels - probabilities))
            - penalties * weights,
        )

    weights = np.zeros(design.width)
    for _ in range(_NEWTON_STEPS):
        prev_loss = compute_loss(weights)
        step = compute_newton_step(weights)
        while (new_loss := compute_loss(weights + step)) > prev_loss:
            step /= 2
        weights += step
        if prev_loss - new_loss <= _TOLERANCE * prev_loss:
            break
    return LogisticModel(weights[:-1], float(weights[-1]))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system with the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    error = initial_error = np.sum(rhs**2)
    for _ in range(_CONJUGATE_STEPS):
        if error <= 1e-3 * initial_error:
            break
        product = matvec(direction)
        step_size = error / np.sum(direction * product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, prev_error = np.sum(residual**2), error
        direction = residual + error / prev_error * direction
    return solution


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
