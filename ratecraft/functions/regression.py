"""Penalised least squares for one user's ratings."""

from typing import NamedTuple

import numpy as np

MAX_NEWTON_STEPS = 1000
TOLERANCE = 1e-9


class Penalty(NamedTuple):
    """Elastic net penalty `l1 * sum(|w|) + l2 * sum(w**2) / 2`, added to half the squared error.

    If `per_row` is set, the penalty is scaled by the number of rows.
    """

    l1: float
    l2: float
    per_row: bool


class Sample(NamedTuple):
    """A regression problem, mean-centred so that the intercept is not penalised."""

    n_rows: int
    design: np.ndarray
    target: np.ndarray
    design_means: np.ndarray
    target_mean: float

    @classmethod
    def of_rows(cls, design: np.ndarray, target: np.ndarray) -> "Sample":
        design_means = design.mean(axis=0)
        target_mean = target.mean()
        return cls(
            len(target),
            design - design_means,
            target - target_mean,
            design_means,
            target_mean,
        )

    @classmethod
    def of_moments(cls, moments: np.ndarray) -> "Sample":
        """Build an equivalent problem from the Gram matrix of the columns (1, target, *design)."""
        n_rows = moments[0, 0]
        means = moments[0, 1:] / n_rows
        eigvals, eigvecs = np.linalg.eigh(
            moments[1:, 1:] - n_rows * np.outer(means, means)
        )
        root = (eigvecs * np.sqrt(np.maximum(eigvals, 0))).T
        return cls(round(n_rows), root[:, 1:], root[:, 0], means[1:], means[0])

    def solve(self, penalty: Penalty) -> tuple[float, np.ndarray]:
        """Return the intercept and weights of the unique minimiser."""
        scale = self.n_rows if penalty.per_row else 1
        if penalty.l1:
            weights = _solve_elastic_net(
                self.design, self.target, penalty.l1 * scale, penalty.l2 * scale
            )
        else:
            weights = _solve_ridge(self.design, self.target, penalty.l2 * scale)
        return self.target_mean - self.design_means @ weights, weights


def _solve_ridge(design: np.ndarray, target: np.ndarray, l2: float) -> np.ndarray:
    n_rows, n_columns = design.shape
    if n_rows < n_columns:
        return design.T @ np.linalg.solve(
            design @ design.T + l2 * np.eye(n_rows), target
        )
    return np.linalg.solve(
        design.T @ design + l2 * np.eye(n_columns), design.T @ target
    )


def _solve_elastic_net(
    design: np.ndarray, target: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    """Solve the elastic net with Newton's method on the dual, optimising over the residuals.

    The dual is piecewise quadratic, so one step reaches the exact optimum once the active set
    (the non-zero weights) is correct. This takes only a few iterations even with collinear
    features, where coordinate descent converges slowly.
    """

    def evaluate_dual(residuals: np.ndarray) -> tuple[np.ndarray, float]:
        correlations = residuals @ design
        weights = (correlations - correlations.clip(-l1, l1)) / l2
        diff = residuals - target
        return weights, (diff @ diff + l2 * weights @ weights) / 2

    residuals = target
    weights, objective = evaluate_dual(residuals)
    for _ in range(MAX_NEWTON_STEPS):
        gradient = residuals - target + design @ weights
        if gradient @ gradient <= TOLERANCE**2 * (1 + target @ target):
            break
        active = design[:, weights != 0]
        step = gradient - active @ _solve_ridge(active, gradient, l2)
        max_objective = objective * (1 + 1e-12)
        weights, objective = evaluate_dual(residuals - step)
        while objective > max_objective - 1e-4 * (gradient @ step):
            step /= 2
            weights, objective = evaluate_dual(residuals - step)
        residuals = residuals - step
    return weights
