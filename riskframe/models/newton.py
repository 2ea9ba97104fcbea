"""Driver-side Newton updates between passes of a logistic regression fit."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_LOSS_TOLERANCE = 1e-8
_WEIGHT_TOLERANCE = 1e-6
_MAX_SWEEPS = 1000


class Derivatives(NamedTuple):
    """The log loss, gradient and Hessian, each summed over ``n`` rows. The intercept comes first."""

    n: int
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray

    @classmethod
    def from_terms(cls, terms: np.ndarray) -> "Derivatives":
        """Unpack the row count, loss, gradient and Hessian from a flat vector."""
        dim = math.isqrt(len(terms) - 2)
        return cls(
            round(terms[0]),
            terms[1],
            terms[2 : 2 + dim],
            terms[2 + dim :].reshape(dim, dim),
        )

    def of(self, indices: Sequence[int]) -> "Derivatives":
        """Return the derivatives restricted to the weights at ``indices``."""
        return self._replace(
            gradient=self.gradient[indices],
            hessian=self.hessian[np.ix_(indices, indices)],
        )

    def class_counts_at_zero(self) -> tuple[int, int]:
        """Return the (negative, positive) row counts. Only valid at zero weights, where every probability is 0.5."""
        negatives = round(self.n / 2 + self.gradient[0])
        return negatives, self.n - negatives


class NewtonSearch:
    """Damped Newton solver for mean log loss plus an elastic-net penalty on the standardised weights.

    Compute the derivatives at ``weights`` and pass them to :meth:`advance` until ``is_done``.
    """

    def __init__(
        self,
        at_zero: Derivatives,
        penalty: float,
        l1_share: float,
        start: np.ndarray | None = None,
    ):
        self._to_original = _unstandardization_matrix(at_zero)
        penalty_mask = np.arange(len(at_zero.gradient)) > 0
        self._l1 = penalty_mask * penalty * l1_share
        self._l2 = penalty_mask * penalty * (1 - l1_share)
        if start is None:
            negatives, positives = at_zero.class_counts_at_zero()
            self._point = np.where(
                penalty_mask, 0.0, math.log((positives + 0.5) / (negatives + 0.5))
            )
        else:
            self._point = np.linalg.lstsq(self._to_original, start)[0]
        self._best = self._point
        self.loss = math.inf
        self.is_done = False

    @property
    def weights(self) -> np.ndarray:
        """The next weights to evaluate, or the solution once converged, in the features' original units."""
        return self._to_original @ self._point

    def advance(self, derivatives: Derivatives) -> None:
        """Take a Newton step, or backtrack halfway if the previous step increased the loss."""
        weights = self._point
        loss = (
            derivatives.loss / derivatives.n
            + self._l1 @ np.abs(weights)
            + self._l2 @ weights**2 / 2
        )
        if loss > self.loss + _LOSS_TOLERANCE:
            self._point = (weights + self._best) / 2
            return
        self.loss, self._best = loss, weights
        gradient = (
            self._to_original.T @ derivatives.gradient / derivatives.n
            + self._l2 * weights
        )
        hessian = (
            self._to_original.T
            @ derivatives.hessian
            @ self._to_original
            / derivatives.n
            + np.diag(self._l2)
        )
        step = _quadratic_step(weights, gradient, hessian, self._l1)
        improvement = self._l1 @ (np.abs(weights) - np.abs(weights + step)) - step @ (
            gradient + hessian @ step / 2
        )
        self.is_done = improvement < _LOSS_TOLERANCE
        if not self.is_done:
            self._point = weights + step


def _unstandardization_matrix(at_zero: Derivatives) -> np.ndarray:
    """Return the matrix that maps standardised weights back to the original feature scale.

    At zero weights, the Hessian is proportional to the features' second moments.
    Constant features get a weight of 0.
    """
    moments = at_zero.hessian / at_zero.hessian[0, 0]
    means = moments[0]
    mean_squares = moments.diagonal()
    variances = (mean_squares - means**2) * at_zero.n / max(at_zero.n - 1, 1)
    scale_factors = (
        np.where(variances > 1e-12 * mean_squares, variances, np.inf) ** -0.5
    )
    matrix = np.diag(scale_factors)
    matrix[0] = -means * scale_factors
    matrix[0, 0] = 1.0
    return matrix


def _quadratic_step(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Return the step that minimises the local quadratic approximation plus the L1 penalty."""
    if not l1.any():
        # Least squares handles the singular Hessian caused by constant or collinear features.
        return -np.linalg.lstsq(hessian, gradient, rcond=1e-12)[0]
    # Coordinate descent with soft thresholding (Friedman, Hastie and Tibshirani, 2010).
    new_weights = weights.copy()
    for _ in range(_MAX_SWEEPS):
        prev_weights = new_weights.copy()
        for i in np.flatnonzero(hessian.diagonal() > 0):
            raw_update = (
                hessian[i, i] * new_weights[i]
                - gradient[i]
                - hessian[i] @ (new_weights - weights)
            )
            new_weights[i] = (
                math.copysign(max(abs(raw_update) - l1[i], 0.0), raw_update)
                / hessian[i, i]
            )
        if np.abs(new_weights - prev_weights).max() < _WEIGHT_TOLERANCE:
            break
    return new_weights - weights
