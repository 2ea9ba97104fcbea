"""Sparse multinomial logistic regression with follow-the-regularised-leader (FTRL) and temperature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class SparseVector(NamedTuple):
    """Unique feature indices and their values."""

    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class FtrlSettings:
    """Hyperparameters for the elastic-net penalties and the per-weight learning rate.

    The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1
    epochs: int = 2


def fit_ftrl(
    examples: Sequence[SparseVector],
    labels: np.ndarray,
    shape: tuple[int, int],
    settings: FtrlSettings,
) -> np.ndarray:
    """Fit a weight matrix of ``shape`` (features, classes) with FTRL-Proximal (McMahan et al., 2013).

    Each weight is solved in closed form from its accumulated gradients and the penalties, so it is exactly 0
    until its accumulator ``z`` exceeds ``l1`` in magnitude. Examples are shuffled with a fixed seed.
    """
    z_accum = np.zeros(shape, np.float32)
    sq_grad_accum = np.zeros(shape, np.float32)

    def compute_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        thresholded = np.clip(z, -settings.l1, settings.l1) - z
        return thresholded / (
            (settings.beta + grad_norm) / settings.alpha + settings.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for i in rng.permutation(len(examples)):
            features, values = examples[i]
            z, sq_grad = z_accum.take(features, axis=0), sq_grad_accum.take(
                features, axis=0
            )
            grad_norm = np.sqrt(sq_grad)
            weights = compute_weights(z, grad_norm)
            errors = softmax(values @ weights)
            errors[labels[i]] -= 1
            gradient = np.outer(values, errors)
            sq_grad += gradient * gradient
            z_accum[features] = (
                z + gradient - (np.sqrt(sq_grad) - grad_norm) / settings.alpha * weights
            )
            sq_grad_accum[features] = sq_grad
    return compute_weights(z_accum, np.sqrt(sq_grad_accum))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy on held-out logits, or 1 if there are none.

    Labels are smoothed with one uniform pseudo-example; otherwise perfect predictions would drive the temperature to 0.
    """
    if not len(labels):
        return 1.0
    n_examples, n_classes = logits.shape
    targets = (n_examples * np.eye(n_classes)[labels] + 1 / n_classes) / (
        n_examples + 1
    )
    low, high = 0.01, 100.0
    # The loss is convex in the inverse temperature, so bisect on the sign of its gradient.
    for _ in range(40):
        middle = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / middle) - targets) * logits).sum() > 0
        low, high = (middle, high) if is_overconfident else (low, middle)
    return middle


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
