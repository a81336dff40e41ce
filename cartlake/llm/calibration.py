"""Platt scaling: logistic calibration of raw classifier scores into probabilities."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_L2_PENALTY = 0.1
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Calibration:
    """A logistic model in which the log odds of label 1 are ``intercept + scores @ slopes``."""

    intercept: float
    slopes: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> Self:
        """Fit on out-of-sample scores, each computed without using its own row's label.

        Targets are smoothed with one pseudo-example per class, so single-class input gives a
        constant probability strictly between 0 and 1, and empty input gives 0.5.
        """
        if not len(labels):
            return cls(0.0, np.zeros(scores.shape[1]))
        num_positive = labels.sum()
        num_negative = len(labels) - labels.sum()
        targets = np.where(
            labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        means = scores.mean(axis=0)
        scales = np.maximum(scores.std(axis=0), 1e-6)
        design = np.column_stack([np.ones(len(labels)), (scores - means) / scales])

        weights = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            fitted = _sigmoid(design @ weights)
            gradient = design.T @ (fitted - targets) + _L2_PENALTY * weights
            hessian = (
                design.T * fitted * (1 - fitted)
            ) @ design + _L2_PENALTY * np.eye(len(weights))
            step = np.linalg.solve(hessian, gradient)
            weights -= step / max(np.abs(step).max(), 1)
        slopes = weights[1:] / scales
        return cls(weights[0] - means @ slopes, slopes)

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of scores."""
        return _sigmoid(self.intercept + (scores * self.slopes).sum(axis=1))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
