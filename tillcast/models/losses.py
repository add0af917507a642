"""Loss functions for gradient boosting, following Friedman, "Greedy Function Approximation" (2001).

A residual is the label minus the current prediction. Gradients are computed per row on the executors. Everything
else needs only the residual distribution, which the executors summarize as a few thousand weighted values.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from tillcast.models.settings import BoostingSettings


class Distribution(NamedTuple):
    """An empirical distribution of unordered values, each weighted by the number of examples it represents."""

    values: np.ndarray
    weights: np.ndarray

    def mean_of(self, values: np.ndarray) -> float:
        return float(np.average(values, weights=self.weights))

    def quantile(self, q: float) -> float:
        order = self.values.argsort()
        cum_weights = self.weights[order].cumsum()
        return float(self.values[order[cum_weights.searchsorted(q * cum_weights[-1])]])


class Loss:
    """Squared error loss, and the base class for the other losses."""

    def adapted_to(self, residuals: Distribution) -> Loss:
        """Return the loss to use for the next tree, given the current residuals."""
        return self

    def gradient(self, residuals: np.ndarray) -> np.ndarray:
        """Return the negative gradient (pseudo-residuals) that the next tree is fitted to."""
        return residuals

    def best_constant(self, residuals: Distribution) -> float:
        """Return the constant that minimizes the loss when added to every prediction."""
        return residuals.mean_of(residuals.values)

    def mean(self, residuals: Distribution) -> float:
        """Return the mean loss per example."""
        return residuals.mean_of(residuals.values**2)


@dataclass(frozen=True)
class QuantileLoss(Loss):
    """Pinball loss, which is minimized by the `alpha` quantile of the labels."""

    alpha: float
    scale: float = 1.0

    def gradient(self, residuals: np.ndarray) -> np.ndarray:
        return self.scale * (self.alpha - (residuals <= 0))

    def best_constant(self, residuals: Distribution) -> float:
        return residuals.quantile(self.alpha)

    def mean(self, residuals: Distribution) -> float:
        return residuals.mean_of(
            self.scale * residuals.values * (self.alpha - (residuals.values <= 0))
        )


@dataclass(frozen=True)
class HuberLoss(Loss):
    """Huber loss: quadratic up to `delta`, the `alpha` quantile of the absolute residuals, and linear beyond it."""

    alpha: float
    delta: float = 0.0

    def adapted_to(self, residuals: Distribution) -> Loss:
        return replace(
            self,
            delta=Distribution(abs(residuals.values), residuals.weights).quantile(
                self.alpha
            ),
        )

    def gradient(self, residuals: np.ndarray) -> np.ndarray:
        return residuals.clip(-self.delta, self.delta)

    def best_constant(self, residuals: Distribution) -> float:
        median = residuals.quantile(0.5)
        return median + residuals.mean_of(
            (residuals.values - median).clip(-self.delta, self.delta)
        )

    def mean(self, residuals: Distribution) -> float:
        clipped = residuals.values.clip(-self.delta, self.delta)
        return residuals.mean_of(clipped * (residuals.values - clipped / 2))


def get_loss(settings: BoostingSettings) -> Loss:
    return {
        "squared_error": Loss(),
        "absolute_error": QuantileLoss(0.5, scale=2.0),
        "huber": HuberLoss(settings.alpha),
        "quantile": QuantileLoss(settings.alpha),
    }[settings.loss]
