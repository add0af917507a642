"""Hyperparameters for the boosted-tree model, using conventional gradient boosting names."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any

from tillcast.models.trees import TreeLimits

LOSSES = ("squared_error", "absolute_error", "huber", "quantile")
LOSS_ALIASES = {"ls": "squared_error", "lad": "absolute_error"}
# All of these rank splits by the reduction in squared error.
CRITERIA = ("friedman_mse", "squared_error", "mse")
# Accepted in a parameter file, but they have no effect when training from scratch.
IGNORED_PARAMS = ("presort", "warm_start")
_MAX_FEATURES_RULES = {None: int, "auto": int, "sqrt": math.sqrt, "log2": math.log2}


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. A size given as a float is a fraction of the examples or features."""

    n_estimators: int = 100
    learning_rate: float = 0.1
    # None means unlimited depth and requires `max_leaf_nodes`.
    max_depth: int | None = 3
    # Features with more distinct values than this are discretized into this many quantile bins.
    max_bins: int = 256
    random_state: int | None = 42
    criterion: str = "friedman_mse"
    verbose: bool = False

    loss: str = "squared_error"
    # The quantile to predict, or the fraction of residuals that the Huber loss treats as inliers.
    alpha: float = 0.9
    # Residual quantiles and the validation loss are accurate to within this fraction of (1 + |residual|).
    quantile_precision: float = 0.001
    # "zero" initializes predictions to 0 instead of the loss-minimizing constant.
    init: str | None = None
    subsample: float = 1.0
    max_features: int | float | str | None = None

    min_samples_leaf: int | float = 1
    min_samples_split: int | float = 2
    min_weight_fraction_leaf: float = 0.0
    min_impurity_decrease: float = 0.0
    max_leaf_nodes: int | None = None
    ccp_alpha: float = 0.0

    # Early stopping: hold out `validation_fraction` and stop once this many trees improve its loss by less than `tol`.
    n_iter_no_change: int | None = None
    validation_fraction: float = 0.1
    tol: float = 1e-4

    def __post_init__(self) -> None:
        max_features = self.max_features
        checks = {
            "n_estimators": self.n_estimators >= 1,
            "learning_rate": 0 < self.learning_rate <= 2,
            "max_depth": (
                self.max_leaf_nodes is not None
                if self.max_depth is None
                else 1 <= self.max_depth <= 30
            ),
            "max_bins": 2 <= self.max_bins <= 2**16,
            "random_state": self.seed >= 0,
            "criterion": self.criterion in CRITERIA,
            "loss": self.loss in LOSSES,
            "alpha": 0 < self.alpha < 1,
            "quantile_precision": 1e-6 <= self.quantile_precision < 1,
            "init": self.init in (None, "zero"),
            "subsample": 0 < self.subsample <= 1,
            "max_features": (
                max_features > 0
                if isinstance(max_features, int | float)
                else max_features in _MAX_FEATURES_RULES
            ),
            "min_samples_leaf": self.min_samples_leaf > 0,
            "min_samples_split": self.min_samples_split > 0,
            "min_weight_fraction_leaf": 0 <= self.min_weight_fraction_leaf <= 0.5,
            "min_impurity_decrease": self.min_impurity_decrease >= 0,
            "max_leaf_nodes": self.max_leaf_nodes is None or self.max_leaf_nodes >= 2,
            "ccp_alpha": self.ccp_alpha >= 0,
            "n_iter_no_change": self.n_iter_no_change is None
            or self.n_iter_no_change >= 1,
            "validation_fraction": 0 < self.validation_fraction < 1,
            "tol": self.tol >= 0,
        }
        if invalid := {
            name: getattr(self, name)
            for name, is_valid in checks.items()
            if not is_valid
        }:
            raise ValueError(f"invalid model settings: {invalid}")

    @classmethod
    def from_mapping(cls, params: Mapping[str, Any]) -> BoostingSettings:
        """Build settings from a parsed parameter file. Unknown keys raise an error so that typos are caught."""
        params = {
            name: value for name, value in params.items() if name not in IGNORED_PARAMS
        }
        if unknown := sorted(set(params) - {field.name for field in fields(cls)}):
            raise ValueError(f"unknown model settings: {unknown}")
        loss = params.get("loss", cls.loss)
        return cls(**{**params, "loss": LOSS_ALIASES.get(loss, loss)})

    @property
    def seed(self) -> int:
        return self.random_state or 0

    def tree_limits(self, n_examples: int, n_features: int) -> TreeLimits:
        """Return the per-tree growth constraints, with fractions converted to counts."""

        def to_count(size: int | float) -> int:
            return math.ceil(size * n_examples) if isinstance(size, float) else size

        max_features = self.max_features
        if isinstance(max_features, float):
            max_features *= n_features
        elif not isinstance(max_features, int):
            max_features = _MAX_FEATURES_RULES[max_features](n_features)
        return TreeLimits(
            depth=self.max_depth,
            min_leaf=max(
                to_count(self.min_samples_leaf),
                self.min_weight_fraction_leaf * n_examples,
            ),
            min_split=to_count(self.min_samples_split),
            min_gain=self.min_impurity_decrease,
            split_cost=self.ccp_alpha,
            max_leaves=self.max_leaf_nodes,
            inputs_per_split=max(1, int(max_features)),
        )


STANDARD_SETTINGS = BoostingSettings(n_estimators=50)
