"""Tests for histogram-based tree growth, losses and boosting settings. These do not need Spark."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import exhaustive
from tillcast.models.losses import Distribution, get_loss
from tillcast.models.settings import STANDARD_SETTINGS, BoostingSettings
from tillcast.models.trees import TreeGrower, TreeLimits

# The gain per sample is 132.25 for the middle split, 2 for the upper split and 0.125 for the lower split.
STAIR_BINS = np.arange(4).reshape(4, 1)
STAIR_LABELS = np.array([0.0, 1.0, 21.5, 25.5])


def fit_and_predict(bins, target, limits, weight=None, seed=0):
    weight = np.ones(len(target)) if weight is None else weight
    grower = TreeGrower(limits, np.random.default_rng(seed))
    while grower.open:
        tree, open_leaves = grower.draft()
        in_leaf = tree.leaves_of(bins.T)[:, None] == open_leaves
        in_bin = bins[..., None] == range(bins.max() + 1)
        grower.take(
            np.einsum("ar,rl,rib->alib", [target * weight, weight], in_leaf, in_bin)
        )
    return grower.finish().values_of(bins.T)


@settings(max_examples=50, deadline=None, derandomize=True)
@given(st.integers(0, 10**6), st.integers(1, 60), st.integers(1, 4), st.integers(1, 5))
def test_trees_match_exhaustive_search(seed, n_rows, depth, min_leaf):
    rng = np.random.default_rng(seed)
    bins = rng.integers(0, 6, (n_rows, 3))
    target = rng.normal(size=n_rows)
    expected = exhaustive.boosted(bins, target, 0, [1], depth, min_leaf=min_leaf)
    assert fit_and_predict(bins, target, TreeLimits(depth, min_leaf)) == pytest.approx(
        expected
    )


def test_sample_weights_match_repeated_rows():
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 5, (40, 2))
    target = rng.normal(size=40)
    weight = rng.integers(1, 9, 40)
    expected = fit_and_predict(
        bins.repeat(weight, axis=0), target.repeat(weight), TreeLimits(3, min_leaf=10)
    )
    assert fit_and_predict(bins, target, TreeLimits(3, min_leaf=10), weight).repeat(
        weight
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("limit", "expected"),
    [
        ({}, [0, 1, 21.5, 25.5]),
        ({"max_leaves": 3}, [0.5, 0.5, 21.5, 25.5]),
        ({"min_gain": 1.0}, [0.5, 0.5, 21.5, 25.5]),
        ({"split_cost": 3.0}, [0.5, 0.5, 23.5, 23.5]),
        ({"split_cost": 200.0}, [12] * 4),
        ({"min_split": 3}, [0.5, 0.5, 23.5, 23.5]),
    ],
)
def test_limits_prune_lowest_gain_splits(limit, expected):
    assert (
        fit_and_predict(STAIR_BINS, STAIR_LABELS, TreeLimits(3, **limit)).tolist()
        == expected
    )


def test_max_leaves_without_max_depth_grows_best_first():
    target = 4.0 ** np.arange(20)
    expected = [target[:6].mean()] * 6 + target[6:].tolist()
    assert fit_and_predict(
        np.arange(20).reshape(20, 1), target, TreeLimits(None, max_leaves=15)
    ) == pytest.approx(expected)


def test_features_are_subsampled_per_split():
    bins = np.array([[0, 0], [0, 1], [1, 0], [1, 1]])
    limits = TreeLimits(1, inputs_per_split=1)
    assert {
        fit_and_predict(bins, STAIR_LABELS, limits, seed=seed)[0] for seed in range(20)
    } == {0.5, 10.75}


@pytest.mark.parametrize(
    ("name", "best_constant", "mean"),
    [
        ("squared_error", 20.6, 2001.4),
        ("absolute_error", 1, 21),
        ("quantile", 2, 15.65),
        ("huber", 1.2, 40.3),
    ],
)
def test_losses_on_residuals_with_an_outlier(name, best_constant, mean):
    residuals = Distribution(np.array([100.0, -1.0, 2.0, 1.0]), np.array([1, 1, 1, 2]))
    loss = get_loss(BoostingSettings(loss=name, alpha=0.75)).adapted_to(residuals)
    assert (loss.best_constant(residuals), loss.mean(residuals)) == pytest.approx(
        (best_constant, mean)
    )


def test_settings_from_mapping():
    default_settings = BoostingSettings.from_mapping(
        {"n_estimators": 50, "criterion": "friedman_mse", "random_state": 42}
    )
    assert default_settings == STANDARD_SETTINGS
    lad_settings = BoostingSettings.from_mapping({"loss": "lad", "warm_start": False})
    assert lad_settings.loss == "absolute_error"


@pytest.mark.parametrize(
    "wrong",
    [
        {"n_estimator": 5},
        {"loss": "hinge"},
        {"subsample": 0},
        {"max_features": "half"},
        {"max_depth": None},
    ],
)
def test_error_identifies_unknown_or_invalid_setting(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        BoostingSettings.from_mapping(wrong)


def test_relative_limits_resolve_to_counts():
    limits = BoostingSettings(
        min_samples_leaf=0.015, min_samples_split=7, max_features="sqrt"
    ).tree_limits(100, 7)
    assert (limits.min_leaf, limits.min_split, limits.inputs_per_split) == (2, 7, 2)
