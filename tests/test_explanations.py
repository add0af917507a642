"""Tests for computing Shapley values once per group of examples with identical split decisions in a tree."""

import numpy as np
import pytest

from tillcast.models import explanations
from tillcast.models.ensemble import Ensemble
from tillcast.models.trees import NO_CUT, Tree


def make_full_tree(depth, rng):
    n_splits = 2**depth - 1
    n_nodes = 2 ** (depth + 1) - 1
    thresholds = rng.integers(0, 255, n_splits).tolist() + [NO_CUT] * (
        n_nodes - n_splits
    )
    left_children = [
        2 * node + 1 if node < n_splits else node for node in range(n_nodes)
    ]
    weights = rng.integers(1, 9, n_nodes).tolist()
    for node in reversed(range(n_splits)):
        weights[node] = weights[left_children[node]] + weights[left_children[node] + 1]
    values = rng.normal(size=n_nodes).tolist()
    return Tree(
        depth,
        rng.integers(0, 4, n_nodes).tolist(),
        thresholds,
        left_children,
        values,
        weights,
        [],
    )


@pytest.mark.parametrize("depth", [0, 1, 3, 4, 5])
def test_equivalent_examples_are_deduplicated_without_changing_shapley_values(
    monkeypatch, depth
):
    rng = np.random.default_rng(depth)
    batch_sizes = []
    original_leaves = explanations._leaves
    ensemble = Ensemble(
        [], 2.0, [make_full_tree(depth, rng), make_full_tree(depth, rng)]
    )
    bins = rng.integers(0, 256, (4, 2000), np.uint8)

    def record_batch_size(tree, batch, *args):
        batch_sizes.append(batch.shape[1])
        return original_leaves(tree, batch, *args)

    monkeypatch.setattr(explanations, "_leaves", record_batch_size)
    shapley_values = explanations.compute_shapley_values(ensemble, bins)
    assert max(batch_sizes) <= 2 ** (2**depth - 1)
    assert explanations.base_value(ensemble) + shapley_values.sum(
        axis=0
    ) == pytest.approx(ensemble.scores(bins))
    unbatched_values = [
        explanations.compute_shapley_values(ensemble, bins[:, [index]])
        for index in range(30)
    ]
    assert shapley_values[:, :30] == pytest.approx(np.hstack(unbatched_values))
