"""Brute-force tree fitting that tries every threshold, used to validate the production models on small datasets."""

from itertools import permutations

import numpy as np


def squared_error(values: np.ndarray) -> float:
    return float(((values - values.mean()) ** 2).sum())


def best_split(
    features: np.ndarray, target: np.ndarray, min_leaf: int = 1
) -> tuple[int, float] | None:
    gains = {}
    for feature_idx, column in enumerate(features.T):
        for threshold in np.unique(column):
            left_mask = column <= threshold
            if min(left_mask.sum(), (~left_mask).sum()) >= min_leaf:
                split_error = squared_error(target[left_mask]) + squared_error(
                    target[~left_mask]
                )
                gains[feature_idx, threshold] = squared_error(target) - split_error
    max_gain = max(gains.values(), default=0)
    return (
        next(split for split, gain in gains.items() if gain >= max_gain * (1 - 1e-9))
        if max_gain > 1e-12
        else None
    )


def leaves(
    features: np.ndarray, target: np.ndarray, depth: int, min_leaf: int = 1
) -> list[np.ndarray]:
    """Return the row indices in each leaf of a least-squares regression tree."""
    nodes = [np.arange(len(target))]
    for _ in range(depth):
        parents, nodes = nodes, []
        for rows in parents:
            split = best_split(features[rows], target[rows], min_leaf)
            left_mask = (
                features[rows, split[0]] <= split[1]
                if split
                else np.full(len(rows), True)
            )
            nodes += [
                child for child in (rows[left_mask], rows[~left_mask]) if len(child)
            ]
    return nodes


def boosted(
    features,
    label,
    base_score,
    rates,
    depth,
    gradient=np.array,
    leaf_value=np.mean,
    min_leaf=1,
) -> np.ndarray:
    """Fit one gradient-boosted tree per learning rate and return the training predictions."""
    prediction = np.full(len(label), float(base_score))
    for rate in rates:
        residual = label - prediction
        for rows in leaves(features, gradient(residual), depth, min_leaf):
            prediction[rows] += rate * leaf_value(residual[rows])
    return prediction


def stumps(
    features: np.ndarray, label: np.ndarray, n_stumps: int, rate: float
) -> list[tuple]:
    """Return the 1-based feature index, threshold, two leaf values and resulting MSE for each boosted stump."""
    residual, results = label - label.mean(), []
    for _ in range(n_stumps):
        feature_idx, threshold = best_split(features, residual)
        left_mask = features[:, feature_idx] <= threshold
        leaf_values = [rate * residual[mask].mean() for mask in (left_mask, ~left_mask)]
        residual = residual - np.where(left_mask, *leaf_values)
        results.append((feature_idx + 1, threshold, *leaf_values, np.mean(residual**2)))
    return results


def shapley_values(tree, bins: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values for one row by averaging marginal contributions over all feature permutations."""

    def expected_value(coalition: tuple[int, ...], node: int = 0) -> float:
        feature_idx = tree.inputs[node]
        left = tree.lefts[node]
        if left == node:
            return tree.values[node]
        if feature_idx in coalition:
            return expected_value(
                coalition, left + int(bins[feature_idx] > tree.cuts[node])
            )
        return (
            sum(
                tree.weights[child] * expected_value(coalition, child)
                for child in (left, left + 1)
            )
            / tree.weights[node]
        )

    orders = list(permutations(range(len(bins))))
    contributions = np.zeros(len(bins))
    for order in orders:
        contributions[list(order)] += np.diff(
            [expected_value(order[:size]) for size in range(len(order) + 1)]
        )
    return contributions / len(orders)
