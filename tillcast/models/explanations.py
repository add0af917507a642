"""Attribute a boosted model's predictions to its features using exact Shapley values.

A split on an absent feature averages its branches, weighted by their training examples (Lundberg et al., 2018). Each leaf
is then weighted by a product over the features on its path. A present feature contributes 1 if the row meets its split
conditions and 0 otherwise; an absent one contributes the fraction of examples that meet them. The Shapley values of such
a product are integrals of polynomials (Owen, 1972), which Gaussian quadrature evaluates exactly.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.models.ensemble import Ensemble
from tillcast.models.forecaster import Forecaster
from tillcast.models.trees import Tree

# Per feature on the path to a node: (fraction of training examples matching its splits, mask of matching rows).
_Path = dict[int, tuple[float, np.ndarray]]
# The outcomes of this many splits fit in a uint16 bitmask.
_MAX_SPLITS_PER_PATTERN = 16


def explain(model: Forecaster, examples_df: DataFrame) -> DataFrame:
    """Add the unclipped `prediction`, the `base_value`, and `contributions` in the order of `model.inputs`.

    The base value is the mean prediction over the training examples. Contributions sum to `prediction - base_value`.
    """
    ensemble = model.ensemble

    def compute_contributions(bins: np.ndarray) -> pa.Array:
        values = compute_shapley_values(ensemble, bins).T.ravel()
        return pa.FixedSizeListArray.from_arrays(values, len(bins)).cast(
            pa.list_(pa.float64())
        )

    scored_df = model.score(examples_df).withColumn(
        "base_value", F.lit(base_value(ensemble))
    )
    return scored_df.withColumn(
        "contributions",
        ensemble.column(model.inputs, compute_contributions, "array<double>"),
    )


def base_value(ensemble: Ensemble) -> float:
    """Return the expected prediction when all features are absent."""
    leaves = (
        (tree, node)
        for tree in ensemble.trees
        for node, left in enumerate(tree.lefts)
        if left == node
    )
    return ensemble.start + sum(
        tree.values[node] * tree.weights[node] / tree.weights[0]
        for tree, node in leaves
    )


def compute_shapley_values(ensemble: Ensemble, bins: np.ndarray) -> np.ndarray:
    """Return the Shapley values as a matrix of shape (n_features, n_examples)."""
    contributions = np.zeros(bins.shape)
    max_path_length = min(len(bins), max(tree.depth for tree in ensemble.trees))
    points, weights = np.polynomial.legendre.leggauss(max_path_length // 2 + 1)
    inclusion_probs = (points[:, None] + 1) / 2
    weights = weights[:, None] / 2
    for tree in ensemble.trees:
        pattern_bins, inverse_indices = _deduplicate_by_split_pattern(tree, bins)
        tree_contributions = defaultdict(float)
        for leaf_value, path in _leaves(tree, pattern_bins, 0, {}):
            factors = {
                feature: fraction + inclusion_probs * (mask - fraction)
                for feature, (fraction, mask) in path.items()
            }
            for feature, (fraction, mask) in path.items():
                product_of_others = np.prod(
                    [factor for other, factor in factors.items() if other != feature],
                    axis=0,
                )
                tree_contributions[feature] += (
                    leaf_value
                    * (mask - fraction)
                    * (weights * product_of_others).sum(axis=0)
                )
        for feature, pattern_contributions in tree_contributions.items():
            contributions[feature] += pattern_contributions.take(inverse_indices)
    return contributions


def _deduplicate_by_split_pattern(
    tree: Tree, bins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bins of one example per distinct pattern of split outcomes, and each example's index into them."""
    splits = [node for node, left in enumerate(tree.lefts) if left != node]
    example_indices = np.arange(bins.shape[1])
    if len(splits) > _MAX_SPLITS_PER_PATTERN:
        return bins, example_indices
    patterns = np.zeros(len(example_indices), np.uint16)
    for node in splits:
        patterns = 2 * patterns + (bins[tree.inputs[node]] > tree.cuts[node])
    example_by_pattern = np.full(2 ** len(splits), -1)
    example_by_pattern[patterns] = example_indices
    is_observed = example_by_pattern >= 0
    return bins[:, example_by_pattern[is_observed]], (is_observed.cumsum() - 1).take(
        patterns
    )


def _leaves(
    tree: Tree, bins: np.ndarray, node: int, path: _Path
) -> Iterator[tuple[float, _Path]]:
    feature = tree.inputs[node]
    left = tree.lefts[node]
    if left == node:
        yield tree.values[node], path
        return
    (fraction, mask), goes_right = (
        path.get(feature, (1.0, True)),
        bins[feature] > tree.cuts[node],
    )
    for child, branch_mask in ((left, ~goes_right), (left + 1, goes_right)):
        path_entry = (
            fraction * tree.weights[child] / tree.weights[node],
            mask & branch_mask,
        )
        yield from _leaves(tree, bins, child, path | {feature: path_entry})
