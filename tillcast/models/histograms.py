"""Build a block's histograms by leaf, feature and bin, in as few passes over its examples as possible."""

import math
from collections.abc import Sequence

import numpy as np

# Below this many examples per cell, marginalizing a joint histogram costs more than the pass it saves.
_MIN_EXAMPLES_PER_CELL = 6


def bundle_features(bin_counts: Sequence[int], max_cells: int) -> list[list[int]]:
    """Group feature indices into bundles of at most `max_cells` bin combinations. Oversized features stay alone."""
    bundles: list[list[int]] = []
    for feature in sorted(
        range(len(bin_counts)), key=bin_counts.__getitem__, reverse=True
    ):
        for bundle in bundles:
            if (
                bin_counts[feature] * math.prod(bin_counts[member] for member in bundle)
                <= max_cells
            ):
                bundle.insert(0, feature)
                break
        else:
            bundles.append([feature])
    return bundles


def build_histogram(
    bins: np.ndarray, leaves: np.ndarray, values: np.ndarray, n_leaves: int, n_bins: int
) -> np.ndarray:
    """Sum `values` by leaf, feature and bin. `bins` has one row per feature, and `leaves` holds zero-based indices.

    Features with few bins share one pass that builds their joint histogram, which is then marginalized per feature.
    """
    bin_counts = [max_bin + 1 for max_bin in bins.max(axis=1, initial=0).tolist()]
    histogram = np.zeros((n_leaves, len(bins), n_bins), values.dtype)
    for bundle in bundle_features(
        bin_counts, len(values) // (n_leaves * _MIN_EXAMPLES_PER_CELL)
    ):
        joint_hist = np.zeros(
            (n_leaves, *(bin_counts[feature] for feature in bundle)), values.dtype
        )
        flat_indices = leaves.astype(np.min_scalar_type(joint_hist.size))
        for feature in bundle:
            flat_indices *= bin_counts[feature]
            flat_indices += bins[feature]
        np.add.at(joint_hist.ravel(), flat_indices.astype(np.intp), values)
        for axis, feature in enumerate(bundle, 1):
            other_axes = tuple(
                other for other in range(1, joint_hist.ndim) if other != axis
            )
            histogram[:, feature, : bin_counts[feature]] = joint_hist.sum(
                axis=other_axes
            )
    return histogram
