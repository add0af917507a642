"""Histogram-based regression trees.

A histogram holds the gradient and weight sums per node, feature and bin, so its size does not depend
on the number of examples.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np

# Sentinel threshold for leaves: no bin index exceeds it.
NO_CUT = 2**31 - 1
# Gains within this relative tolerance of the best are ties, broken by feature order and then lowest threshold.
# Without it, the merge order of partial sums would decide between equivalent splits.
TIE_TOLERANCE = 1e-9
# Per-example gains below this are treated as floating-point noise.
_NEGLIGIBLE_GAIN = 1e-20
_MAX_NODES_PER_HISTOGRAM = 512
# While node indices fit in a byte, evaluating every split on all examples is faster than per-example traversal.
_MAX_NODES_FOR_FULL_SCAN = 256


@dataclass(frozen=True)
class TreeLimits:
    """Constraints on tree growth. `min_gain` and `split_cost` are in squared error per example."""

    depth: int | None
    min_leaf: float = 1
    min_split: float = 2
    min_gain: float = 0.0
    split_cost: float = 0.0
    max_leaves: int | None = None
    inputs_per_split: int | None = None


class Tree(NamedTuple):
    """A regression tree stored as parallel lists indexed by node.

    Node i routes a row to `lefts[i]`, or to `lefts[i] + 1` if its bin for feature `inputs[i]` exceeds `cuts[i]`.
    Node 0 is the root, and a leaf points to itself. `weights` holds each node's training example count, and `gains`
    holds the reduction in mean squared error from its split.
    """

    depth: int
    inputs: list[int]
    cuts: list[int]
    lefts: list[int]
    values: list[float]
    weights: list[float]
    gains: list[float]

    @classmethod
    def constant(cls, value: float) -> Tree:
        return cls(0, [0], [NO_CUT], [0], [value], [1.0], [0.0])

    @property
    def heaviest_leaf(self) -> int:
        return max(
            (node for node, left in enumerate(self.lefts) if left == node),
            key=self.weights.__getitem__,
        )

    def leaves_of(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index of each example. `bins` has one row per feature."""
        n_examples = bins.shape[1]
        if len(self.cuts) <= _MAX_NODES_FOR_FULL_SCAN:
            return (
                self._leaves_below(0, bins)
                if self.depth
                else np.zeros(n_examples, np.uint8)
            )
        offsets = np.array(self.inputs) * n_examples
        thresholds = np.array(self.cuts)
        left_children = np.array(self.lefts)
        nodes = np.zeros(n_examples, np.intp)
        example_indices = np.arange(n_examples)
        for _ in range(self.depth):
            nodes = left_children[nodes] + (
                bins.ravel()[offsets[nodes] + example_indices] > thresholds[nodes]
            )
        return nodes

    def values_of(self, bins: np.ndarray) -> np.ndarray:
        return np.array(self.values, float).take(self.leaves_of(bins))

    def _leaves_below(self, node: int, bins: np.ndarray) -> np.ndarray | np.uint8:
        if self.lefts[node] == node:
            return np.uint8(node)
        left = self._leaves_below(self.lefts[node], bins)
        right = self._leaves_below(self.lefts[node] + 1, bins)
        leaves = (bins[self.inputs[node]] > self.cuts[node]).view(np.uint8)
        leaves *= left ^ right
        leaves ^= left
        return leaves


@dataclass(eq=False)
class _Node:
    depth: int
    gradient: float = 0.0
    weight: float = 1.0
    # The node's best split. `gain` is None until its histogram has been processed.
    gain: float | None = None
    input: int = 0
    cut: int = NO_CUT
    children: tuple[_Node, ...] = ()


class TreeGrower:
    """Grows one least-squares tree best-first, consuming one histogram of its `open` leaves per step.

    Uses histogram subtraction: only the lower-weight sibling is `measured`, and the other is derived from the parent.
    """

    def __init__(self, limits: TreeLimits, rng: np.random.Generator) -> None:
        self._limits = limits
        self._random = rng
        self._root = _Node(0)
        self._chosen: list[_Node] = []
        # Maps each open leaf derived by subtraction to its parent's histogram and its sibling.
        self._inferred: dict[_Node, tuple[np.ndarray, _Node]] = {}
        self.open = [self._root]

    @property
    def measured(self) -> list[_Node]:
        return [node for node in self.open if node not in self._inferred]

    def draft(self) -> tuple[Tree, list[int]]:
        """Return the partial tree and the indices of the leaves whose histograms must be computed."""
        tree, node_indices = self._as_tree(set(self._chosen))
        return tree, [node_indices[node] for node in self.measured]

    def take(self, histogram: np.ndarray) -> None:
        """Split the open leaves. `histogram` has shape (2, measured leaves, features, bins): gradients, then weights."""
        hist_by_node = dict(zip(self.measured, histogram.swapaxes(0, 1), strict=True))
        for node, (parent_hist, sibling) in self._inferred.items():
            difference = parent_hist - hist_by_node[sibling]
            hist_by_node[node] = np.where(difference[1] > 0, difference, 0)
        histogram = np.stack([hist_by_node[node] for node in self.open], axis=1)
        if self._root.gain is None:
            self._root.gradient, self._root.weight = (
                histogram[:, 0, 0].sum(axis=1).tolist()
            )
        left = histogram.cumsum(axis=3)
        right = left[..., -1:] - left
        for leaf_idx, (node, gains) in enumerate(
            zip(self.open, self._gains(left, right), strict=True)
        ):
            node.input, node.cut = divmod(
                int((gains >= gains.max() * (1 - TIE_TOLERANCE)).argmax()),
                gains.shape[1],
            )
            node.gain = float(gains[node.input, node.cut])
            child_totals = (
                side[:, leaf_idx, node.input, node.cut].tolist()
                for side in (left, right)
            )
            node.children = tuple(
                _Node(node.depth + 1, *totals) for totals in child_totals
            )
        self._chosen = self._best_first()
        unevaluated = [
            child
            for node in self._chosen
            for child in node.children
            if child.gain is None
        ]
        self.open = [node for node in unevaluated if node.depth != self._limits.depth][
            :_MAX_NODES_PER_HISTOGRAM
        ]
        self._inferred, open_nodes = {}, set(self.open)
        for parent, hist in hist_by_node.items():
            if open_nodes.issuperset(parent.children):
                smaller_child, larger_child = sorted(
                    parent.children, key=lambda child: child.weight
                )
                self._inferred[larger_child] = hist, smaller_child

    def finish(self) -> Tree:
        """Return the tree after cost-complexity pruning. Each node's value is its mean gradient."""
        net_gains: dict[_Node, float] = {}
        for node in reversed(self._chosen):
            children_gain = sum(net_gains.get(child, 0.0) for child in node.children)
            net_gains[node] = max(
                0.0, node.gain - self._limits.split_cost + children_gain
            )
        return self._as_tree(
            {node for node, net_gain in net_gains.items() if net_gain}
        )[0]

    def _gains(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        limits, (_, n_nodes, n_features, _), weight = (
            self._limits,
            left.shape,
            left[1] + right[1],
        )
        is_valid = (np.minimum(left[1], right[1]) >= limits.min_leaf) & (
            weight >= limits.min_split
        )
        is_valid &= self._random.random((n_nodes, n_features, 1)).argsort(axis=1) < (
            limits.inputs_per_split or n_features
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                (left[0] / left[1] - right[0] / right[1]) ** 2
                * left[1]
                * right[1]
                / weight
                / self._root.weight
            )
        return np.where(
            is_valid & (gains >= max(limits.min_gain, _NEGLIGIBLE_GAIN)), gains, 0
        )

    def _best_first(self) -> list[_Node]:
        split_nodes = []
        frontier = []
        candidates = (self._root,)
        tiebreaker = count()
        while len(split_nodes) + 1 != self._limits.max_leaves:
            for node in candidates:
                if node.gain:
                    heapq.heappush(frontier, (-node.gain, next(tiebreaker), node))
            if not frontier:
                break
            split_nodes.append(heapq.heappop(frontier)[-1])
            candidates = split_nodes[-1].children
        return split_nodes

    def _as_tree(self, split_nodes: set[_Node]) -> tuple[Tree, dict[_Node, int]]:
        nodes, rows = [self._root], []
        for node_idx, node in enumerate(nodes):
            if node in split_nodes:
                rows.append(
                    (
                        node.input,
                        node.cut,
                        len(nodes),
                        node.gradient / node.weight,
                        node.weight,
                        node.gain,
                    )
                )
                nodes.extend(node.children)
            else:
                rows.append(
                    (0, NO_CUT, node_idx, node.gradient / node.weight, node.weight, 0.0)
                )
        tree = Tree(nodes[-1].depth, *map(list, zip(*rows, strict=True)))
        return tree, {node: node_idx for node_idx, node in enumerate(nodes)}
