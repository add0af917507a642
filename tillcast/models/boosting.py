"""Gradient boosting after Friedman (2001): start from the best constant, and shrink every tree by the learning rate.

Each level of a tree is one pass over the blocks, which adds up gradients by node, input and bin. Any number of
groups, such as shops, grow their own trees in the same passes, so the number of jobs does not depend on them.
"""

import logging
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import sum_columns
from tillcast.models.binning import compute_bin_edges, explode_nested_groups
from tillcast.models.blocks import (
    MAX_EXAMPLES_PER_TASK,
    Block,
    Residuals,
    Totals,
    pack_blocks,
)
from tillcast.models.ensemble import Ensemble
from tillcast.models.examples import LABEL_COL, get_input_names, get_sample_weight
from tillcast.models.histograms import build_histogram
from tillcast.models.losses import Distribution, Loss, get_loss
from tillcast.models.settings import STANDARD_SETTINGS, BoostingSettings
from tillcast.models.trees import Tree, TreeGrower
from tillcast.operators.joins import get_balanced_task_count

log = logging.getLogger(__name__)

# One machine chooses the splits of all groups, and every task receives all their trees.
MAX_GROUPS = 2000
# What an example is to the current tree.
_SAMPLED, _NOT_SAMPLED, _HELD_OUT = _ROLES = range(3)
# A root histogram that is carried from tree to tree is measured anew this often, so that rounding cannot build up.
_TREES_PER_MEASURED_ROOT = 12


@dataclass(frozen=True)
class TrainingSet:
    """Binned examples, ready for any number of fits. `edges`, `n_examples` and `label_sums` are by group."""

    inputs: list[str]
    max_bins: int
    edges: dict[int, list[list[float]]]
    n_examples: dict[int, int]
    label_sums: dict[int, float]
    blocks: DataFrame
    n_tasks: int

    @property
    def mean_label(self) -> float:
        return sum(self.label_sums.values()) / sum(self.n_examples.values())

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        max_bins: int = STANDARD_SETTINGS.max_bins,
        by: str | None = None,
        n_nested: int = 0,
    ) -> "TrainingSet":
        """With `by`, each value of that integer column is a group with bins of its own. Otherwise all is group 0.

        With `n_nested`, `by` numbers that many groups from 0, and each also holds the examples of the earlier ones.
        """
        inputs = [name for name in get_input_names(examples) if name != by]
        examples, weight = examples.withColumn(
            "_group", F.col(by) if by else F.lit(0)
        ), get_sample_weight(examples)
        measures = (
            F.count("*").alias("rows"),
            F.sum(weight).alias("n"),
            F.sum(weight * F.col(LABEL_COL)).alias("sum"),
        )
        totals = examples.groupBy("_group").agg(*measures)
        if n_nested:
            totals = (
                explode_nested_groups(totals, "_group", n_nested)
                .groupBy("_group")
                .agg(*sum_columns(["rows", "n", "sum"]))
            )
        sizes = totals.limit(MAX_GROUPS + 1).collect()
        if len(sizes) > MAX_GROUPS:
            raise ValueError(
                f"{by} has more than {MAX_GROUPS} values; fit them in several runs"
            )
        if len(sizes) < max(1, n_nested):
            raise ValueError("there are no examples to fit a model on")
        n_rows, n_examples, label_sums = (
            {own["_group"]: own[name] for own in sizes} for name in ("rows", "n", "sum")
        )
        edges = dict(
            compute_bin_edges(
                examples, inputs, max_bins, ["_group"], n_nested
            ).collect()
        )
        n_tasks = get_balanced_task_count(
            examples.sparkSession, sum(n_rows.values()), MAX_EXAMPLES_PER_TASK
        )
        blocks = pack_blocks(
            examples,
            inputs,
            F.col("_group").cast("long"),
            edges,
            n_rows,
            n_tasks,
            n_nested > 0,
        )
        return cls(inputs, max_bins, edges, n_examples, label_sums, blocks, n_tasks)


def _assign_sample_roles(
    block: Block, settings: BoostingSettings, tree_no: int
) -> np.ndarray:
    held_out = block.is_drawn(
        settings.validation_fraction if settings.n_iter_no_change else 0,
        settings.seed,
        0,
    )
    sampled = block.is_drawn(settings.subsample, settings.seed, tree_no)
    return np.maximum(held_out * np.uint8(_HELD_OUT), ~sampled * np.uint8(_NOT_SAMPLED))


def _build_gradient_histogram(
    settings: BoostingSettings,
    tree_no: int,
    loss: Loss,
    draft: Tree,
    measured: list[int],
    block: Block,
) -> Totals:
    """The sampled examples' gradients and weights by measured leaf, input and bin."""
    n_leaves, n_bins, leaves = (
        len(measured),
        settings.max_bins,
        draft.leaves_of(block.bins),
    )
    wanted = reduce(or_, (leaves == leaf for leaf in measured)) & (
        _assign_sample_roles(block, settings, tree_no) == _SAMPLED
    )
    if not wanted.all():
        places = np.flatnonzero(wanted)
        block, leaves = block._replace(keys=None).take(places), leaves.take(places)
    rank_of = np.zeros(len(draft.cuts), np.min_scalar_type(n_leaves))
    rank_of[measured] = np.arange(n_leaves)
    ranks = rank_of.take(leaves) if n_leaves > 1 else np.zeros(len(leaves), np.uint8)
    # As the two parts of a complex number, gradients and weights are added up in a single sweep.
    amounts = np.empty(len(leaves), complex)
    amounts.real, amounts.imag = (
        block.weighted(loss.gradient(block.residuals())),
        block.all_weights(),
    )
    histogram = build_histogram(block.bins, ranks, amounts, n_leaves, n_bins).ravel()
    filled = np.flatnonzero(histogram.imag != 0)
    return Totals(filled, histogram.real[filled], histogram.imag[filled])


def _build_tree_delta_histogram(
    settings: BoostingSettings, tree_no: int, tree: Tree, block: Block
) -> Totals:
    """By input and bin, how much more the tree adds to the sampled examples than its heaviest leaf would.

    The examples of that leaf can therefore be skipped. The weights only mark the slots that have an amount.
    """
    leaves = tree.leaves_of(block.bins)
    common = tree.heaviest_leaf
    places = np.flatnonzero(
        (leaves != common)
        & (_assign_sample_roles(block, settings, tree_no) == _SAMPLED)
    )
    block = block._replace(targets=None, keys=None).take(places)
    steps = block.weighted(
        np.subtract(tree.values, tree.values[common]).take(leaves.take(places))
    )
    sums = build_histogram(
        block.bins, np.zeros(len(places), np.uint8), steps, 1, settings.max_bins
    ).ravel()
    filled = np.flatnonzero(sums)
    return Totals(filled, sums[filled], np.ones(len(filled)))


def _build_residual_histogram(
    settings: BoostingSettings, tree_no: int, tree: Tree, block: Block
) -> Totals:
    """The residuals and weights by narrow band of residuals, leaf and role."""
    residuals = block.residuals()
    bands = np.floor(
        np.copysign(np.log1p(abs(residuals)), residuals) / settings.quantile_precision
    ).astype(np.int64)
    slots = (bands * len(tree.cuts) + tree.leaves_of(block.bins)) * len(
        _ROLES
    ) + _assign_sample_roles(block, settings, tree_no)
    return Totals(slots, block.weighted(residuals), block.all_weights())


class _Summary(NamedTuple):
    """One entry for each band of residuals in each leaf and role."""

    leaves: np.ndarray
    roles: np.ndarray
    residuals: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, bands: Totals, tree: Tree) -> "_Summary":
        rest, roles = np.divmod(bands.slots, len(_ROLES))
        return cls(
            rest % len(tree.cuts), roles, bands.amounts / bands.weights, bands.weights
        )

    def where(self, chosen: np.ndarray) -> Distribution:
        return Distribution(self.residuals[chosen], self.weights[chosen])

    def less(self, tree: Tree) -> "_Summary":
        return self._replace(
            residuals=self.residuals - np.array(tree.values)[self.leaves]
        )


class _FitState:
    """What is known of one group's model between the passes."""

    def __init__(
        self, settings: BoostingSettings, n_inputs: int, labels: _Summary
    ) -> None:
        self.settings = settings
        self.loss = get_loss(settings)
        self.random = np.random.default_rng(settings.seed)
        training = labels.where(labels.roles != _HELD_OUT)
        self.limits = settings.tree_limits(training.weights.sum(), n_inputs)
        self.start = (
            0.0 if settings.init == "zero" else self.loss.best_constant(training)
        )
        self.loss = self.loss.adapted_to(
            Distribution(training.values - self.start, training.weights)
        )
        self.trees: list[Tree] = []
        self.held_out_losses: list[float] = []
        # Where gradients are the residuals of always the same examples, a root's histogram follows from the last one.
        self._carries_root = (
            settings.loss == "squared_error" and settings.subsample == 1
        )
        self._last_root: np.ndarray | None = None

    def measure(self, grower: TreeGrower, is_root: bool) -> Callable[[Block], Totals]:
        """What the next pass has to add up for the growing tree."""
        tree_no = len(self.trees) + 1
        if is_root and self._last_root is not None:
            return partial(
                _build_tree_delta_histogram, self.settings, tree_no, self.trees[-1]
            )
        return partial(
            _build_gradient_histogram,
            self.settings,
            tree_no,
            self.loss,
            *grower.draft(),
        )

    def histogram(
        self, totals: Totals | None, shape: tuple[int, int, int], is_root: bool
    ) -> np.ndarray:
        """The gradients and weights by measured leaf, input and bin, from the totals of that `measure`."""
        histogram = np.zeros((2, *shape))
        if totals:
            histogram.reshape(2, -1)[:, totals.slots] = totals.amounts, totals.weights
        if is_root and self._last_root is not None:
            (gradients, weights), tree = self._last_root, self.trees[-1]
            histogram = np.stack(
                [
                    gradients
                    - tree.values[tree.heaviest_leaf] * weights
                    - histogram[0],
                    weights,
                ]
            )
        if is_root and self._carries_root:
            self._last_root = (
                histogram if (len(self.trees) + 1) % _TREES_PER_MEASURED_ROOT else None
            )
        return histogram

    def add(self, tree: Tree, bands: Totals | None) -> Tree:
        """Shrink a grown tree and add it. With its residuals' `bands`, each leaf first gets its best constant."""
        values = np.array(tree.values)
        summary = bands and _Summary.of(bands, tree)
        if summary:
            sampled = summary.roles == _SAMPLED
            for leaf in np.unique(summary.leaves[sampled]):
                values[leaf] = self.loss.best_constant(
                    summary.where(sampled & (summary.leaves == leaf))
                )
        self.trees.append(
            tree._replace(values=(self.settings.learning_rate * values).tolist())
        )
        if summary:
            summary, held_out = summary.less(self.trees[-1]), summary.roles == _HELD_OUT
            if held_out.any():
                self.held_out_losses.append(self.loss.mean(summary.where(held_out)))
            self.loss = self.loss.adapted_to(summary.where(~held_out))
        return self.trees[-1]

    def has_stalled(self) -> bool:
        losses = self.held_out_losses
        patience = self.settings.n_iter_no_change or 0
        return len(losses) > patience and losses[-1] + self.settings.tol >= max(
            losses[-patience - 1 : -1]
        )


def _init_fit_states(
    residuals: Residuals, training: TrainingSet, settings: BoostingSettings
) -> dict[int, _FitState]:
    root = Tree.constant(0.0)
    bands = residuals.add_up(
        dict.fromkeys(
            training.edges, partial(_build_residual_histogram, settings, 1, root)
        )
    )
    labels = {group: _Summary.of(own, root) for group, own in bands.items()}
    n_inputs = len(training.inputs)
    fits = {
        group: _FitState(settings, n_inputs, own)
        for group, own in labels.items()
        if (own.roles != _HELD_OUT).any()
    }
    if not fits:
        raise ValueError(
            "there are no examples to fit a model on besides those held out"
        )
    residuals.subtract({group: Tree.constant(fit.start) for group, fit in fits.items()})
    return fits


def _grow_trees(
    residuals: Residuals, fits: dict[int, _FitState], shape: tuple[int, int]
) -> dict[int, Tree]:
    growers = {group: TreeGrower(fit.limits, fit.random) for group, fit in fits.items()}
    growing, is_root = growers, True
    while growing:
        totals = residuals.add_up(
            {
                group: fits[group].measure(grower, is_root)
                for group, grower in growing.items()
            }
        )
        unfinished = {}
        for group, grower in growing.items():
            histogram = fits[group].histogram(
                totals.get(group), (len(grower.measured), *shape), is_root
            )
            if histogram[1].any():
                grower.take(histogram)
                if grower.open:
                    unfinished[group] = grower
        growing, is_root = unfinished, False
    return {group: grower.finish() for group, grower in growers.items()}


def fit_ensembles(
    training: TrainingSet, settings: BoostingSettings
) -> dict[int, Ensemble]:
    """Fit each group's trees on its own examples. A group whose examples are all held out gets none."""
    if settings.max_bins != training.max_bins:
        raise ValueError(
            f"this training set was cut into {training.max_bins} bins, not {settings.max_bins}"
        )
    log.info(
        "fitting %d examples on %s with %s",
        sum(training.n_examples.values()),
        training.inputs,
        settings,
    )
    # Under squared error, the histograms already give each leaf's best constant.
    needs_bands = settings.loss != "squared_error" or settings.n_iter_no_change
    draws_samples = settings.subsample < 1 or settings.n_iter_no_change is not None
    with closing(
        Residuals(training.blocks, training.n_tasks, draws_samples)
    ) as residuals:
        fits = active = _init_fit_states(residuals, training, settings)
        for tree_no in range(1, settings.n_estimators + 1):
            trees = _grow_trees(
                residuals, active, (len(training.inputs), settings.max_bins)
            )
            measures = {
                group: partial(_build_residual_histogram, settings, tree_no, tree)
                for group, tree in trees.items()
            }
            bands = residuals.add_up(measures) if needs_bands else {}
            residuals.subtract(
                {
                    group: fits[group].add(tree, bands.get(group))
                    for group, tree in trees.items()
                }
            )
            if not (
                active := {
                    group: fit for group, fit in active.items() if not fit.has_stalled()
                }
            ):
                break
    return {
        group: Ensemble(training.edges[group], fit.start, fit.trees)
        for group, fit in fits.items()
    }
