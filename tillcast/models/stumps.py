"""Boosted decision stumps with exact thresholds: a small, interpretable model that is reproducible on any cluster.

Every distinct feature value is a candidate threshold. The values are divided into ranges, called slices, and fitting
a stump takes two passes over packed blocks of examples. The first computes an upper bound on the gain in each slice.
The second shuffles only the slices that may contain the best split and evaluates every threshold in them.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.models import binning
from tillcast.models.blocks import MAX_EXAMPLES_PER_TASK, coalesce_batches
from tillcast.models.examples import LABEL_COL, as_number
from tillcast.models.trees import TIE_TOLERANCE
from tillcast.operators.joins import get_balanced_task_count

EXAMPLES_PER_SLICE = 30_000
_MAX_SLICES = 4096
_EXAMPLES_PER_BLOCK = 250_000


class Stump(NamedTuple):
    """Adds `left_step` if feature `input_no` (one-based) is at most `threshold`, otherwise `right_step`."""

    input_no: int
    threshold: float
    left_step: float
    right_step: float
    train_mse: float


class StumpModel(NamedTuple):
    """An additive model that predicts the mean label plus the sum of the stump outputs."""

    inputs: Sequence[str]
    mean_label: float
    stumps: list[Stump]

    def score(self, df: DataFrame) -> DataFrame:
        """Add the model's `prediction` column."""
        scored_df = binning.with_values(df, self.inputs).withColumn(
            "prediction", _build_prediction_expr(self)
        )
        return scored_df.drop(*binning.value_columns(self.inputs))


def _build_prediction_expr(model: StumpModel) -> Column:
    cols = dict(enumerate(binning.value_columns(model.inputs), 1))
    terms = (
        f"if({cols[s.input_no]} <= {s.threshold!r}d, {s.left_step!r}d, {s.right_step!r}d)"
        for s in model.stumps
    )
    return F.expr(" + ".join([f"{model.mean_label!r}d", *terms]))


class _FeatureValues(NamedTuple):
    """A dictionary-encoded feature in one block: `distinct` values, their `counts`, and per-example indices (`places`).

    Slice i covers `distinct[bounds[i]:bounds[i + 1]]`, and `n_before[i]` is the number of examples in earlier slices.
    """

    distinct: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    bounds: np.ndarray
    n_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, edges: Sequence[float]) -> _FeatureValues:
        # Adding 0 normalizes -0.0 to 0.0.
        distinct, inverse, counts = np.unique(
            values + 0.0, return_inverse=True, return_counts=True
        )
        bounds = np.r_[0, distinct.searchsorted(edges), len(distinct)]
        downcast = (
            array.astype(np.min_scalar_type(array.max())) for array in (counts, inverse)
        )
        return cls(distinct, *downcast, bounds, np.r_[0, counts.cumsum()][bounds])


class _Block(NamedTuple):
    labels: np.ndarray
    inputs: list[_FeatureValues]

    @classmethod
    def of(cls, packed: tuple) -> _Block:
        labels, inputs = packed
        return cls(labels, [_FeatureValues(*arrays) for arrays in inputs])

    def residuals(self, model: StumpModel) -> np.ndarray:
        residuals = self.labels - model.mean_label
        for input_no, feature in enumerate(self.inputs, 1):
            if stumps := [
                stump for stump in model.stumps if stump.input_no == input_no
            ]:
                contributions = np.zeros(len(feature.distinct))
                for stump in stumps:
                    n_left = feature.distinct.searchsorted(stump.threshold, "right")
                    contributions[:n_left] += stump.left_step
                    contributions[n_left:] += stump.right_step
                residuals -= contributions.take(feature.places)
        return residuals


class _Slice(NamedTuple):
    """Example counts and residual sums for all earlier slices combined, and for each of the ascending `values`."""

    n_before: int
    total_before: float
    values: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    def plus(self, other: _Slice) -> _Slice:
        values, counts, totals = map(
            np.concatenate, zip(self[2:], other[2:], strict=True)
        )
        values, inverse = np.unique(values, return_inverse=True)
        sums = (
            np.bincount(inverse, weights, len(values)) for weights in (counts, totals)
        )
        return _Slice(
            self.n_before + other.n_before,
            self.total_before + other.total_before,
            values,
            *sums,
        )


class _Split(NamedTuple):
    input_no: int
    threshold: float
    n_left: float
    left_total: float
    gain: float


def _pack_blocks(
    examples: DataFrame,
    inputs: Sequence[str],
    edges: Sequence[Sequence[float]],
    n_partitions: int,
) -> RDD[tuple]:
    """Pack the examples into blocks, stored as plain tuples of arrays and spread evenly across partitions."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, _EXAMPLES_PER_BLOCK):
            labels, *columns = (column.to_numpy() for column in table.columns)
            packed = labels, [
                tuple(feature) for feature in map(_FeatureValues.of, columns, edges)
            ]
            yield pa.record_batch(
                {"block": pa.array([pickle.dumps(packed)], pa.binary())}
            )

    df = examples.select(*map(as_number, (LABEL_COL, *inputs))).toDF(
        LABEL_COL, *binning.value_columns(inputs)
    )
    return (
        df.mapInArrow(pack_partition, "block binary")
        .repartition(n_partitions)
        .rdd.map(lambda row: pickle.loads(row.block))
    )


def _gains(n_left: np.ndarray, left_totals: np.ndarray, n_examples: int) -> np.ndarray:
    """Return the squared error reduction, or -1 if a side is empty. Residuals sum to 0, so the left sums suffice."""
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = left_totals**2 * (1 / n_left + 1 / (n_examples - n_left))
    return np.where((n_left > 0) & (n_left < n_examples), gains, -1)


def _summarize_slices(model: StumpModel, block: _Block) -> list[np.ndarray]:
    """Per feature and slice, return the cumulative count and residual sum at its end, and that sum's min and max."""
    residuals, summaries = block.residuals(model), []
    for feature in block.inputs:
        cum_sums = np.r_[0.0, np.bincount(feature.places, residuals).cumsum()]
        end_sums = cum_sums[feature.bounds[1:]]
        extrema = (
            ufunc(ufunc.reduceat(cum_sums, feature.bounds[:-1]), end_sums)
            for ufunc in (np.minimum, np.maximum)
        )
        summaries.append(np.array([feature.n_before[1:], end_sums, *extrema]))
    return summaries


def _promising_slices(
    outlines: Sequence[np.ndarray], n_examples: int
) -> list[list[int]]:
    """Per feature, return the slices whose upper bound on the gain reaches the best gain at any slice boundary.

    The cumulative sum over all blocks lies between the sums of the per-block minima and maxima. For a fixed sum, the
    gain is maximized at either the smallest or the largest possible size of the left child.
    """
    boundary_gain = max(
        0.0,
        *(
            _gains(n_left, end_sums, n_examples).max()
            for n_left, end_sums, _, _ in outlines
        ),
    )
    candidates = []
    for n_left, _, min_sums, max_sums in outlines:
        min_left, max_left = np.r_[0, n_left[:-1]] + 1, np.minimum(
            n_left, n_examples - 1
        )
        upper_bound = np.maximum(
            *(
                _gains(size, np.maximum(-min_sums, max_sums), n_examples)
                for size in (min_left, max_left)
            )
        )
        candidates.append(
            np.flatnonzero(
                (min_left <= max_left)
                & (upper_bound >= boundary_gain * (1 - math.sqrt(TIE_TOLERANCE)))
            ).tolist()
        )
    return candidates


def _extract_slices(
    model: StumpModel, wanted: Sequence[list[int]], block: _Block
) -> Iterator[tuple[tuple[int, int], _Slice]]:
    residuals = block.residuals(model)
    for input_no, (feature, slice_indices) in enumerate(
        zip(block.inputs, wanted, strict=True), 1
    ):
        if slice_indices:
            totals = np.bincount(feature.places, residuals)
            cum_sums = np.r_[0.0, totals.cumsum()]
            for slice_idx in slice_indices:
                start, end = feature.bounds[slice_idx : slice_idx + 2]
                slice_arrays = (
                    array[start:end].copy()
                    for array in (feature.distinct, feature.counts, totals)
                )
                yield (input_no, slice_idx), _Slice(
                    feature.n_before[slice_idx], cum_sums[start], *slice_arrays
                )


def _find_slice_candidates(
    n_examples: int, keyed: tuple[tuple[int, int], _Slice]
) -> list[_Split]:
    (input_no, _), merged = keyed
    n_left = merged.n_before + merged.counts.cumsum(dtype=float)
    left_totals = merged.total_before + merged.totals.cumsum()
    gains = _gains(n_left, left_totals, n_examples)
    prefix_max = np.maximum.accumulate(np.r_[-1, gains[:-1]])
    is_candidate = (gains >= gains.max() * (1 - TIE_TOLERANCE)) & (gains > prefix_max)
    return [
        _Split(input_no, *row)
        for row in np.c_[merged.values, n_left, left_totals, gains][
            is_candidate
        ].tolist()
    ]


def _find_candidate_splits(
    packed_blocks: RDD[tuple], model: StumpModel, n_examples: int
) -> list[_Split]:
    """Collect the few candidates for the best split, sorted by feature and threshold."""
    blocks = packed_blocks.map(_Block.of)
    summaries = blocks.map(partial(_summarize_slices, model)).reduce(
        lambda acc, x: list(map(np.add, acc, x))
    )
    slices = blocks.flatMap(
        partial(_extract_slices, model, _promising_slices(summaries, n_examples))
    ).reduceByKey(_Slice.plus)
    return sorted(slices.flatMap(partial(_find_slice_candidates, n_examples)).collect())


def fit_stumps(
    examples: DataFrame,
    inputs: Sequence[str],
    n_stumps: int = 50,
    learning_rate: float = 0.1,
    examples_per_slice: int = EXAMPLES_PER_SLICE,
) -> StumpModel:
    """Fit boosted stumps, starting from the mean label. Near-ties are broken by feature order, then lowest threshold.

    The model has no stumps if every feature is constant.
    """
    n_examples, mean_label, mse = examples.agg(
        F.count("*"), F.avg(LABEL_COL), F.var_pop(LABEL_COL)
    ).first()
    if not n_examples:
        raise ValueError("there are no examples to fit a model on")
    n_slices = min(math.ceil(n_examples / examples_per_slice), _MAX_SLICES)
    edges = (
        binning.compute_bin_edges(examples, inputs, n_slices).first().edges
        if n_slices > 1
        else [[] for _ in inputs]
    )
    n_partitions = get_balanced_task_count(
        examples.sparkSession, n_examples, MAX_EXAMPLES_PER_TASK
    )
    blocks = _pack_blocks(examples, inputs, edges, n_partitions).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    model = StumpModel(inputs, mean_label, [])
    try:
        while len(model.stumps) < n_stumps and (
            splits := _find_candidate_splits(blocks, model, n_examples)
        ):
            min_gain = max(split.gain for split in splits) * (1 - TIE_TOLERANCE)
            input_no, threshold, n_left, left_total, gain = next(
                split for split in splits if split.gain >= min_gain
            )

            mse = max(
                0.0, mse - learning_rate * (2 - learning_rate) * gain / n_examples
            )
            step = learning_rate * left_total
            model.stumps.append(
                Stump(
                    input_no,
                    threshold,
                    step / n_left,
                    -step / (n_examples - n_left),
                    mse,
                )
            )
    finally:
        blocks.unpersist()
    return model
