"""Tests for aggregating the residual histograms used by robust losses and early stopping."""

import weakref

import numpy as np
import pytest

from tests.test_blocks import use_small_blocks
from tillcast.models import blocks
from tillcast.models.blocks import Totals
from tillcast.models.examples import LABEL_COL
from tillcast.models.fitting import fit_boosted_trees
from tillcast.models.settings import BoostingSettings


@pytest.mark.parametrize("last", [9, 10**12])
def test_merges_totals_with_dense_or_sparse_slots(last):
    left = Totals(np.array([last, -3, last]), np.array([1.0, 2.0, 4.0]), np.ones(3))
    right = Totals(np.array([0, -3]), np.array([0.0, -2.0]), np.array([5.0, 1.0]))
    assert [array.tolist() for array in Totals.of([left, right])] == [
        [-3, 0, last],
        [0, 0, 5],
        [2, 5, 2],
    ]


def test_accumulates_dense_totals_in_place_and_includes_outlier_slots(monkeypatch):
    monkeypatch.setattr(blocks, "_MOST_SLOTS_IN_A_TABLE", 100)
    rng = np.random.default_rng(3)
    live_ref_counts = []
    slots = rng.integers(-30, 10, (20, 30))
    amounts = rng.normal(size=(20, 30))
    slots[8, 0], slots[9, 0] = 10**12, -(10**12)

    def generate_partial_totals():
        weak_refs = []
        for batch_slots, batch_amounts in zip(slots, amounts, strict=True):
            weak_refs.append(weakref.ref(batch_amounts))
            yield 0, Totals(batch_slots, batch_amounts, np.ones(30))
            live_ref_counts.append(sum(ref() is not None for ref in weak_refs[10:-1]))

    [(_, (actual_slots, actual_amounts, actual_weights))] = blocks._sum_by_group(
        generate_partial_totals()
    )
    unique_slots, counts = np.unique(slots, return_counts=True)
    assert (actual_slots.tolist(), actual_weights.tolist()) == (
        unique_slots.tolist(),
        counts.tolist(),
    )
    assert actual_amounts == pytest.approx(
        [amounts[slots == slot].sum() for slot in unique_slots]
    )
    assert not any(live_ref_counts)


def test_subsampled_huber_fit_is_independent_of_block_size(spark, monkeypatch):
    df = spark.range(600).selectExpr(
        "id % 7 AS x", "id % 11 AS y", f"tan(id) + id % 7 AS {LABEL_COL}"
    )
    settings = BoostingSettings(
        n_estimators=4, max_depth=2, loss="huber", subsample=0.8, n_iter_no_change=5
    )
    baseline = fit_boosted_trees(df, settings).ensemble
    use_small_blocks(monkeypatch)
    for actual, expected in zip(
        fit_boosted_trees(df, settings).ensemble.trees, baseline.trees, strict=True
    ):
        assert (actual.inputs, actual.cuts, actual.weights) == (
            expected.inputs,
            expected.cuts,
            expected.weights,
        )
        assert actual.values == pytest.approx(expected.values)
