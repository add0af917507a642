"""Tests for deriving a tree's root histogram from the previous tree's."""

import pytest
from pyspark.sql import functions as F

from tests.test_blocks import use_small_blocks
from tillcast.models import blocks, boosting
from tillcast.models.boosting import TrainingSet, fit_ensembles
from tillcast.models.examples import LABEL_COL, WEIGHT_COL
from tillcast.models.settings import BoostingSettings


@pytest.fixture(scope="module")
def examples(spark):
    """Return training examples in which shop 0 has a constant label, so its trees never split."""
    label_expr = f"if(id % 3 = 0, 4d, sin(id) + id % 7 * (id % 11) / 9) AS {LABEL_COL}"
    return spark.range(600).selectExpr(
        "id % 3 AS shop",
        "id % 7 AS x",
        "id % 11 AS y",
        "id % 11 div 4 AS z",
        label_expr,
    )


@pytest.mark.parametrize(
    ("changed", "n_roots"), [({}, 2), ({"subsample": 0.8}, 13), ({"loss": "huber"}, 13)]
)
def test_root_histogram_is_recomputed_only_when_it_cannot_be_derived(
    examples, monkeypatch, changed, n_roots
):
    agg_funcs = []
    original_add_up = blocks.Residuals.add_up
    monkeypatch.setattr(
        blocks.Residuals,
        "add_up",
        lambda self, aggs: agg_funcs.append(aggs[0].func)
        or original_add_up(self, aggs),
    )
    fit_ensembles(
        TrainingSet.of(examples),
        BoostingSettings(n_estimators=13, max_depth=1, **changed),
    )
    assert agg_funcs.count(boosting._build_gradient_histogram) == n_roots


@pytest.mark.parametrize("changed", [{}, {"n_iter_no_change": 5, "init": "zero"}])
def test_derived_and_recomputed_root_histograms_produce_same_trees(
    examples, monkeypatch, changed
):
    use_small_blocks(monkeypatch)
    training_set = TrainingSet.of(
        examples.withColumn(WEIGHT_COL, F.expr("1 + x * y % 4")), by="shop"
    )
    settings = BoostingSettings(
        n_estimators=8, max_depth=2, learning_rate=0.5, **changed
    )
    derived = fit_ensembles(training_set, settings)
    monkeypatch.setattr(boosting, "_TREES_PER_MEASURED_ROOT", 1)
    for shop, recomputed in fit_ensembles(training_set, settings).items():
        for actual, expected in zip(derived[shop].trees, recomputed.trees, strict=True):
            assert (actual.inputs, actual.cuts, actual.weights) == (
                expected.inputs,
                expected.cuts,
                expected.weights,
            )
            assert actual.values == pytest.approx(expected.values, abs=1e-12)
