"""Test the optimisations that speed up a boosting pass, and check that they do not change the fitted model."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import exhaustive
from tillcast.models import blocks, trees
from tillcast.models.boosting import TrainingSet
from tillcast.models.examples import LABEL_COL, WEIGHT_COL
from tillcast.models.fitting import fit_boosted_trees
from tillcast.models.settings import BoostingSettings
from tillcast.operators import joins


@pytest.fixture(scope="module")
def examples(spark):
    return spark.range(600).selectExpr(
        "id % 7 AS x",
        "id % 11 AS y",
        f"sin(id) + id % 7 * (id % 11) / 9 AS {LABEL_COL}",
    )


def use_small_blocks(monkeypatch):
    monkeypatch.setattr(joins, "_FEWEST_ROWS_PER_TASK", 10)
    monkeypatch.setattr(blocks, "_EXAMPLES_PER_BLOCK", 40)
    monkeypatch.setattr(blocks, "_TREES_PER_UPDATE", 2)
    monkeypatch.setattr(blocks, "_UPDATES_PER_CHECKPOINT", 2)


def test_histogram_is_built_only_for_lower_weight_sibling():
    grower = trees.TreeGrower(trees.TreeLimits(2), np.random.default_rng(0))
    grower.take(np.array([[0.0, 10, 50, 70], [10, 10, 1, 1]]).reshape(2, 1, 1, 4))
    assert grower.draft()[1] == [2]
    grower.take(np.array([[0.0, 0, 50, 70], [0, 0, 1, 1]]).reshape(2, 1, 1, 4))
    assert grower.finish().values_of(np.array([[0, 1, 2, 3]])).tolist() == [
        0,
        1,
        50,
        70,
    ]


@pytest.mark.parametrize("depth", [0, 1, 7, 8])
def test_leaf_assignment_matches_recursive_traversal_at_any_depth(depth):
    rng = np.random.default_rng(depth)
    n_splits = 2**depth - 1
    n_nodes = 2 ** (depth + 1) - 1
    split_features = rng.integers(0, 9, n_nodes).tolist()
    bins = rng.integers(0, 256, (9, 300), np.uint8)
    thresholds = rng.integers(0, 255, n_splits).tolist() + [trees.NO_CUT] * (
        n_nodes - n_splits
    )
    left_children = [
        2 * node + 1 if node < n_splits else node for node in range(n_nodes)
    ]

    def find_leaf(row, node=0):
        return (
            node
            if node >= n_splits
            else find_leaf(
                row,
                left_children[node] + (row[split_features[node]] > thresholds[node]),
            )
        )

    actual = trees.Tree(
        depth, split_features, thresholds, left_children, [], [], []
    ).leaves_of(bins)
    assert actual.tolist() == list(map(find_leaf, bins.T.tolist()))


def test_bins_use_one_byte_and_uniform_weights_are_not_stored(examples):
    sizes = (
        TrainingSet.of(examples)
        .blocks.agg(F.sum(F.length("bins")), F.count("weights"))
        .first()
    )
    assert tuple(sizes) == (2 * 600, 0)


def test_task_count_is_balanced_across_cores(spark):
    assert [
        joins.get_balanced_task_count(spark, n_rows, 100_000)
        for n_rows in (1, 400_000, 400_001)
    ] == [1, 4, 8]


def test_weighted_fit_is_exact_across_blocks_updates_and_checkpoints(
    examples, monkeypatch
):
    use_small_blocks(monkeypatch)
    weighted = examples.withColumn(WEIGHT_COL, F.expr("if(x + y = 0, 5, 1)"))
    model = fit_boosted_trees(
        weighted, BoostingSettings(n_estimators=6, learning_rate=0.5)
    )
    scored = model.score(weighted).toPandas()
    scored = scored.loc[scored.index.repeat(scored[WEIGHT_COL])]
    features = scored[["x", "y"]].to_numpy(float)
    labels = scored[LABEL_COL].to_numpy()
    assert scored.prediction.to_numpy() == pytest.approx(
        exhaustive.boosted(features, labels, labels.mean(), [0.5] * 6, 3)
    )
