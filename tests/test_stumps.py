"""The exact stump search prunes most value ranges, but never the one containing the best split."""

import numpy as np

from tests import exhaustive
from tillcast.models import stumps
from tillcast.models.examples import LABEL_COL
from tillcast.operators import joins


def test_slice_pruning_matches_exhaustive_search(spark, monkeypatch):
    searched, original = [], stumps._promising_slices
    monkeypatch.setattr(
        stumps,
        "_promising_slices",
        lambda *args: searched.append(original(*args)) or searched[-1],
    )
    monkeypatch.setattr(joins, "_FEWEST_ROWS_PER_TASK", 10)
    label = f"5 * sin(id) + 3 * cos(7 * id) + sin(id * id) AS {LABEL_COL}"
    train_df = spark.range(0, 900, numPartitions=3).selectExpr(
        "sin(id) AS x", "cos(7 * id) AS y", "id % 3 AS z", label
    )
    model = stumps.fit_stumps(train_df, ["x", "y", "z"], 6, 0.5, examples_per_slice=15)
    rows = train_df.toPandas().to_numpy(float)
    np.testing.assert_allclose(
        model.stumps, exhaustive.stumps(rows[:, :3], rows[:, 3], 6, 0.5), rtol=1e-11
    )
    assert all(sum(map(len, slices)) < 60 for slices in searched)


def test_constant_features_produce_no_stumps(spark):
    train_df = spark.range(9).selectExpr(
        "if(id < 4, 0d, -0d) AS x", f"1d * id AS {LABEL_COL}"
    )
    assert stumps.fit_stumps(train_df, ["x"]).stumps == []
