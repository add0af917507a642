"""Tests for passing training examples to the Python tasks that pack them into blocks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.models.blocks import Block
from tillcast.models.boosting import TrainingSet
from tillcast.models.examples import LABEL_COL, WEIGHT_COL


def capture_column_counts(df, monkeypatch):
    """Patch mapInArrow and return a list that records the input column count of each subsequent call."""
    column_counts = []
    map_in_arrow = type(df).mapInArrow

    def map_in_arrow_spy(self, *args):
        column_counts.append(len(self.columns))
        return map_in_arrow(self, *args)

    monkeypatch.setattr(type(df), "mapInArrow", map_in_arrow_spy)
    return column_counts


@pytest.mark.parametrize("first_shop", [-(2**63) + 1, 2**62 + 2**32 - 2])
def test_packs_examples_into_one_column_with_lossless_group_and_key(
    spark, monkeypatch, first_shop
):
    df = spark.range(30).selectExpr(
        f"id % 3 + {first_shop} AS shop",
        "double(id) AS x",
        f"double(id) AS {LABEL_COL}",
    )
    column_counts = capture_column_counts(df, monkeypatch)
    blocks = [
        Block.from_row(*row) for row in TrainingSet.of(df, by="shop").blocks.collect()
    ]
    actual = [
        (block.group, *pair)
        for block in blocks
        for pair in zip(block.keys.view(np.int64), block.targets, strict=True)
    ]
    expected = df.select(
        "shop", F.expr(f"xxhash64(shop, float(x), float({LABEL_COL}))"), LABEL_COL
    ).collect()
    assert column_counts[0] == 1 and sorted(actual) == sorted(map(tuple, expected))


@pytest.mark.parametrize(
    ("n_shops", "is_weighted", "n_numbers"),
    [(1, False, 4), (1, True, 5), (2, False, 6), (2, True, 7)],
)
def test_packing_omits_constant_group_and_missing_weights(
    spark, monkeypatch, n_shops, is_weighted, n_numbers
):
    df = spark.range(30).selectExpr(
        f"id % {n_shops} + 7 AS shop", "id AS x", f"double(id) AS {LABEL_COL}"
    )
    df = df.withColumn(WEIGHT_COL, F.col("x") + 1) if is_weighted else df
    captured_dfs = []
    map_in_arrow = type(df).mapInArrow
    monkeypatch.setattr(
        type(df),
        "mapInArrow",
        lambda self, *args: captured_dfs.append(self) or map_in_arrow(self, *args),
    )
    blocks = [
        Block.from_row(*row) for row in TrainingSet.of(df, by="shop").blocks.collect()
    ]
    actual = [
        (*pair, block.group)
        for block in blocks
        for pair in zip(block.targets, block.all_weights(), strict=True)
    ]
    assert sorted(actual) == [
        (x, x + 1 if is_weighted else 1, x % n_shops + 7) for x in range(30)
    ]
    assert len(captured_dfs[0].first().numbers) == n_numbers
