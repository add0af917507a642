"""Tests for the item price and category lookup used to score a future month."""

from tests.shop import collect_sorted_rows, table
from tillcast.models.ensemble import Ensemble
from tillcast.models.forecaster import Forecaster
from tillcast.models.trees import NO_CUT, Tree
from tillcast.models.unseen_months import score_future_month
from tillcast.periods import Period
from tillcast.schema import GRID_SCHEMA, MONTH_COL

INPUT_SCHEMA = {
    "item_id": "bigint",
    MONTH_COL: "bigint",
    "item_price": "double",
    "item_category_id": "bigint",
}


def test_uses_latest_prior_month_without_sort_aggregate(spark, capsys):
    history = [
        (1, -3, 90.0, 2),
        (1, 8, 2.0, 9),
        (1, 8, 4.0, 7),
        (1, 9, 50.0, 1),
        (2, 0, 6.0, 9),
        (2, 0, 8.0, 3),
    ]
    grid_df = table(
        spark,
        GRID_SCHEMA,
        [(0, 5, 1), (1, 5, 2), (2, None, 1), (3, 5, 3), (4, 5, None)],
    )
    category_tree = Tree(
        1,
        [1, 0, 0],
        [0, NO_CUT, NO_CUT],
        [1, 1, 2],
        [0.0, 1.0, 2.0],
        [2.0, 1.0, 1.0],
        [0.0] * 3,
    )
    model = Forecaster(
        Ensemble([[5.0], [5.0]], 0.0, [category_tree]),
        ["shop_id", "item_category_id"],
        {},
        1,
        2,
        1.5,
    )
    scored_df = score_future_month(
        model, grid_df, table(spark, INPUT_SCHEMA, history), Period.numbered_month(9)
    )
    scored_df.explain()
    assert collect_sorted_rows(scored_df) == [
        (0, 3.0, 2.0),
        (1, 7.0, 1.0),
        (2, None, 0.0),
        (3, None, 0.0),
        (4, None, 0.0),
    ]
    assert "SortAggregate" not in capsys.readouterr().out
