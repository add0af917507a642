"""Check which columns are shuffled when monthly rows are joined to a catalog that is too large to broadcast."""

import re

import pytest

from tests.shop import collect_sorted_rows
from tillcast.operators import monthly
from tillcast.operators.sales import filter_valid_sales
from tillcast.periods import HISTORY, TRAIN_VAL
from tillcast.schema import COUNT_COL, PAIR_MONTH_KEYS


def features_of_both_splits(sales, catalog):
    return monthly.build_features_by_split(sales, catalog, TRAIN_VAL).drop("split")


@pytest.mark.parametrize(
    "features_of", [monthly.monthly_features, features_of_both_splits]
)
def test_year_and_month_are_not_shuffled(raw, catalog, configure, capsys, features_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sales = filter_valid_sales(raw, HISTORY)
    features = features_of(sales, catalog)
    expected = catalog.describe(monthly.aggregate_monthly_counts(sales))
    features.explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    item_shuffle_cols, category_shuffle_cols = (
        set(re.findall(r"(\w+)#", columns))
        for columns in shuffles
        if COUNT_COL in columns
    )
    assert item_shuffle_cols == {*PAIR_MONTH_KEYS, COUNT_COL, "item_price"}
    assert category_shuffle_cols == item_shuffle_cols | {
        "item_name",
        "item_category_id",
    }
    assert features.dtypes == expected.dtypes and collect_sorted_rows(
        features
    ) == collect_sorted_rows(expected)
