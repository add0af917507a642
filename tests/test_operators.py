"""Tests for the operators against hand-computed expected results."""

import math
import random
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests import shop
from tests.shop import raw_sales, collect_sorted_rows, table
from tillcast import schema
from tillcast.functions.numbers import clip
from tillcast.operators import (
    baselines,
    evaluation,
    feature_audits,
    monthly,
    sales_audits,
)
from tillcast.operators.catalog import Catalog
from tillcast.operators.grid import (
    build_grid,
    extend_to_grid,
    build_future_features,
    build_zero_filled_panel,
)
from tillcast.operators.joins import join_lookup
from tillcast.operators.ordering import get_latest_per_key, with_row_numbers
from tillcast.operators.quantiles import compute_exact_quantiles
from tillcast.operators.sales import assign_splits, filter_valid_sales
from tillcast.periods import (
    LAST_FULL_MONTH,
    THREE_WAY,
    TRADING_HISTORY,
    TRAIN_VAL,
    Period,
    train_val_windows,
)
from tillcast.schema import COUNT_COL, MONTH_COL, PAIR_KEYS, PAIR_MONTH_KEYS


def rows_by_split(raw, windows):
    return dict(
        assign_splits(raw, windows)
        .groupBy("split")
        .agg(F.sort_array(F.collect_list("row_seq")))
        .collect()
    )


@pytest.fixture
def scored(spark, raw, catalog):
    predictions_schema = {
        "shop_id": "bigint",
        "item_id": "bigint",
        "prediction": "double",
    }
    predictions_df = table(
        spark, predictions_schema, [(1, 10, 23), (2, 11, -1), (3, 10, 7)]
    )
    return monthly.monthly_features(
        filter_valid_sales(raw, LAST_FULL_MONTH), catalog
    ).join(predictions_df, list(PAIR_KEYS))


def test_windows_include_start_and_exclude_end(raw):
    unassigned = {"outside": [1, 15], "unreadable": [16]}
    october = list(range(6, 15))
    assert rows_by_split(raw, TRAIN_VAL) == {
        "train": [2, 3, 4, 5],
        "val": october,
        **unassigned,
    }
    assert rows_by_split(raw, THREE_WAY) == {
        "train": [2, 3, 4],
        "validation": [5],
        "test": october,
        **unassigned,
    }


def test_features_drop_returns_clip_counts_and_require_category(raw, catalog):
    features_df = monthly.build_features_by_split(
        filter_valid_sales(raw), catalog, TRAIN_VAL
    )
    assert features_df.columns == ["split", *schema.FEATURES_SCHEMA]
    assert collect_sorted_rows(features_df.drop("item_name", "item_category_name")) == [
        ("train", 1, 10, 1, 5, 2013, 1, 150, 1),
        ("train", 2, 11, 33, 20, 2015, 9, 50, 2),
        ("val", 1, 10, 34, 20, 2015, 10, 120, 1),
        ("val", 2, 11, 34, 3, 2015, 10, 50, 2),
        ("val", 3, 10, 34, 1, 2015, 10, 100, 1),
    ]


def test_month_spanning_split_boundary_is_aggregated_per_split(raw, catalog):
    windows = train_val_windows("2015-10-01", "2015-10-10", "2015-11-01")
    features_df = monthly.build_features_by_split(
        filter_valid_sales(raw), catalog, windows
    ).where("shop_id = 1")
    assert collect_sorted_rows(features_df, "split", COUNT_COL) == [
        ("train", 15),
        ("val", 10),
    ]


def test_monthly_counts_handle_missing_values_and_null_keys(spark):
    values = [
        (1, 1, math.nan, 1),
        (1, 1, -4, 1),
        (1, 1, 9, math.nan),
        (1, 2, None, 2),
        (None, 1, 9, 1),
    ]
    records = [("2015-01-01", *row) for row in values]
    counts_df = monthly.aggregate_monthly_counts(
        filter_valid_sales(raw_sales(spark, records))
    )
    assert collect_sorted_rows(counts_df, "item_id", COUNT_COL, "item_price") == [
        (1, 2, -4),
        (2, 2, None),
    ]


def test_duplicate_catalog_keys_fan_out_and_null_keys_never_match(spark):
    items_df = table(
        spark,
        schema.ITEMS_SCHEMA,
        [(1, "", 5), (1, "b", 5), (2, "c", None), (None, "d", 6), (3, "e", 7)],
    )
    catalog = Catalog(
        items_df,
        table(
            spark, schema.CATEGORIES_SCHEMA, [(5, "x"), (5, "x"), (6, ""), (None, "y")]
        ),
    )
    assert collect_sorted_rows(catalog.item_info()) == [
        (None, "d", 6, None),
        *[(1, None, 5, "x")] * 2,
        *[(1, "b", 5, "x")] * 2,
    ]
    assert collect_sorted_rows(catalog.match_counts()) == [
        (1, 2, 4),
        (2, 1, 0),
        (3, 1, 0),
    ]
    assert collect_sorted_rows(catalog.lowest_categories()) == [(1, 5), (3, 7)]
    assert collect_sorted_rows(catalog.lowest_listed_categories()) == [(1, 5)]


def test_lags_count_calendar_months_not_rows(spark):
    records = [
        ("2014-01-09", 1, 1, 5, 1),
        ("2014-11-09", 1, 1, 5, 2),
        ("2015-01-09", 1, 1, 5, 3),
    ]
    lagged_df = monthly.with_lags(
        monthly.aggregate_monthly_counts(filter_valid_sales(raw_sales(spark, records)))
    )
    assert collect_sorted_rows(lagged_df.drop(*PAIR_KEYS)) == [
        (13, 1, 0, 0, 0, 0, None),
        (23, 2, 0, 0, 0, 0, 10),
        (25, 3, 0, 2, 0, 1, 2),
    ]


def test_extend_to_grid_fills_zeros_and_adds_month_columns(grid, scored):
    extended_df = extend_to_grid(grid, scored, LAST_FULL_MONTH)
    expected = [(0, 20, 23, 120), (1, 3, -1, 50), (2, 0, 0, None), (3, 0, 0, None)]
    assert (
        collect_sorted_rows(
            extended_df, "grid_id", COUNT_COL, "prediction", "item_price"
        )
        == expected
    )
    assert set(
        collect_sorted_rows(extended_df, MONTH_COL, "date_year", "date_month")
    ) == {(34, 2015, 10)}


def test_grid_rmse_treats_unscored_rows_as_zero_error(grid, scored):
    assert evaluation.grid_metrics(grid, scored, mean_label=3.0).first() == (
        4,
        2,
        8.5,
        2.5,
    )
    assert (
        evaluation.grid_metrics(
            grid, scored.withColumn("prediction", clip("prediction")), 3.0
        )
        .first()
        .rmse
        == 1.5
    )


def test_last_value_forecast_includes_zeros_and_ignores_returns(raw, grid):
    forecast_df = baselines.last_value_forecast(raw, grid, LAST_FULL_MONTH)
    assert collect_sorted_rows(forecast_df, "grid_id", "prediction") == [
        (0, 6),
        (1, 0),
        (2, 20),
        (3, 0),
    ]


def test_latest_record_prefers_timestamp_over_arrival_order_and_keeps_null_price(spark):
    raw = raw_sales(
        spark, [("2015-10-31 08:00:00", 1, 1, None, 2), ("31.10.2015", 1, 1, 5, 3)]
    )
    latest_df = baselines.get_latest_records(
        raw, LAST_FULL_MONTH, "item_price", "item_cnt_day"
    )
    assert collect_sorted_rows(latest_df) == [
        (1, 1, datetime(2015, 10, 31, 8), 1, None, 2)
    ]


def test_tie_breaking_is_deterministic_without_sequence_number(spark):
    input_schema = {"key": "bigint", "time": "bigint", "value": "double"}
    rows = [(1, 5, 1.0), (1, 5, 2.0), (1, 4, 9.0)]
    for ordering in (rows, rows[::-1]):
        assert collect_sorted_rows(
            get_latest_per_key(table(spark, input_schema, ordering), ["key"], ["time"])
        ) == [(1, 5, 2.0)]


@pytest.mark.parametrize("weight", [0.3, 1.0])
def test_exponential_smoothing_matches_monthly_recurrence(spark, grid, weight):
    units_by_month = {5: 8, 6: 30, 9: 2, 10: 1}
    level = units_by_month[5]
    for month in range(6, 11):
        level = weight * min(units_by_month.get(month, 0), 20) + (1 - weight) * level
    raw = raw_sales(
        spark,
        [
            (f"2015-{month:02}-01", 1, 10, 5, units)
            for month, units in units_by_month.items()
        ],
    )
    forecast_df = baselines.smoothed_forecast(raw, grid, TRADING_HISTORY, weight)
    actual = collect_sorted_rows(forecast_df, "grid_id", "prediction", "n_months")
    assert actual == [(0, pytest.approx(level), 6), (1, 0, 0), (2, 0, 0), (3, 0, 0)]


def test_backtest_on_empty_grid_returns_null_rmse(raw, grid):
    backtest_df = evaluation.backtest_baselines(
        raw, grid.limit(0), Period.between("2015-09-01", "2015-11-01")
    )
    assert collect_sorted_rows(backtest_df) == [
        (34, method, 0, None) for method in evaluation.BASELINE_METHODS
    ]


def test_future_features_exclude_target_month(raw, grid, catalog):
    features_df = build_future_features(
        grid, filter_valid_sales(raw), catalog, LAST_FULL_MONTH
    )
    expected = [
        (0, 150, "pair", 1),
        (1, 50, "pair", 2),
        (2, None, "none", None),
        (3, 150, "item", 1),
    ]
    assert (
        collect_sorted_rows(
            features_df, "grid_id", "item_price", "price_source", "item_category_id"
        )
        == expected
    )


def test_grids_are_complete_when_shops_span_multiple_tiles(spark):
    rng = random.Random(1)
    records = [
        (f"2013-0{rng.randint(1, 2)}-01", rng.randrange(9), rng.randrange(7), 1, 1)
        for _ in range(25)
    ]
    sales_df = filter_valid_sales(raw_sales(spark, records))
    counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            monthly.aggregate_monthly_counts(sales_df), MONTH_COL, *PAIR_KEYS, COUNT_COL
        )
    }

    def get_active_ids(key_index, months):
        return sorted({key[key_index] for key in counts if key[0] in months})

    all_pairs = [
        (shop_id, item_id)
        for item_id, shop_id in product(
            get_active_ids(2, (1, 2)), get_active_ids(1, (1, 2))
        )
    ]
    assert collect_sorted_rows(build_grid(sales_df, shops_per_tile=2)) == shop.numbered(
        all_pairs, first=0
    )
    expected_panel = [
        (*key, counts.get(key, 0))
        for m in (1, 2)
        for key in product([m], get_active_ids(1, [m]), get_active_ids(2, [m]))
    ]
    assert (
        collect_sorted_rows(
            build_zero_filled_panel(
                monthly.aggregate_monthly_counts(sales_df), shops_per_tile=2
            )
        )
        == expected_panel
    )


def test_empty_sales_produce_empty_grids(raw):
    sales_df = filter_valid_sales(raw, Period.month(2020, 1))
    assert (
        build_grid(sales_df).count()
        == build_zero_filled_panel(monthly.aggregate_monthly_counts(sales_df)).count()
        == 0
    )


def test_row_numbers_are_consecutive_across_uneven_and_empty_partitions(spark):
    sorted_df = spark.range(0, 1000, numPartitions=10).where(
        "id % 7 = 0 AND id NOT BETWEEN 200 AND 450"
    )
    numbered_rows = with_row_numbers(sorted_df, "row_no", start=1).collect()
    assert [row.row_no for row in sorted(numbered_rows)] == list(
        range(1, len(numbered_rows) + 1)
    )


def test_join_lookup_matches_int_and_bigint_keys(spark):
    df = spark.range(3).select(F.col("id").cast("int").alias("key"))
    lookup_df = table(
        spark, {"key": "bigint", "name": "string"}, [(1, "one"), (None, "none")]
    )
    assert collect_sorted_rows(join_lookup(df, lookup_df, ["key"])) == [
        (0, None),
        (1, "one"),
        (2, None),
    ]


def test_quantiles_are_exact_when_groups_span_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "9",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(3)
    percentiles = [1, 33, 50, 99, 100]
    values_by_key = {
        0: [7.0],
        1: [1.0, 2.0],
        2: [100 + rng.random() / 1e6 for _ in range(200)],
        3: [0.0, -1e300, 1e300, *(rng.uniform(-50, 50) for _ in range(300))],
    }
    rows = [
        (key, value, rng.choice([1, 1, 40]))
        for key, group in values_by_key.items()
        for value in group
    ]
    expected = []
    for key in values_by_key:
        sorted_values = sorted(
            value for row_key, value, n in rows if row_key == key for _ in range(n)
        )
        expected += [
            (
                key,
                percentile,
                sorted_values[-(-len(sorted_values) * percentile // 100) - 1],
                len(sorted_values),
            )
            for percentile in percentiles
        ]
    frequencies_df = table(
        spark, {"key": "bigint", "value": "double", "n": "bigint"}, rows
    )
    assert (
        collect_sorted_rows(
            compute_exact_quantiles(frequencies_df, ["key"], percentiles)
        )
        == expected
    )


def test_price_outlier_detection_uses_lower_median(spark):
    prices = [0.5, 1, 10, 20, 100, 101, 0, math.nan]
    raw = raw_sales(
        spark,
        [
            *(("2015-01-01", 1, 1, price, 1) for price in prices),
            ("2015-01-01", 1, 2, -1, 1),
        ],
    )
    outliers = collect_sorted_rows(
        sales_audits.find_price_outliers(filter_valid_sales(raw)),
        "row_seq",
        "median_price",
        "reason",
    )
    assert outliers == [
        (1, 10, "too_low"),
        (6, 10, "too_high"),
        (7, 10, "not_positive"),
        (9, None, "not_positive"),
    ]


def test_each_raw_row_has_exactly_one_outcome(raw, catalog):
    outcome_counts = dict(
        collect_sorted_rows(
            sales_audits.summarize_row_outcomes(raw, catalog, TRAIN_VAL),
            "fate",
            "n_rows",
        )
    )
    single_row_outcomes = dict.fromkeys(
        ["bad_date", "zero", "unknown_item", "unknown_category"], 1
    )
    assert outcome_counts == {
        "train": 3,
        "val": 5,
        "outside_windows": 2,
        "return": 2,
        **single_row_outcomes,
    }


def test_gaps_are_detected_only_between_reported_dates(spark):
    raw = raw_sales(
        spark,
        [
            (day, 1)
            for day in (
                "2015-02-26",
                "27.02.2015",
                "2015-03-02",
                "2015-03-02",
                "2031-01-01",
            )
        ],
    )
    assert collect_sorted_rows(
        sales_audits.find_reporting_gaps(raw, TRADING_HISTORY)
    ) == [(1, date(2015, 2, 28), date(2015, 3, 1), 2)]


def test_sale_loaded_at_or_after_cutoff_is_late(spark):
    cutoff = datetime(2015, 2, 2)
    loads = [(1, datetime(2015, 2, 1, 23, 59, 59)), (2, cutoff), (4, None)]
    raw = raw_sales(
        spark, [("2015-01-31", 1, 1, 5, units, loaded_at) for units, loaded_at in loads]
    )
    assert collect_sorted_rows(
        sales_audits.find_late_revisions(filter_valid_sales(raw)).drop(*PAIR_MONTH_KEYS)
    ) == [(5, 7, 1, cutoff)]


def test_profile_includes_empty_splits(spark):
    features_df = table(
        spark,
        {"split": "string", "x": "double"},
        [("train", 1), ("train", 3), ("train", None)],
    )
    assert collect_sorted_rows(
        feature_audits.profile_splits(features_df, ["train", "val"], ["x"])
    ) == [
        ("train", "x", 2, 1, 1, 3, 2, 1),
        ("val", "x", 0, 0, None, None, None, None),
    ]
