from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.comparing import run_sql
from tests.shop import collect_sorted_rows
from tillcast.operators.sketches import estimate_monthly_cardinality
from tillcast.queries import reports, with_shared_views

TABLE_FIXTURES = ["medium_tables", "awkward_tables"]


def monthly_totals(data_dir):
    return (
        run_sql(with_shared_views("SELECT * FROM counts"), data_dir)
        .to_pandas()
        .groupby("date_block_num")
    )


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
def test_cardinality_estimates_are_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    seen_pairs = set()
    estimates = sorted(reports.approx_monthly_cardinality(spark, data_dir).collect())
    for row, (month, totals) in zip(estimates, monthly_totals(data_dir), strict=True):
        seen_pairs |= set(zip(totals.shop_id, totals.item_id, strict=True))
        exact_counts = (totals.item_id.nunique(), len(totals), len(seen_pairs))
        assert row.date_block_num == month
        assert (row.est_items, row.est_pairs, row.est_pairs_to_date) == pytest.approx(
            exact_counts, rel=0.05, abs=3
        )


def test_estimates_above_sketch_capacity_ignore_duplicates_and_row_order(spark):
    sales_df = spark.range(200_000).selectExpr(
        "id % 2 AS date_block_num", "id % 5 AS shop_id", "id div 4 AS item_id"
    )
    baseline = collect_sorted_rows(
        estimate_monthly_cardinality(sales_df).drop("n_sales")
    )
    assert baseline == [
        pytest.approx((month, 50_000, 100_000, 100_000 * (month + 1)), rel=0.03)
        for month in (0, 1)
    ]
    duplicated_df = (
        sales_df.union(sales_df.where("shop_id = 1"))
        .repartition(7)
        .sortWithinPartitions(F.desc("item_id"))
    )
    assert (
        collect_sorted_rows(estimate_monthly_cardinality(duplicated_df).drop("n_sales"))
        == baseline
    )


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
def test_monthly_total_quantiles_are_within_rank_error_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sorted_units = {
        month: sorted(totals.units) for month, totals in monthly_totals(data_dir)
    }
    quantiles = collect_sorted_rows(
        reports.approx_monthly_total_quantiles(spark, data_dir)
    )
    assert [row[:2] for row in quantiles] == [
        (month, pct) for month in sorted_units for pct in (50, 90, 95, 99)
    ]
    for month, pct, n_pairs, estimate in quantiles:
        assert n_pairs == len(sorted_units[month]) and estimate in sorted_units[month]
        assert bisect_left(sorted_units[month], estimate) <= n_pairs * (pct + 0.2) / 100
        assert (
            bisect_right(sorted_units[month], estimate) >= n_pairs * (pct - 0.2) / 100
        )
