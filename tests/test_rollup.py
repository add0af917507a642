"""Check that the sales rollup bounds the aggregation state held by each task."""

import re

from tillcast.operators import reports
from tillcast.schema import MONTH_COL


def test_rollup_scales_partitions_with_input_size_and_preserves_totals(
    spark, catalog, monkeypatch, capsys
):
    monkeypatch.setattr(reports, "_SALES_PER_TASK", 100)
    key_exprs = "id % 2 AS shop_id", "10 + id % 5 AS item_id", f"id % 3 AS {MONTH_COL}"
    for n_sales in (600, 1200):
        sales_df = spark.range(n_sales).selectExpr(
            *key_exprs, "3d AS item_price", "2d AS item_cnt_day"
        )
        rollup_df = reports.sales_rollup(sales_df, catalog)
        rollup_df.explain()
        assert (
            re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
            == [str(n_sales // 100)] * 2
        )
        totals = (
            rollup_df.toPandas()
            .groupby("grain")[["n_sales", "n_items", "revenue"]]
            .sum()
        )
        assert set(totals.n_sales) == {n_sales} and set(totals.revenue) == {6 * n_sales}
        expected_n_items = {
            "all": 5,
            "month": 15,
            "month_category": 15,
            "month_shop": 30,
            "month_shop_category": 30,
        }
        assert totals.n_items.to_dict() == expected_n_items
