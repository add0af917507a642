"""Sales reports at the grains used to review forecasts: month, shop and category."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numbers import sum_where, sum_columns
from tillcast.operators.catalog import Catalog
from tillcast.operators.ordering import get_top_n_per_group
from tillcast.schema import MONTH_COL, PAIR_MONTH_KEYS
from tillcast.scratch import materialize

_SALES_PER_TASK = 1_000_000
_GRAINS = {
    "month_shop_category": (MONTH_COL, "shop_id", "item_category_id"),
    "month_shop": (MONTH_COL, "shop_id"),
    "month_category": (MONTH_COL, "item_category_id"),
    "month": (MONTH_COL,),
    "all": (),
}


def sales_rollup(sales: DataFrame, catalog: Catalog) -> DataFrame:
    """Aggregate sales, distinct items, units and revenue by month, shop and category, with subtotals by `grain`.

    Sales are pre-aggregated by item, month and shop, with the partition count scaled to the input size. Each item has
    one category, so distinct items are counted from all its rows, its first per month or its first overall, by grain.
    """
    n_cores = sales.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, math.ceil(sales.count() / _SALES_PER_TASK))
    price = F.col("item_price")
    # Repartition first: map-side aggregation would make each task buffer almost one group per two input rows.
    per_item = (
        sales.repartition(n_partitions, *PAIR_MONTH_KEYS)
        .groupBy(*PAIR_MONTH_KEYS)
        .agg(
            F.count("*").alias("n_sales"),
            F.sum("item_cnt_day").alias("units"),
            sum_where(price > 0, price * F.col("item_cnt_day")).alias("revenue"),
        )
    )
    keys = _GRAINS["month_shop_category"]
    previous_month = F.col("previous_month")
    finest_grain = (
        per_item.repartition(n_partitions, "item_id")
        .withColumn(
            "previous_month",
            F.lag(MONTH_COL).over(Window.partitionBy("item_id").orderBy(MONTH_COL)),
        )
        .join(catalog.lowest_categories(), "item_id", "left")
        .groupBy(*keys)
        .agg(
            *sum_columns(["n_sales", "units", "revenue"]),
            F.count("*").alias("n_in_shop"),
            F.count_if(~previous_month.eqNullSafe(F.col(MONTH_COL))).alias(
                "n_first_in_month"
            ),
            F.count_if(previous_month.isNull()).alias("n_first"),
        )
    )
    in_grain = {
        key: F.col("grain").isin(
            [grain for grain, cols in _GRAINS.items() if key in cols]
        )
        for key in keys
    }
    n_items = F.when(in_grain["shop_id"], F.col("n_in_shop")).when(
        in_grain[MONTH_COL], F.col("n_first_in_month")
    )
    return (
        finest_grain.withColumn("grain", F.explode(F.lit(list(_GRAINS))))
        .withColumn("n_items", n_items.otherwise(F.col("n_first")))
        .groupBy(
            "grain", *(F.when(in_grain[key], F.col(key)).alias(key) for key in keys)
        )
        .agg(*sum_columns(["n_sales", "n_items", "units", "revenue"]))
    )


def top_items_by_category(sales: DataFrame, catalog: Catalog, n: int = 5) -> DataFrame:
    """Return the top `n` items by units sold per month and category, with their share of the group's units."""
    keys = [MONTH_COL, "item_category_id"]
    per_item = sales.groupBy(MONTH_COL, "item_id").agg(
        F.sum("item_cnt_day").alias("units")
    )
    per_item = materialize(per_item.join(catalog.lowest_categories(), "item_id"))
    totals = per_item.groupBy(*keys).agg(F.sum("units").alias("all_units"))
    return (
        get_top_n_per_group(
            per_item, keys, [F.desc("units"), "item_id"], n, "sales_rank"
        )
        .join(totals, keys)
        .select(
            *keys,
            "sales_rank",
            "item_id",
            "units",
            (F.col("units") / F.col("all_units")).alias("unit_share"),
        )
    )
