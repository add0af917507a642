"""Multiplicative model of shop size and item demand, which also forecasts shop-item pairs with no sales history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numbers import sum_columns
from tillcast.operators.joins import repartition_for_iteration
from tillcast.schema import COUNT_COL, PAIR_KEYS
from tillcast.scratch import cached, materialize


def _to_factor_rows(df: DataFrame, kind: str) -> DataFrame:
    selected_df = df.select(F.lit(kind), f"{kind}_id", "n_cells", f"{kind}_factor")
    return selected_df.toDF("kind", "member_id", "n_cells", "factor")


def fit_factors(counts_df: DataFrame, n_sweeps: int = 10) -> DataFrame:
    """Fit one positive `factor` per shop and per item so that their product approximates the monthly counts.

    Shop factors start at 1. Each sweep updates the item factors to match the item totals, then does the same for shops.
    The pairs stay partitioned by item, so the rows per key are bounded by the number of shops. As long as the shop
    factors are small enough to broadcast, a sweep shuffles only partial sums per shop.
    """
    if n_sweeps < 1:
        raise ValueError(f"at least one sweep is needed: {n_sweeps}")
    n_cells = F.col("n_cells")
    item_window = Window.partitionBy("item_id")
    item_factor = F.sum("total").over(item_window) / F.sum(
        n_cells * F.col("shop_factor")
    ).over(item_window)
    shop_aggs = (
        *sum_columns(["n_cells"]),
        (F.sum("total") / F.sum(n_cells * F.col("item_factor"))).alias("shop_factor"),
    )
    item_aggs = (*sum_columns(["n_cells"]), F.max("item_factor").alias("item_factor"))
    pairs_df = materialize(
        counts_df.groupBy(*PAIR_KEYS).agg(
            F.count("*").alias("n_cells"), F.sum(COUNT_COL).alias("total")
        )
    )

    with cached(
        repartition_for_iteration(pairs_df, pairs_df.count(), "item_id")
    ) as pairs_df:
        with_shop_factor_df = pairs_df.withColumn("shop_factor", F.lit(1.0))
        for _ in range(n_sweeps):
            with_item_factor_df = with_shop_factor_df.withColumn(
                "item_factor", item_factor
            )
            shop_factors_df = materialize(
                with_item_factor_df.groupBy("shop_id").agg(*shop_aggs)
            )
            with_shop_factor_df = pairs_df.join(
                shop_factors_df.drop("n_cells"), "shop_id"
            )
        item_factors_df = materialize(
            with_item_factor_df.groupBy("item_id").agg(*item_aggs)
        )
    return _to_factor_rows(shop_factors_df, "shop").union(
        _to_factor_rows(item_factors_df, "item")
    )
