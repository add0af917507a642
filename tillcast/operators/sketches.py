"""Sales cardinalities and distributions computed from compact sketches and frequency tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import constant_array
from tillcast.functions.numbers import sum_columns
from tillcast.operators.catalog import Catalog
from tillcast.operators.joins import join_lookup
from tillcast.operators.monthly import aggregate_monthly_totals
from tillcast.operators.quantiles import compute_exact_quantiles
from tillcast.operators.sales_audits import count_price_frequencies
from tillcast.schema import MONTH_COL, PAIR_KEYS
from tillcast.scratch import materialize

# A theta sketch keeps the 2**14 smallest hashes: exact below that, with a 0.8% standard error above.
_THETA_BITS = 14
# The rank error of percentile_approx is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 10_000
# Each task builds its own sketches. They are merged in batches of this many tasks before the final
# merge, so that no single task has to read every partial sketch.
_TASKS_PER_MERGE = 1024


def _merge_batch_id() -> Column:
    return F.floor(F.spark_partition_id() / _TASKS_PER_MERGE).alias("merge_batch")


def estimate_monthly_cardinality(sales: DataFrame) -> DataFrame:
    """Count sales per month and estimate distinct items, shop-item pairs and cumulative pairs.

    A sketch depends only on its set of values, so duplicates and row order do not affect the
    estimates. The cumulative union processes one sketch per calendar month.
    """
    merge_aggs = [
        *sum_columns(["n_sales"]),
        *(
            F.theta_union_agg(name, _THETA_BITS).alias(name)
            for name in ("items", "pairs")
        ),
    ]
    per_month = (
        sales.groupBy(MONTH_COL, _merge_batch_id())
        .agg(
            F.count("*").alias("n_sales"),
            F.theta_sketch_agg("item_id", _THETA_BITS).alias("items"),
            F.theta_sketch_agg(F.xxhash64(*PAIR_KEYS), _THETA_BITS).alias("pairs"),
        )
        .groupBy(MONTH_COL)
        .agg(*merge_aggs)
    )
    pairs_to_date = F.theta_union_agg("pairs", _THETA_BITS).over(
        Window.orderBy(MONTH_COL)
    )
    return per_month.select(
        MONTH_COL,
        "n_sales",
        F.theta_sketch_estimate("items").alias("est_items"),
        F.theta_sketch_estimate("pairs").alias("est_pairs"),
        F.theta_sketch_estimate(pairs_to_date).alias("est_pairs_to_date"),
    )


def compute_price_quantiles(
    sales: DataFrame, catalog: Catalog, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute price percentiles per category, weighting each sale equally.

    Prices repeat, so a frequency table is a compact, lossless summary. Only that table is joined to the
    catalog, whereas sketching individual sales would first require shuffling every sale by category.
    """
    frequencies = (
        join_lookup(
            count_price_frequencies(sales),
            catalog.lowest_categories(),
            ["item_id"],
            "inner",
        )
        .groupBy("item_category_id", "value")
        .agg(*sum_columns(["n"]))
    )
    return compute_exact_quantiles(
        frequencies, ["item_category_id"], percentiles
    ).select(
        "item_category_id",
        F.col("step").alias("pct"),
        F.col("n_total").alias("n_prices"),
        F.col("value").alias("est_price"),
    )


def estimate_monthly_total_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of uncapped shop-item totals per month, to show the effect of the cap."""
    estimates = F.percentile_approx(
        "units", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        aggregate_monthly_totals(sales)
        .groupBy(MONTH_COL)
        .agg(F.count("*").alias("n_pairs"), estimates.alias("est_total"))
        .withColumn("pct", constant_array(percentiles, "bigint"))
        .select(MONTH_COL, "n_pairs", F.inline(F.arrays_zip("pct", "est_total")))
        .select(MONTH_COL, "pct", "n_pairs", "est_total")
    )


def find_best_sellers(sales: DataFrame, support_denominator: int = 2000) -> DataFrame:
    """Find items with at least 1 / `support_denominator` of all sales, returning at most `support_denominator` rows.

    Per-item counts with map-side aggregation cost no more than a frequent-items sketch and make
    `est_sales` exact.
    """
    per_item = materialize(
        sales.groupBy("item_id").agg(F.count("*").alias("est_sales"))
    )
    n_total = per_item.agg(F.sum("est_sales")).scalar()
    return per_item.withColumn("n_total", n_total).where(
        F.col("est_sales") * support_denominator >= F.col("n_total")
    )
