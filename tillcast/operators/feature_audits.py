"""Data quality audits of the monthly features and the grid, covering the impact of joins and label rules."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import constant_array
from tillcast.functions.numbers import (
    COUNT_CAP,
    clip,
    finite_or_null,
    zero_if_null,
    sum_where,
)
from tillcast.operators.catalog import Catalog
from tillcast.operators.grid import count_grid_rows_per_pair
from tillcast.operators.joins import join_lookup
from tillcast.operators.sales import filter_dated_records, has_pair, filter_valid_sales
from tillcast.periods import Period
from tillcast.schema import COUNT_COL, MONTH_COL, PAIR_KEYS, PAIR_MONTH_KEYS, quoted
from tillcast.scratch import materialize

_MONTHS_PER_MASK = 64


def find_unmatched_items(sales: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the sold items dropped by the catalog joins, with the `reason` and a summary of the dropped sales."""
    matches = catalog.match_counts()
    unmatched_items = (
        sales.groupBy("item_id")
        .agg(
            F.count("*").alias("n_sales"),
            F.sum("item_cnt_day").alias("units"),
            F.count_distinct("shop_id").alias("n_shops"),
            F.min("sale_day").alias("first_day"),
            F.max("sale_day").alias("last_day"),
        )
        .join(matches.where(F.col("n_matches") > 0), "item_id", "left_anti")
    )
    return unmatched_items.join(matches, "item_id", "left").select(
        "item_id",
        Catalog.mismatch_reason().alias("reason"),
        "n_sales",
        "units",
        "n_shops",
        "first_day",
        "last_day",
    )


def find_join_fanout(sales: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the items with multiple catalog matches and the `surplus_rows` they add to the features."""
    fanout_items = materialize(catalog.match_counts().where(F.col("n_matches") > 1))
    pair_months = (
        sales.select(*PAIR_MONTH_KEYS)
        .distinct()
        .join(fanout_items, "item_id", "left_semi")
        .groupBy("item_id")
        .agg(F.count("*").alias("n_pair_months"))
    )
    return (
        fanout_items.join(pair_months, "item_id", "left")
        .withColumn("n_pair_months", zero_if_null("n_pair_months"))
        .withColumn("surplus_rows", F.col("n_pair_months") * (F.col("n_matches") - 1))
    )


def _count_distinct_months(period: Period) -> Column:
    """Build an aggregate expression that counts distinct months, using bitmasks to avoid a second shuffle."""
    offset = (F.col(MONTH_COL) - period.months[0]).cast("int")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), offset % _MONTHS_PER_MASK
    )
    masks = (
        F.bit_or(
            F.when(offset.between(start, start + _MONTHS_PER_MASK - 1), bit).otherwise(
                0
            )
        )
        for start in range(0, len(period.months), _MONTHS_PER_MASK)
    )
    return reduce(add, map(F.bit_count, masks)).cast("bigint")


def compute_grid_coverage(
    raw: DataFrame, grid: DataFrame, history: Period
) -> DataFrame:
    """Report whether each grid row's shop, item and pair have sales in `history`, and in how many months the pair sold."""
    pair_stats = materialize(
        filter_valid_sales(raw, history)
        .groupBy(*PAIR_KEYS)
        .agg(
            _count_distinct_months(history).alias("months_sold"),
            F.max("sale_day").alias("last_sale_day"),
        )
    )
    coverage = join_lookup(
        grid,
        count_grid_rows_per_pair(grid).join(pair_stats, list(PAIR_KEYS), "left"),
        PAIR_KEYS,
    )
    for key in PAIR_KEYS:
        coverage = join_lookup(
            coverage,
            pair_stats.select(key).distinct().withColumn(f"{key}_sold", F.lit(True)),
            [key],
        )
    status = (
        F.when(~has_pair(), "null_key")
        .when(F.col("shop_id_sold").isNull(), "new_shop")
        .when(F.col("item_id_sold").isNull(), "new_item")
        .when(F.col("months_sold").isNull(), "new_pair")
        .otherwise("known_pair")
    )
    return coverage.select(
        "grid_id",
        status.alias("status"),
        zero_if_null("months_sold").alias("months_sold"),
        "last_sale_day",
        F.coalesce("n_listings", F.lit(1)).alias("n_listings"),
    )


def summarize_outside_grid(counts: DataFrame, grid: DataFrame) -> DataFrame:
    """Summarize, per shop, a month's pairs that are missing from the grid and their share of the total count."""
    is_outside = F.col("n_listings").isNull()
    return (
        counts.join(count_grid_rows_per_pair(grid), list(PAIR_KEYS), "left")
        .groupBy("shop_id")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(is_outside).alias("n_outside"),
            F.sum(COUNT_COL).alias("total_count"),
            sum_where(is_outside, COUNT_COL).alias("outside_count"),
        )
        .withColumn("outside_share", F.col("outside_count") / F.col("total_count"))
    )


def profile_splits(
    features: DataFrame, splits: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute counts, min, max, mean and population standard deviation per `split` and column, including empty splits."""

    def profile_column(name: str) -> Column:
        value = F.col(quoted(name)).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n_values"),
            (F.count("is_row") - F.count(value)).alias("n_missing"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.stddev_pop(value).alias("std_value"),
        )

    placeholders = features.sparkSession.tvf.explode(
        constant_array(splits, "string")
    ).toDF("split")
    return (
        features.withColumn("is_row", F.lit(True))
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("split")
        .agg(F.array(*map(profile_column, columns)).alias("profiles"))
        .select("split", F.inline("profiles"))
    )


def measure_label_rule_impact(raw: DataFrame, cap: float = COUNT_CAP) -> DataFrame:
    """Measure, per month, how excluding returns and capping totals affect the training labels."""
    quantity = F.col("item_cnt_day")
    gross = F.col("gross")
    returned = F.col("returned")
    label = clip(gross, high=cap)
    net_label = clip(gross - returned, high=cap)
    return (
        filter_dated_records(raw.where(has_pair() & (finite_or_null(quantity) != 0)))
        .groupBy(*PAIR_MONTH_KEYS)
        .agg(
            sum_where(quantity > 0, quantity).alias("gross"),
            sum_where(quantity < 0, -quantity).alias("returned"),
        )
        .groupBy(MONTH_COL)
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(gross > cap).alias("n_capped"),
            F.count_if(label != net_label).alias("n_changed"),
            F.sum(gross).alias("gross_units"),
            F.sum(returned).alias("returned_units"),
            F.sum(label).alias("label_units"),
            F.sum(net_label).alias("net_label_units"),
        )
    )
