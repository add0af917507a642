"""Data quality checks for missing, duplicate, late and outlier daily records before aggregation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import dates
from tillcast.functions.numbers import clip, zero_if_null, sum_where, sum_columns
from tillcast.operators.catalog import Catalog
from tillcast.operators.joins import join_lookup
from tillcast.operators.quantiles import compute_exact_quantiles
from tillcast.operators.sales import (
    OUTSIDE,
    UNREADABLE,
    assign_splits,
    build_calendar,
    filter_dated_records,
    has_pair,
    is_date_only,
    timed,
    nullify_non_finite,
)
from tillcast.periods import Period, Windows, span
from tillcast.schema import PAIR_KEYS, PAIR_MONTH_KEYS
from tillcast.scratch import materialize


def build_split_calendar(raw: DataFrame, windows: Windows) -> DataFrame:
    """Return each day in the windows with its split and the number of records and shops it contributes.

    `n_timed` counts the records excluded from the split because their date has a time component.
    """
    period = span(windows)
    per_day = (
        timed(raw, period)
        .groupBy(F.col("sale_time").cast("date").alias("sale_day"), "shop_id")
        .agg(
            F.count_if(is_date_only()).alias("n_records"),
            F.count_if(~is_date_only()).alias("n_timed"),
        )
        .groupBy("sale_day")
        .agg(
            *sum_columns(["n_records", "n_timed"]),
            F.count_if(F.col("shop_id").isNotNull() & (F.col("n_records") > 0)).alias(
                "n_shops"
            ),
        )
    )
    return (
        build_calendar(raw.sparkSession, period)
        .join(per_day, "sale_day", "left")
        .select(
            "sale_day",
            dates.assign_date_window(F.col("sale_day"), windows).alias("split"),
            *(
                zero_if_null(name).alias(name)
                for name in ("n_records", "n_shops", "n_timed")
            ),
        )
    )


def compare_date_formats(raw: DataFrame, windows: Windows) -> DataFrame:
    """Parse each distinct date string as day-first and month-first, returning the date and split for both."""
    parsed_dates = {
        "day_first": dates.parse_date("sale_date"),
        "month_first": dates.parse_date("sale_date", dates.MONTH_FIRST_FORMATS),
    }
    splits = {
        f"{name}_split": F.coalesce(
            dates.assign_date_window(F.col(name), windows), F.lit("none")
        )
        for name in parsed_dates
    }
    date_counts = (
        raw.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date")
        .agg(F.count("*").alias("n_rows"))
    )
    return date_counts.withColumns(parsed_dates).withColumns(splits)


def summarize_row_outcomes(
    raw: DataFrame, catalog: Catalog, windows: Windows
) -> DataFrame:
    """Total rows and units by `fate`: the first reason a row is excluded from the features, or else its split.

    Rows are pre-aggregated by item to avoid joining individual sales to the catalog.
    """
    quantity = F.col("item_cnt_day")
    rejection_reason = (
        F.when(F.col("split") == UNREADABLE, "bad_date")
        .when(F.col("split") == OUTSIDE, "outside_windows")
        .when(quantity.isNull(), "no_quantity")
        .when(quantity < 0, "return")
        .when(quantity == 0, "zero")
        .when(~has_pair(), "null_key")
    )
    per_item = (
        assign_splits(raw, windows)
        .withColumn("rejection", rejection_reason)
        .groupBy(
            "rejection",
            "split",
            F.when(F.col("rejection").isNull(), F.col("item_id")).alias("item_id"),
        )
        .agg(F.count("*").alias("n_rows"), zero_if_null(F.sum(quantity)).alias("units"))
    )
    return (
        join_lookup(per_item, catalog.match_counts(), ["item_id"])
        .groupBy(
            F.coalesce("rejection", Catalog.mismatch_reason(), "split").alias("fate")
        )
        .agg(*sum_columns(["n_rows", "units"]))
    )


def find_duplicate_records(raw: DataFrame) -> DataFrame:
    """Find duplicate (shop, item, day) keys and count their distinct price and quantity combinations."""
    return (
        nullify_non_finite(filter_dated_records(raw.where(has_pair())))
        .groupBy(*PAIR_KEYS, "sale_day")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct(F.struct("item_price", "item_cnt_day")).alias(
                "n_versions"
            ),
            F.min("row_seq").alias("first_row_seq"),
            F.max("row_seq").alias("last_row_seq"),
        )
        .where(F.col("n_records") > 1)
    )


def count_price_frequencies(sales: DataFrame) -> DataFrame:
    """Count the sales (`n`) of each item at each price (`value`)."""
    priced_sales = sales.where(F.col("item_price").isNotNull())
    return priced_sales.groupBy("item_id", F.col("item_price").alias("value")).agg(
        F.count("*").alias("n")
    )


def find_price_outliers(sales: DataFrame, factor: float = 10.0) -> DataFrame:
    """Find sales whose price is non-positive or more than `factor` times above or below the item's lower median.

    The check runs on distinct prices rather than individual sales. Outlier prices are materialized so that
    Spark can join them back to the sales without a shuffle, provided they are small enough to broadcast.
    """
    price = F.col("item_price")
    median = F.col("median_price")
    frequencies = materialize(count_price_frequencies(sales))
    medians = compute_exact_quantiles(
        frequencies.where(F.col("value") > 0), ["item_id"], steps=[50]
    )
    reason = (
        F.when(price <= 0, "not_positive")
        .when(price > median * factor, "too_high")
        .when(price * factor < median, "too_low")
    )
    outlier_prices = materialize(
        join_lookup(
            frequencies.select("item_id", F.col("value").alias("item_price")),
            medians.select("item_id", F.col("value").alias("median_price")),
            ["item_id"],
        )
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
    )
    return sales.join(outlier_prices, ["item_id", "item_price"]).select(
        "row_seq", *PAIR_KEYS, price, median, "reason"
    )


def find_reporting_gaps(raw: DataFrame, period: Period) -> DataFrame:
    """Find date ranges with no records between each shop's reporting days.

    Each window partition has one row per reporting day, so its size is bounded by the period, not by sales volume.
    """
    previous_day = F.lag("sale_day").over(
        Window.partitionBy("shop_id").orderBy("sale_day")
    )
    return (
        filter_dated_records(raw.where(F.col("shop_id").isNotNull()), period)
        .select("shop_id", "sale_day")
        .distinct()
        .select(
            "shop_id",
            F.date_add(previous_day, 1).alias("gap_start"),
            F.date_sub("sale_day", 1).alias("gap_end"),
        )
        .withColumn("n_days", (F.datediff("gap_end", "gap_start") + 1).cast("bigint"))
        .where(F.col("n_days") > 0)
    )


def find_late_revisions(sales: DataFrame, closing_day: int = 2) -> DataFrame:
    """Find monthly counts changed by late-arriving sales. The cutoff is 00:00 on `closing_day` of the next month."""
    cutoff = F.date_add(F.last_day("sale_day"), closing_day).cast("timestamp_ntz")
    is_late = F.col("is_late")
    return (
        sales.withColumn(
            "is_late", F.coalesce(F.col("loaded_at") >= cutoff, F.lit(False))
        )
        .groupBy(*PAIR_MONTH_KEYS)
        .agg(
            clip(sum_where(~is_late, "item_cnt_day")).alias("count_at_close"),
            clip(F.sum("item_cnt_day")).alias("final_count"),
            F.count_if(is_late).alias("n_late"),
            F.max(F.when(is_late, F.col("loaded_at"))).alias("last_loaded_at"),
        )
        .where(F.col("count_at_close") != F.col("final_count"))
    )
