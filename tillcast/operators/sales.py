"""Filter raw sales records and assign each a day, month and split."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions import dates
from tillcast.functions.columns import compute_once
from tillcast.functions.numbers import finite_or_null, is_non_negative, is_positive
from tillcast.periods import Period, Windows
from tillcast.schema import MONTH_COL

UNREADABLE = "unreadable"
OUTSIDE = "outside"


def has_pair() -> Column:
    """Return whether both `shop_id` and `item_id` are non-null."""
    return F.col("shop_id").isNotNull() & F.col("item_id").isNotNull()


def nullify_non_finite(raw: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices and quantities with nulls so that aggregates skip them."""
    return raw.withColumns(
        {name: finite_or_null(name) for name in ("item_price", "item_cnt_day")}
    )


def _parsed(
    raw: DataFrame, col_name: str, date_expr: Column, period: Period | None
) -> DataFrame:
    if period:
        raw = raw.where(dates.period_prefilter("sale_date", period))
    condition = (
        period.contains(F.col(col_name)) if period else F.col(col_name).isNotNull()
    )
    return (
        raw.withColumn(col_name, compute_once(date_expr))
        .where(condition)
        .withColumn(MONTH_COL, dates.month_index(col_name))
    )


def filter_dated_records(raw: DataFrame, period: Period | None = None) -> DataFrame:
    """Keep rows with a date-only `sale_date`, within `period` if given, and add `sale_day` and the month index."""
    return _parsed(raw, "sale_day", dates.parse_date("sale_date"), period)


def timed(raw: DataFrame, period: Period | None = None) -> DataFrame:
    """Filter like `filter_dated_records`, but also accept timestamps and add the parsed value as `sale_time`."""
    return _parsed(raw, "sale_time", dates.parse_date_or_timestamp("sale_date"), period)


def is_date_only() -> Column:
    """Return whether a row from `timed` has no time component, meaning `filter_dated_records` also keeps it."""
    return ~F.col("sale_date").contains(":")


def filter_valid_sales(raw: DataFrame, period: Period | None = None) -> DataFrame:
    """Keep rows with a shop, an item, a positive quantity and a parseable date.

    Returns are dropped rather than netted, and duplicates are kept. The price may be null.
    """
    sales = raw.where(has_pair() & is_positive("item_cnt_day"))
    return filter_dated_records(sales, period).withColumn(
        "item_price", finite_or_null("item_price")
    )


def filter_non_returns(raw: DataFrame, period: Period | None = None) -> DataFrame:
    """Keep candidates for a shop-item pair's latest demand value: sales, zero quantities and timestamped records."""
    non_returns = raw.where(has_pair() & is_non_negative("item_cnt_day"))
    return timed(non_returns, period).withColumn(
        "item_price", finite_or_null("item_price")
    )


def get_split_name(day: Column, windows: Windows) -> Column:
    """Return the name of the window containing `day`, OUTSIDE if none does, or UNREADABLE if `day` is null."""
    if {OUTSIDE, UNREADABLE} & set(windows):
        raise ValueError(f"{OUTSIDE!r} and {UNREADABLE!r} cannot name a window")
    return F.coalesce(
        dates.assign_date_window(day, windows),
        F.when(day.isNull(), UNREADABLE).otherwise(OUTSIDE),
    )


def assign_splits(
    raw: DataFrame, windows: Windows, formats: Sequence[str] = dates.SALE_DAY_FORMATS
) -> DataFrame:
    """Add `sale_day` and `split` columns without dropping any rows."""
    parsed_df = nullify_non_finite(raw).withColumn(
        "sale_day", compute_once(dates.parse_date("sale_date", formats))
    )
    return parsed_df.withColumn("split", get_split_name(F.col("sale_day"), windows))


def build_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Return one `sale_day` row for each day in the period."""
    start_date = F.lit(period.start.isoformat()).cast("date")
    return spark.range(period.n_days).select(
        F.date_add(start_date, F.col("id").cast("int")).alias("sale_day")
    )
