"""Aggregation of daily sales to one row per shop, item and month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import month_of_index, assign_date_window, year_of_index
from tillcast.functions.numbers import COUNT_CAP, clip, zero_if_null, sum_columns
from tillcast.operators.catalog import Catalog
from tillcast.operators.sales import filter_valid_sales
from tillcast.periods import Period, Windows
from tillcast.schema import COUNT_COL, MONTH_COL, PAIR_KEYS, PAIR_MONTH_KEYS

# Measures from `aggregate_monthly_totals`. Unlike a capped count or a mean, they are additive across batches.
TOTAL_COLS = ("n_sales", "units", "price_sum", "n_prices")


def aggregate_monthly_totals(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute TOTAL_COLS per shop, item and month. Rows are partially aggregated before the shuffle."""
    return sales.groupBy(*by, *PAIR_MONTH_KEYS).agg(
        F.count("*").alias("n_sales"),
        F.sum("item_cnt_day").alias("units"),
        F.sum("item_price").alias("price_sum"),
        F.count("item_price").alias("n_prices"),
    )


def merged_totals(totals: DataFrame, *more: Column) -> DataFrame:
    """Sum the totals from multiple batches and compute any additional aggregates in `more`."""
    return totals.groupBy(*PAIR_MONTH_KEYS).agg(*sum_columns(TOTAL_COLS), *more)


def mean_price() -> Column:
    """Return the mean price for a row of totals, not weighted by quantity, or null if it has no prices."""
    return F.try_divide("price_sum", "n_prices")


def _calendar_fields() -> dict[str, Column]:
    return {
        "date_year": year_of_index(MONTH_COL),
        "date_month": month_of_index(MONTH_COL),
    }


def counts_from_totals(
    totals: DataFrame, keep: Sequence[str] = (), cap: float = COUNT_CAP
) -> DataFrame:
    """Derive the capped count, year, month and mean price from totals, with the `keep` columns first."""
    return totals.select(
        *keep,
        *PAIR_MONTH_KEYS,
        clip("units", high=cap).alias(COUNT_COL),
        *(field.alias(name) for name, field in _calendar_fields().items()),
        mean_price().alias("item_price"),
    )


def aggregate_monthly_counts(sales: DataFrame, cap: float = COUNT_CAP) -> DataFrame:
    """Compute the quantity (capped after summing) and mean price for each shop, item and month with sales."""
    return counts_from_totals(aggregate_monthly_totals(sales), cap=cap)


def get_period_counts(
    raw: DataFrame, period: Period, counts: DataFrame | None = None
) -> DataFrame:
    """Return the monthly counts for a period; see `aggregate_monthly_counts`.

    Precomputed `counts` avoid rescanning `raw`, and must come from the same records and cover the period.
    They have a monthly grain, so a period that starts or ends mid-month is always recomputed from `raw`.
    """
    if counts is None or period.start.day != 1 or period.end.day != 1:
        return aggregate_monthly_counts(filter_valid_sales(raw, period))
    return counts.where(period.touches_month(F.col(MONTH_COL)))


def _enrich_counts(counts: DataFrame, catalog: Catalog) -> DataFrame:
    """Join counts to the catalog.

    Year and month are derived after the join to avoid shuffling them when the catalog is too large to broadcast.
    """
    return catalog.describe(counts).withColumns(_calendar_fields())


def monthly_features(
    sales: DataFrame, catalog: Catalog, cap: float = COUNT_CAP
) -> DataFrame:
    """Return monthly counts enriched with the item's name and category.

    The catalog is joined after aggregation to limit skew: each item then has at most one row per shop and month.
    """
    return _enrich_counts(aggregate_monthly_counts(sales, cap), catalog)


def build_features_by_split(
    sales: DataFrame, catalog: Catalog, windows: Windows
) -> DataFrame:
    """Build monthly features for all date windows in one pass over the sales, with the window name in `split`."""
    split_sales = sales.withColumn(
        "split", assign_date_window(F.col("sale_day"), windows)
    ).dropna(subset=["split"])
    return _enrich_counts(
        counts_from_totals(
            aggregate_monthly_totals(split_sales, by=["split"]), keep=["split"]
        ),
        catalog,
    )


def with_lags(counts: DataFrame, lags: Sequence[int] = (1, 2, 3, 12)) -> DataFrame:
    """Return each count with its pair's counts from `lags` calendar months earlier, using 0 for months without sales.

    `months_since_sale` is the number of months since the pair's previous month with sales. Each pair has
    one row per month, so the size of a window partition is bounded by the number of months.
    """
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy(MONTH_COL)
    return counts.select(
        *PAIR_MONTH_KEYS,
        COUNT_COL,
        *(
            zero_if_null(
                F.max(COUNT_COL).over(pair_window.rangeBetween(-lag, -lag))
            ).alias(f"lag_{lag}")
            for lag in lags
        ),
        (F.col(MONTH_COL) - F.lag(MONTH_COL).over(pair_window)).alias(
            "months_since_sale"
        ),
    )
