"""Baseline forecasts used to benchmark trained models.

Baselines that use monthly counts can reuse precomputed `counts`; see `get_period_counts`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import clip
from tillcast.operators.grid import join_to_grid
from tillcast.operators.joins import join_lookup
from tillcast.operators.monthly import get_period_counts
from tillcast.operators.ordering import get_latest_per_key
from tillcast.operators.sales import filter_non_returns
from tillcast.periods import Period
from tillcast.schema import COUNT_COL, MONTH_COL, PAIR_KEYS

# Records are ordered by sale time, with ingestion order as the tiebreaker.
RECENCY_COLS = ("sale_time", "row_seq")


def get_recency_columns(df: DataFrame) -> list[str]:
    """Return the RECENCY_COLS present in `df`, since not every source provides a row sequence number."""
    return [name for name in RECENCY_COLS if name in df.columns]


def get_latest_records(raw: DataFrame, period: Period, *value_cols: str) -> DataFrame:
    """Return the recency columns and `value_cols` of each pair's latest record in the period, excluding returns."""
    records = filter_non_returns(raw, period)
    order_cols = get_recency_columns(records)
    return get_latest_per_key(
        records.select(*PAIR_KEYS, *order_cols, *value_cols), PAIR_KEYS, order_cols
    )


def last_value_forecast(raw: DataFrame, grid: DataFrame, month: Period) -> DataFrame:
    """Add a `prediction` to the grid: the capped quantity of the pair's latest record in the month, or 0.

    Uses a single record's quantity, not the monthly total. Zero quantities are included; returns are ignored.
    """
    latest = get_latest_records(raw, month, "item_cnt_day").withColumn(
        "prediction", clip("item_cnt_day")
    )
    return join_to_grid(grid, latest, "prediction")


def previous_month_forecast(
    raw: DataFrame, grid: DataFrame, month: Period, counts: DataFrame | None = None
) -> DataFrame:
    """Add a `prediction` to the grid: the pair's capped total for the given calendar month, or 0."""
    return join_to_grid(
        grid,
        get_period_counts(raw, month, counts).withColumnRenamed(
            COUNT_COL, "prediction"
        ),
        "prediction",
    )


def smoothed_forecast(
    raw: DataFrame,
    grid: DataFrame,
    period: Period,
    weight: float = 0.5,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add an exponential smoothing `prediction` and its history length, `n_months`, to the grid.

    Each pair's level is initialized to its first count and updated for every later month, with or without
    sales, using `weight` as the smoothing factor. The recurrence expands to a sum of decayed counts in which
    months without sales contribute nothing, so it needs one aggregation and no window or zero-filling.
    """
    if not 0 < weight <= 1:
        raise ValueError(f"the smoothing weight must lie in (0, 1]: {weight}")
    age_months = period.months[-1] - F.col(MONTH_COL)
    decayed_count = F.col(COUNT_COL) * F.pow(F.lit(1 - weight), age_months)
    levels = (
        get_period_counts(raw, period, counts)
        .groupBy(*PAIR_KEYS)
        .agg(
            (
                weight * F.sum(decayed_count)
                + (1 - weight) * F.min_by(decayed_count, MONTH_COL)
            ).alias("prediction"),
            (F.max(age_months) + 1).alias("n_months"),
        )
    )
    return join_to_grid(grid, levels, "prediction", "n_months")


def with_shop_mean(features: DataFrame, history: DataFrame) -> DataFrame:
    """Add a `prediction`: the shop's mean count in `history`, or null if the shop has no history."""
    return join_lookup(
        features,
        history.groupBy("shop_id").agg(F.avg(COUNT_COL).alias("prediction")),
        ["shop_id"],
    )
