"""Evaluation of forecasts against actual sales on the target grid."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import (
    clip,
    finite_or_null,
    zero_if_null,
    rmse,
    sum_where,
    sum_columns,
)
from tillcast.operators.baselines import get_recency_columns
from tillcast.operators.catalog import Catalog
from tillcast.operators.grid import count_grid_rows_per_pair, join_to_grid
from tillcast.operators.joins import join_lookup
from tillcast.operators.monthly import get_period_counts
from tillcast.operators.ordering import get_top_n_per_group
from tillcast.operators.sales import has_pair, is_date_only, filter_non_returns
from tillcast.periods import Period
from tillcast.schema import COUNT_COL, MONTH_COL, PAIR_KEYS, PAIR_MONTH_KEYS

BASELINE_METHODS = ("last_value", "previous_month", "zero")
SUBMISSION_CHECKS = ("missing_values", "missing_ids", "unknown_ids", "repeated_ids")


def _build_error_metrics() -> list[Column]:
    bias = F.avg(F.col("prediction") - F.col(COUNT_COL))
    return [
        F.count("*").alias("n_rows"),
        bias.alias("mean_error"),
        rmse(COUNT_COL, "prediction").alias("rmse"),
    ]


def with_actuals(
    grid: DataFrame, raw: DataFrame, month: Period, counts: DataFrame | None = None
) -> DataFrame:
    """Add each pair's capped count for a calendar month to the grid, defaulting to 0. See `get_period_counts`."""
    return join_to_grid(grid, get_period_counts(raw, month, counts), COUNT_COL)


def grid_metrics(
    grid: DataFrame, scored: DataFrame, mean_label: float, rival: str | None = None
) -> DataFrame:
    """Return one row of grid-wide metrics: the model's `rmse` and the `mean_rmse` of predicting `mean_label`.

    Only pairs with sales have an example. All other grid rows are treated as correct forecasts of 0, so
    the metrics are suitable for comparing models but understate the error on an unseen month.
    If `rival` names another model's prediction column, its `rival_rmse` is computed in the same pass.
    """
    prediction_cols = {"rmse": "prediction"} | ({"rival_rmse": rival} if rival else {})
    scored_grid = join_to_grid(
        grid,
        scored.withColumn("is_scored", F.lit(1)),
        COUNT_COL,
        "is_scored",
        *prediction_cols.values(),
    )
    return scored_grid.agg(
        F.count("*").alias("n_rows"),
        zero_if_null(F.sum("is_scored")).alias("n_scored"),
        rmse(COUNT_COL, F.col("is_scored") * mean_label).alias("mean_rmse"),
        *(
            rmse(COUNT_COL, column).alias(metric)
            for metric, column in prediction_cols.items()
        ),
    )


def rank_forecasts(
    forecasts: Mapping[str, DataFrame], actuals: DataFrame | None = None
) -> DataFrame:
    """Compute the bias and RMSE of each `method`'s grid predictions against `actuals`, sorted by RMSE.

    Forecasts built on a grid from `with_actuals` already include the counts; omit `actuals` to skip the join.
    """
    passthrough_col = COUNT_COL if actuals is None else "grid_id"
    tagged_forecasts = (
        df.select(F.lit(method).alias("method"), passthrough_col, "prediction")
        for method, df in forecasts.items()
    )
    predictions = reduce(DataFrame.union, tagged_forecasts)
    if actuals is not None:
        predictions = predictions.join(actuals.select("grid_id", COUNT_COL), "grid_id")
    return (
        predictions.groupBy("method")
        .agg(*_build_error_metrics())
        .orderBy("rmse", "method")
    )


def build_submission_report(submission: DataFrame, actuals: DataFrame) -> DataFrame:
    """Return one row with the grid's `n_rows`, a failure count for each of SUBMISSION_CHECKS, `mse` and `rmse`.

    `actuals` is the grid with its actual counts. The error metrics are only meaningful if all checks pass.
    """
    submission_stats = submission.groupBy("grid_id").agg(
        F.count("*").alias("n_offers"),
        F.count(finite_or_null(COUNT_COL)).alias("n_values"),
        F.max(finite_or_null(COUNT_COL)).alias("offer"),
    )
    mse = F.avg(F.pow(F.col("offer") - F.col(COUNT_COL), 2))
    return actuals.join(submission_stats, "grid_id", "full").agg(
        F.count(COUNT_COL).alias("n_rows"),
        zero_if_null(F.sum(F.col("n_offers") - F.col("n_values"))).alias(
            "missing_values"
        ),
        F.count_if(F.col("n_offers").isNull()).alias("missing_ids"),
        F.count_if(F.col(COUNT_COL).isNull()).alias("unknown_ids"),
        F.count_if(F.col("n_offers") > 1).alias("repeated_ids"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
    )


def compute_error_breakdown(scored_grid: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute bias and RMSE by shop, by category and overall, from grid rows with a `prediction` and actual count."""
    grain = F.when(F.grouping("shop_id") == 0, "shop").when(
        F.grouping("item_category_id") == 0, "category"
    )
    return (
        join_lookup(scored_grid, catalog.lowest_categories(), ["item_id"])
        .groupingSets(
            [["shop_id"], ["item_category_id"], []], "shop_id", "item_category_id"
        )
        .agg(grain.otherwise("all").alias("grain"), *_build_error_metrics())
        .select(
            "grain",
            F.coalesce("shop_id", "item_category_id").alias("segment_id"),
            "n_rows",
            "mean_error",
            "rmse",
        )
    )


def get_largest_errors(scored_grid: DataFrame, n_per_shop: int = 10) -> DataFrame:
    """Return each shop's grid rows with the largest absolute error, breaking ties by ascending `grid_id`."""
    abs_error = F.abs(F.col("prediction") - F.col(COUNT_COL))
    errors = scored_grid.where(has_pair() & (abs_error > 0))
    top_errors = get_top_n_per_group(
        errors, ["shop_id"], [abs_error.desc(), "grid_id"], n_per_shop, "miss_rank"
    )
    return top_errors.select(
        "shop_id", "miss_rank", "grid_id", "item_id", "prediction", COUNT_COL
    )


def _aggregate_counts_and_last_values(raw: DataFrame, period: Period) -> DataFrame:
    """Compute the capped count and the last record's capped quantity per pair and month in a single pass."""
    records = filter_non_returns(raw, period)
    last_record = F.max(F.struct(*get_recency_columns(records), "item_cnt_day"))
    return records.groupBy(*PAIR_MONTH_KEYS).agg(
        clip(sum_where(is_date_only(), "item_cnt_day")).alias(COUNT_COL),
        clip(last_record["item_cnt_day"]).alias("last"),
    )


def backtest_baselines(raw: DataFrame, grid: DataFrame, period: Period) -> DataFrame:
    """Compute the grid RMSE of each of BASELINE_METHODS for every month of the period except the first.

    A pair's error can only be nonzero in a month with records or the month after, so the cost scales
    with the sales data and no cross join of the grid with the months is needed.
    """
    month, count = F.col(MONTH_COL), F.col(COUNT_COL)

    def build_error_terms(target_month, *terms):
        return F.struct(
            target_month.alias(MONTH_COL),
            *(term.alias(m) for term, m in zip(terms, BASELINE_METHODS, strict=True)),
        )

    actual_terms = build_error_terms(month, -count, -count, -count)
    forecast_terms = build_error_terms(month + 1, F.col("last"), count, F.lit(0.0))
    squared_errors = (
        _aggregate_counts_and_last_values(raw, period)
        .join(count_grid_rows_per_pair(grid), list(PAIR_KEYS))
        .select(
            *PAIR_KEYS, "n_listings", F.inline(F.array(actual_terms, forecast_terms))
        )
        .groupBy(*PAIR_MONTH_KEYS, "n_listings")
        .agg(*sum_columns(BASELINE_METHODS))
        .groupBy(MONTH_COL)
        .agg(
            *(
                F.sum(F.col("n_listings") * F.pow(method, 2)).alias(method)
                for method in BASELINE_METHODS
            )
        )
    )
    n_rows = F.lit(grid.count()).cast("bigint")
    target_months = grid.sparkSession.range(
        period.months.start + 1, period.months.stop
    ).toDF(MONTH_COL)
    return (
        target_months.join(squared_errors, MONTH_COL, "left")
        .unpivot(MONTH_COL, list(BASELINE_METHODS), "method", "total")
        .select(
            MONTH_COL,
            "method",
            n_rows.alias("n_rows"),
            F.sqrt(F.try_divide(zero_if_null("total"), n_rows)).alias("rmse"),
        )
    )
