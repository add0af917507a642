"""Queries that generate and evaluate baseline forecasts, which need no trained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.files import Location
from tillcast.operators import baselines, evaluation, grid
from tillcast.periods import LAST_FULL_MONTH, THREE_WAY, TRADING_HISTORY
from tillcast.queries.warehouse import Warehouse
from tillcast.schema import COUNT_COL, PAIR_MONTH_KEYS
from tillcast.scratch import materialize, generate_output_path
from tillcast.sources.writers import write_submission


def _round_trip_submission(
    forecast: DataFrame, output: Location | None, *extra_cols: str
) -> DataFrame:
    submission_df = materialize(
        forecast.select("grid_id", F.col("prediction").alias(COUNT_COL), *extra_cols)
    )
    write_submission(
        submission_df,
        output or generate_output_path(submission_df.sparkSession, "submission"),
        COUNT_COL,
    )
    return submission_df


def last_value_against_actuals(warehouse: Warehouse) -> DataFrame:
    """Return the grid with the last full month's actuals and the last-value `prediction` made before that month."""
    forecast_df = baselines.last_value_forecast(
        warehouse.raw_sales(), warehouse.grid(), LAST_FULL_MONTH.month_before()
    )
    return evaluation.with_actuals(forecast_df, warehouse.raw_sales(), LAST_FULL_MONTH)


def previous_month_forecast(
    spark: SparkSession, data_dir: Location, output: Location | None = None
) -> DataFrame:
    """Write a submission that uses each grid pair's total for the last full month as its forecast."""
    warehouse = Warehouse(spark, data_dir)
    return _round_trip_submission(
        baselines.previous_month_forecast(
            warehouse.raw_sales(), warehouse.grid(), LAST_FULL_MONTH
        ),
        output,
    )


def smoothed_forecast(
    spark: SparkSession, data_dir: Location, output: Location | None = None
) -> DataFrame:
    """Write a submission of each grid pair's exponentially smoothed level, which is more stable than its last value."""
    warehouse = Warehouse(spark, data_dir)
    forecast_df = baselines.smoothed_forecast(
        warehouse.raw_sales(), warehouse.grid(), TRADING_HISTORY
    )
    return _round_trip_submission(forecast_df, output, "n_months")


def extend_to_grid(
    spark: SparkSession, data_dir: Location, output: Location | None = None
) -> DataFrame:
    """Extend shop-mean predictions for the three-way split's validation month to the grid, and export the actuals."""
    warehouse = Warehouse(spark, data_dir)
    val_month = THREE_WAY["validation"]
    scored_df = baselines.with_shop_mean(
        warehouse.features(val_month), warehouse.features(THREE_WAY["train"])
    )
    output_cols = (
        "grid_id",
        *PAIR_MONTH_KEYS,
        "date_year",
        "date_month",
        "item_price",
        "item_category_id",
        COUNT_COL,
        "prediction",
    )
    extended_df = materialize(
        grid.extend_to_grid(warehouse.grid(), scored_df, val_month).select(*output_cols)
    )
    write_submission(
        extended_df.select("grid_id", COUNT_COL).distinct(),
        output or generate_output_path(spark, "actuals"),
        COUNT_COL,
    )
    return extended_df


def baseline_backtest(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Backtest the last-value, previous-month and zero baselines, returning the grid RMSE for every past month."""
    warehouse = Warehouse(spark, data_dir)
    return evaluation.backtest_baselines(
        warehouse.raw_sales(), warehouse.grid(), TRADING_HISTORY
    )


def forecast_error_breakdown(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the last-value forecast's validation error by shop, by category and overall."""
    warehouse = Warehouse(spark, data_dir)
    return evaluation.compute_error_breakdown(
        last_value_against_actuals(warehouse), warehouse.catalog()
    )


def worst_forecast_misses(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the ten largest last-value forecast errors per shop in the validation month."""
    return evaluation.get_largest_errors(
        last_value_against_actuals(Warehouse(spark, data_dir))
    )
