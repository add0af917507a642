"""Queries that read the raw data and transform it into monthly features and grids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.files import Location
from tillcast.functions.date_guessing import guess_date
from tillcast.operators import baselines, grid, monthly
from tillcast.operators.sales import timed
from tillcast.operators.till_dates import has_time_of_day, with_inferred_days
from tillcast.periods import (
    FORECAST_MONTH,
    HISTORY,
    LAST_FULL_MONTH,
    TRADING_HISTORY,
    Period,
)
from tillcast.plans.forecasts import prepare_test_folder
from tillcast.plans.monthly_tables import export_sorted_counts
from tillcast.queries.warehouse import Warehouse
from tillcast.schema import PAIR_KEYS
from tillcast.scratch import generate_output_path
from tillcast.sources import uploads
from tillcast.sources.writers import write_grid


def monthly_features(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Aggregate all sales into capped monthly counts per shop and item, with mean price, item name and category."""
    return Warehouse(spark, data_dir).features()


def load_sales_uploads(
    spark: SparkSession, data_dir: Location, output: Location | None = None
) -> DataFrame:
    """Ingest the manually uploaded files, and return every line with its status and, if accepted, its values."""
    output = output or generate_output_path(spark, "uploads")
    uploads.load_uploads(Warehouse(spark, data_dir).uploads(), output)
    quarantined_df = uploads.read_quarantine(spark, output).drop("line")
    return uploads.read_loaded_sales(spark, output).unionByName(
        quarantined_df, allowMissingColumns=True
    )


def october_sale_dates(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the parsed timestamp of every record in the last full month, regardless of its quantity or IDs."""
    return timed(Warehouse(spark, data_dir).raw_sales(), LAST_FULL_MONTH).select(
        "row_seq", "sale_time"
    )


def parse_free_form_dates(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each record's date string with its most likely date, the inferred format and any alternative parse."""
    parsed_df = (
        Warehouse(spark, data_dir)
        .raw_sales()
        .withColumn("guess", guess_date(F.col("sale_date")))
    )
    return parsed_df.select("row_seq", "sale_date", "guess.*").fillna(
        {"date_layout": "unreadable"}
    )


def till_record_days(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Parse each till record's date using its till's inferred day/month order, and flag any time component."""
    has_time = F.when(F.col("sale_day").isNotNull(), has_time_of_day()).alias(
        "has_time_of_day"
    )
    records_df = with_inferred_days(Warehouse(spark, data_dir).till_records())
    return records_df.select("record_id", "till_id", "sale_day", has_time)


def sorted_monthly_export(
    spark: SparkSession, data_dir: Location, output: Location | None = None
) -> DataFrame:
    """Export the monthly counts as CSV, with row numbers ordered by month, shop and item."""
    output = output or generate_output_path(spark, "monthly-export")
    return export_sorted_counts(Warehouse(spark, data_dir).raw_sales(), output)


def latest_record_per_pair(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the latest record per shop-item pair as of the start of the forecast month, excluding returns."""
    raw_df = Warehouse(spark, data_dir).raw_sales()
    value_cols = ("item_price", "item_cnt_day")
    latest_df = baselines.get_latest_records(
        raw_df, Period.before(FORECAST_MONTH.start), *value_cols
    )
    return latest_df.select(*PAIR_KEYS, "row_seq", "sale_time", *value_cols)


def lagged_monthly_counts(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the monthly counts with 1-, 2-, 3- and 12-month lags for each shop-item pair."""
    return monthly.with_lags(Warehouse(spark, data_dir).counts())


def build_target_grid(
    spark: SparkSession, data_dir: Location, output: Location | None = None
) -> DataFrame:
    """Write a grid that cross joins the shops and items with sales in the last full month."""
    grid_df = grid.build_grid(Warehouse(spark, data_dir).sales(LAST_FULL_MONTH))
    write_grid(grid_df, output or generate_output_path(spark, "grid"))
    return grid_df


def zero_filled_panel(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return counts for all combinations of each trading month's shops and items, zero-filling pairs without sales."""
    return grid.build_zero_filled_panel(
        Warehouse(spark, data_dir).counts(TRADING_HISTORY)
    )


def prepare_test_features(
    spark: SparkSession, data_dir: Location, output: Location | None = None
) -> DataFrame:
    """Write features for every grid row in the forecast month, using only earlier sales."""
    warehouse = Warehouse(spark, data_dir)
    output = output or generate_output_path(spark, "prepared")
    return prepare_test_folder(
        warehouse.grid(),
        warehouse.sales(HISTORY),
        warehouse.catalog(),
        output,
        FORECAST_MONTH,
    )
