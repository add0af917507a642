"""The individual steps of the main jobs, each run over the full tables.

Use these queries to debug a forecast by inspecting the output of any step. They follow pipeline
order: date parsing, filters, monthly aggregation, catalog join, model, grid, and output files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import files
from tillcast.files import Location
from tillcast.functions import dates, numbers
from tillcast.models.examples import assemble_features, to_examples, drop_name_columns
from tillcast.models.fitting import fit_boosted_trees
from tillcast.models.forecaster import Forecaster
from tillcast.models.selection import evaluate_hold_out
from tillcast.operators import baselines, grid, monthly, sales
from tillcast.operators.joins import join_lookup
from tillcast.periods import FORECAST_MONTH, HISTORY, LAST_FULL_MONTH, TRAIN_VAL
from tillcast.queries.baselines import last_value_against_actuals
from tillcast.queries.models import EXAMPLE_COLUMNS, train_and_val
from tillcast.queries.warehouse import Warehouse
from tillcast.schema import (
    COUNT_COL,
    MONTH_COL,
    PAIR_KEYS,
    PAIR_MONTH_KEYS,
    SUBMISSION_SCHEMA,
)
from tillcast.scratch import create_temp_folder
from tillcast.sources import readers, writers
from tillcast.sources.results import create_result_dataframe


def _read_raw_sales(spark: SparkSession, data_dir: Location) -> DataFrame:
    return Warehouse(spark, data_dir).raw_sales()


def parsed_days(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Parse each record's sale date, returning null unless it is a valid date-only string."""
    return _read_raw_sales(spark, data_dir).select(
        "row_seq", dates.parse_date("sale_date").alias("sale_day")
    )


def days_with_records(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return every date in the history period with a flag for whether it has any records."""
    sale_days_df = (
        sales.filter_dated_records(_read_raw_sales(spark, data_dir), HISTORY)
        .groupBy("sale_day")
        .agg(F.lit(True).alias("has_records"))
    )
    return (
        sales.build_calendar(spark, HISTORY)
        .join(sale_days_df, "sale_day", "left")
        .fillna(False)
    )


def record_months(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the calendar month of each record with a valid date."""
    return sales.filter_dated_records(_read_raw_sales(spark, data_dir)).select(
        "row_seq", dates.month_of_index(MONTH_COL).alias("date_month")
    )


def record_years(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the year of each record with a valid date."""
    return sales.filter_dated_records(_read_raw_sales(spark, data_dir)).select(
        "row_seq", dates.year_of_index(MONTH_COL).alias("date_year")
    )


def record_month_numbers(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the month index of each record with a valid date."""
    return sales.filter_dated_records(_read_raw_sales(spark, data_dir)).select(
        "row_seq", MONTH_COL
    )


def records_per_month_number(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count records with a valid date by month index, the integer key used in the monthly aggregation."""
    return (
        sales.filter_dated_records(_read_raw_sales(spark, data_dir))
        .groupBy(MONTH_COL)
        .agg(F.count("*").alias("n_records"))
    )


def records_with_split(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each record's parsed sale date and assigned split."""
    return sales.assign_splits(_read_raw_sales(spark, data_dir), TRAIN_VAL).select(
        "row_seq", "sale_day", "split"
    )


def positive_quantities(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return records with a positive quantity, as required for the features."""
    return (
        _read_raw_sales(spark, data_dir)
        .where(numbers.is_positive("item_cnt_day"))
        .select("row_seq", "item_cnt_day")
    )


def non_negative_quantities(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return records with a non-negative quantity, as required for the last-value forecast."""
    return (
        _read_raw_sales(spark, data_dir)
        .where(numbers.is_non_negative("item_cnt_day"))
        .select("row_seq", "item_cnt_day")
    )


def training_records(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return records dated within the training period."""
    return sales.filter_dated_records(
        _read_raw_sales(spark, data_dir), TRAIN_VAL["train"]
    ).select("row_seq", "sale_day")


def last_month_flags(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Flag whether each record's date or timestamp is in the last full month; false if it cannot be parsed."""
    is_last_month = LAST_FULL_MONTH.contains(dates.parse_date_or_timestamp("sale_date"))
    return (
        _read_raw_sales(spark, data_dir)
        .select("row_seq", is_last_month.alias("is_last_month"))
        .fillna(False)
    )


def flagged_records(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return records flagged as belonging to the last full month."""
    return last_month_flags(spark, data_dir).where("is_last_month")


def last_month_times(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the sale timestamps within the last full month."""
    return sales.timed(_read_raw_sales(spark, data_dir), LAST_FULL_MONTH).select(
        "sale_time"
    )


def monthly_units(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the total quantity per shop, item and month."""
    return monthly.aggregate_monthly_totals(Warehouse(spark, data_dir).sales()).select(
        *PAIR_MONTH_KEYS, "units"
    )


def uncapped_counts(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the unclipped monthly totals, renamed to the label column."""
    return monthly_units(spark, data_dir).withColumnRenamed("units", COUNT_COL)


def capped_counts(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the monthly totals before and after clipping."""
    return monthly_units(spark, data_dir).withColumn(COUNT_COL, numbers.clip("units"))


def monthly_calendar_fields(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the calendar year and month for each shop, item and month with sales."""
    return (
        Warehouse(spark, data_dir)
        .counts()
        .select(*PAIR_MONTH_KEYS, "date_year", "date_month")
    )


def monthly_mean_prices(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the mean price per shop, item and month, not weighted by quantity."""
    return Warehouse(spark, data_dir).counts().select(*PAIR_MONTH_KEYS, "item_price")


def ordered_counts(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the monthly counts sorted by month, shop and item."""
    return Warehouse(spark, data_dir).counts().orderBy(MONTH_COL, *PAIR_KEYS)


def items_with_categories(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Join each catalog item to all matching category rows."""
    return Warehouse(spark, data_dir).catalog().item_info()


def training_features(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the training period's monthly counts joined to their item and category."""
    return Warehouse(spark, data_dir).features(TRAIN_VAL["train"])


def numeric_features(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the training features without the name columns."""
    return drop_name_columns(training_features(spark, data_dir))


def inputs_and_label(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the training examples as a feature array and a label."""
    return assemble_features(to_examples(training_features(spark, data_dir)))


def fitted_model_summary(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the default model's size and training RMSE, along with the mean-label baseline RMSE."""
    train_df = Warehouse(spark, data_dir).examples(TRAIN_VAL["train"])
    model = fit_boosted_trees(train_df)
    metrics = evaluate_hold_out(model, train_df)
    return create_result_dataframe(
        spark,
        [(model.n_trees, model.n_train, metrics.base_rmse, metrics.rmse)],
        "n_trees bigint, n_train bigint, base_rmse double, rmse double",
    )


def validation_scores(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the default model's unclipped prediction for each validation example."""
    train_df, val_df = train_and_val(spark, data_dir)
    return (
        fit_boosted_trees(train_df).score(val_df).select(*EXAMPLE_COLUMNS, "prediction")
    )


def clipped_validation_scores(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the validation predictions clipped to the label range."""
    return validation_scores(spark, data_dir).withColumn(
        "prediction", numbers.clip("prediction")
    )


def reloaded_model_scores(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the default model's validation predictions before and after a save/load round trip."""
    train_df, val_df = train_and_val(spark, data_dir)
    model = fit_boosted_trees(train_df)
    model_path = create_temp_folder(spark)
    model.save(spark, model_path)
    scored_df = Forecaster.load(spark, model_path).score(
        model.score(val_df, "prediction_before_save")
    )
    return scored_df.select(*EXAMPLE_COLUMNS, "prediction_before_save", "prediction")


def last_records(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the latest record per shop-item pair in the last full month, excluding product returns."""
    return baselines.get_latest_records(
        _read_raw_sales(spark, data_dir), LAST_FULL_MONTH, "item_cnt_day"
    )


def grid_with_last_records(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Left join the grid to the latest record for each shop-item pair."""
    return join_lookup(
        Warehouse(spark, data_dir).grid(), last_records(spark, data_dir), PAIR_KEYS
    )


def last_quantity_by_id(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the unclipped quantity used in each grid ID's last-value forecast, or 0 if it has no record."""
    total_quantity = numbers.zero_if_null(F.sum("item_cnt_day")).alias("item_cnt_day")
    return (
        grid_with_last_records(spark, data_dir).groupBy("grid_id").agg(total_quantity)
    )


def _score_by_shop_mean(warehouse: Warehouse) -> DataFrame:
    scored_df = baselines.with_shop_mean(
        warehouse.features(TRAIN_VAL["val"]), warehouse.features(TRAIN_VAL["train"])
    )
    return scored_df.select(*PAIR_KEYS, COUNT_COL, "prediction")


def grid_with_scores(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Left join the grid to the validation counts and shop-mean predictions."""
    warehouse = Warehouse(spark, data_dir)
    return join_lookup(warehouse.grid(), _score_by_shop_mean(warehouse), PAIR_KEYS)


def zero_filled_scores(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the scored grid with missing counts and predictions filled with 0."""
    warehouse = Warehouse(spark, data_dir)
    return grid.join_to_grid(
        warehouse.grid(), _score_by_shop_mean(warehouse), COUNT_COL, "prediction"
    )


def counts_by_id(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Select the two submission columns from the zero-filled grid."""
    return zero_filled_scores(spark, data_dir).select(*SUBMISSION_SCHEMA)


def stamped_grid(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Add the forecast month's index, year and calendar month to the grid."""
    return grid.with_month_columns(Warehouse(spark, data_dir).grid(), FORECAST_MONTH)


def last_value_mse(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the last-value forecast's mean squared error over the grid for the validation month."""
    comparison_df = last_value_against_actuals(Warehouse(spark, data_dir))
    return comparison_df.agg(
        numbers.mean_squared_error(COUNT_COL, "prediction").alias("mse")
    )


def last_value_rmse(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the last-value forecast's RMSE over the grid for the validation month."""
    return last_value_against_actuals(Warehouse(spark, data_dir)).agg(
        numbers.rmse(COUNT_COL, "prediction").alias("rmse")
    )


def written_splits(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Write the training and validation records as CSV partitioned by split, and read them back."""
    folder = create_temp_folder(spark)
    table_schema = {"row_seq": "bigint", "sale_day": "date"}
    train_val_df = records_with_split(spark, data_dir).where(
        F.col("split").isin(*TRAIN_VAL)
    )
    writers.write_partitioned(train_val_df, folder, "split", expected=list(TRAIN_VAL))
    return readers.read_table(spark, folder, table_schema)


def written_features(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Write the training features as CSV and read them back."""
    folder = create_temp_folder(spark)
    writers.write_table(training_features(spark, data_dir), folder)
    return readers.read_features(spark, folder)


def written_submission(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Write the last-value forecast as a submission and read it back."""
    warehouse = Warehouse(spark, data_dir)
    folder = create_temp_folder(spark)
    writers.write_submission(
        baselines.last_value_forecast(
            warehouse.raw_sales(), warehouse.grid(), LAST_FULL_MONTH
        ),
        folder,
    )
    return readers.read_submission(spark, folder)


def written_metrics(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Write the last-value forecast's RMSE to a JSON metrics file and read it back."""
    metrics_path = files.join(create_temp_folder(spark), "metrics.json")
    files.write_json(
        spark, metrics_path, last_value_rmse(spark, data_dir).first().asDict()
    )
    return spark.read.schema("rmse double").json(metrics_path, multiLine=True)
