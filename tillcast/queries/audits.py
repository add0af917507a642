"""Data quality queries that detect silent loss, duplication or distortion from source data or preparation rules."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.files import Location
from tillcast.models.examples import drop_name_columns
from tillcast.operators import feature_audits, sales_audits
from tillcast.operators.monthly import build_features_by_split
from tillcast.periods import HISTORY, LAST_FULL_MONTH, TRADING_HISTORY, TRAIN_VAL
from tillcast.queries.warehouse import Warehouse
from tillcast.sources.uploads import infer_schemas


def infer_upload_schemas(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the column types that schema inference would assign to each manually uploaded file."""
    return infer_schemas(Warehouse(spark, data_dir).uploads())


def split_calendar(spark: SparkSession, data_dir: Location) -> DataFrame:
    """For each training and validation day, count the records included and those dropped for having a time component."""
    return sales_audits.build_split_calendar(
        Warehouse(spark, data_dir).raw_sales(), TRAIN_VAL
    )


def date_reading_audit(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compare the split assigned to each date string under day-first and month-first parsing."""
    return sales_audits.compare_date_formats(
        Warehouse(spark, data_dir).raw_sales(), TRAIN_VAL
    )


def sales_row_accounting(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Reconcile all raw rows by the feature preparation step that drops them or the split they are assigned to."""
    warehouse = Warehouse(spark, data_dir)
    return sales_audits.summarize_row_outcomes(
        warehouse.raw_sales(), warehouse.catalog(), TRAIN_VAL
    )


def repeated_daily_records(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find duplicate (shop, item, day) keys, which inflate the monthly counts."""
    return sales_audits.find_duplicate_records(Warehouse(spark, data_dir).raw_sales())


def price_outliers(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find sales with outlier prices that would distort the monthly mean price."""
    return sales_audits.find_price_outliers(Warehouse(spark, data_dir).sales())


def shop_reporting_gaps(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find consecutive days on which a shop has no records, which a forecast would treat as zero demand."""
    return sales_audits.find_reporting_gaps(
        Warehouse(spark, data_dir).raw_sales(), TRADING_HISTORY
    )


def late_sales_revisions(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find monthly counts that were revised after month-end close and so were incorrect at training time."""
    return sales_audits.find_late_revisions(Warehouse(spark, data_dir).sales())


def unmatched_items(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find sold items that the catalog joins drop, along with the sales lost."""
    warehouse = Warehouse(spark, data_dir)
    return feature_audits.find_unmatched_items(warehouse.sales(), warehouse.catalog())


def catalog_join_fanout(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find items whose duplicate catalog or category join keys fan out feature rows."""
    warehouse = Warehouse(spark, data_dir)
    return feature_audits.find_join_fanout(warehouse.sales(), warehouse.catalog())


def grid_coverage(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Measure the sales history available for each grid row, to identify cold-start shops, items and pairs."""
    warehouse = Warehouse(spark, data_dir)
    return feature_audits.compute_grid_coverage(
        warehouse.raw_sales(), warehouse.grid(), HISTORY
    )


def sales_outside_grid(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Summarize, per shop, the validation month's sales that are outside the grid and excluded from evaluation."""
    warehouse = Warehouse(spark, data_dir)
    return feature_audits.summarize_outside_grid(
        warehouse.counts(LAST_FULL_MONTH), warehouse.grid()
    )


def prepared_data_profile(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Profile each training and validation feature column to detect missing values and drift."""
    warehouse = Warehouse(spark, data_dir)
    features_df = drop_name_columns(
        build_features_by_split(warehouse.sales(), warehouse.catalog(), TRAIN_VAL)
    )
    return feature_audits.profile_splits(
        features_df, list(TRAIN_VAL), features_df.drop("split").columns
    )


def label_rule_impact(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Measure, per month, how dropping returns and capping counts change the training labels."""
    return feature_audits.measure_label_rule_impact(
        Warehouse(spark, data_dir).raw_sales()
    )
